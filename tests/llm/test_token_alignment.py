import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from feedlens.llm import token_alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string"


def plain_alignment(docs):
    """Every document aligned token by token with the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=FILES[1])
    letters = {c: b for b, c in zip(range(256), _byte_letters())}
    links, groups, out = {}, {}, {}
    for n, (doc, text) in enumerate(docs):
        links[n], groups[n] = [], []
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            out[n] = [doc, 0, 0]
            continue
        ends = lambda tokens: [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        start = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            inside = [[i for i, e in zip(ids, es) if start < e <= end] for ids, es in ((a, ends_a), (b, ends_b))]
            groups[n].append("|".join(",".join(map(str, side)) for side in inside))
            links[n] += [(x, y) for x in inside[0] for y in inside[1]]
            start = end
        out[n] = [doc, len(a), len(b)]
    held = Counter(link for found in links.values() for link in set(found))
    best = defaultdict(int)
    for (x, _), count in held.items():
        best[x] = max(best[x], count)
    return sorted((*out[n], len(groups[n]), len(links[n]), sum(held[link] == best[link[0]] for link in links[n]),
                   sum(held[link] for link in links[n]), hashlib.sha256(";".join(groups[n]).encode()).hexdigest() if groups[n] else "")
                  for n in out)


def _byte_letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b) if b in plain else chr(256 + sum(x not in plain for x in range(b))) for b in range(256)]


@pytest.mark.parametrize("chunk_links", [50, 2_000_000])
def test_alignment_equals_the_plain_one(spark, monkeypatch, chunk_links):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", chunk_links)
    rng = random.Random(7)
    odd = ["", " ", "  two  blanks ", "\n", "a\n \nb", "x \n y", "tab\tand more", "piece▁mark", "a ▁ b", "▁", "ﬁn été",
           "end<|endoftext|> </s> <s>", "\U0001f600 smile", "12345 67,89", "don't", "\x1f x \x1c y", "nul\x00 byte", "a" * 3000, None]
    texts = odd + ["".join(rng.choices(["word", "Straße", " ", " ", "  ", "\n", "ing", "'s", "é", "▁", "7"], [9, 5, 14, 9, 1, 2, 5, 1, 2, 0.1, 2],
                                       k=rng.randint(1, 60))) for _ in range(150)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(20, texts[20]), (None, "word ing")]
    aligned = token_alignment.align_tokens(spark.createDataFrame(docs, SCHEMA).repartition(3), *FILES)
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(key(r) for r in aligned.collect()) == plain_alignment([(-1 if d is None else d, t) for d, t in docs])


def test_an_empty_table_has_no_alignments(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
