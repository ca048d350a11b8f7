"""Language-model scores by deleted interpolation of word pairs, words and a uniform floor.

The probability of a word mixes its share after the word before it, its share in the corpus and a
uniform one. How much each counts depends on how often the context was seen: frequent contexts
are trusted more. The weights are learned by expectation-maximisation on counts from which
the scored occurrence itself is deleted.

Counts live nowhere as one table. Documents are scored in chunks; each chunk asks for the
corpus counts of its own distinct words and pairs, packed by hash range, and gets one number for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.text_blocks import mix, text_blocks
from feedlens.session import fresh_dir

CHUNK_DOCUMENTS = 6000
BUCKETS = 20
#: Probabilities are computed for so many tokens of a chunk at a time.
PART_TOKENS = 1 << 19
#: Probabilities are rounded to quarter powers of two; there are fewer of them than this.
_STEPS = 1000
_END = np.uint64(0x5851F42D4C957F2D)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in turn, each text closed by an end token; and each token's text."""
    words, owner, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for block in text_blocks(texts):
        start, end, text = (block := block.lower()).words()
        words.append(block.hashes(start, end))
        owner.append(text + block.first)
        n = block.first + block.n
    words, owner = np.concatenate(words), np.concatenate(owner)
    tokens = np.full(len(words) + n, _END)
    tokens[np.arange(len(words)) + owner] = words
    return tokens, np.repeat(np.arange(n), np.bincount(owner, minlength=n) + 1)


def _keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of single tokens (odd) and of pairs with the token before (even); before the first stands an end."""
    before = np.concatenate([[_END], tokens[:-1]]) if len(tokens) else tokens
    return mix(tokens) | np.uint64(1), mix(tokens + mix(before ^ _END)) & ~np.uint64(1)


def _distinct(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of a chunk, and where its tokens and pairs stand among them.

    Tokens and pairs are sorted apart, which takes half the memory; a key stands behind the smaller ones of both kinds.
    """
    single, pair = _keys(tokens)
    words, word_at = np.unique(single, return_inverse=True)
    del single
    pairs, pair_at = np.unique(pair, return_inverse=True)
    del pair
    return (np.sort(np.concatenate([words, pairs])), (np.arange(len(words)) + np.searchsorted(pairs, words))[word_at],
            (np.arange(len(pairs)) + np.searchsorted(words, pairs))[pair_at])


def _ask(table: pa.Table, ranges: int) -> pa.Table:
    """A chunk's distinct keys with its own training counts, one row per hash range."""
    tokens, owner = _tokens(table.column("text").combine_chunks())
    keys, single, pair = _distinct(tokens)
    train = table.column("train").to_numpy()[owner]
    counts = sum(np.bincount(at[train], minlength=len(keys)) for at in (single, pair)).astype("<u4")
    cuts = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges))
    rows = [(i, k.tobytes(), c.tobytes()) for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
    chunk = table.column("chunk")[0].as_py()
    return pa.table({"range": pa.array([r[0] for r in rows], pa.int32()), "chunk": pa.array([chunk] * len(rows), pa.int32()),
                     "keys": pa.array([r[1] for r in rows], pa.binary()), "counts": pa.array([r[2] for r in rows], pa.binary())})


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of a hash range and send each chunk the totals of its keys; ``n`` and ``v`` count tokens."""
    asked = [(r, c, np.frombuffer(k.as_py(), np.uint64), np.frombuffer(n.as_py(), "<u4"))
             for batch in batches for r, c, k, n in zip(batch.column("range").to_pylist(), batch.column("chunk").to_pylist(),
                                                        batch.column("keys"), batch.column("counts"))]
    if not asked:
        return
    keys, at = np.unique(np.concatenate([a[2] for a in asked]), return_inverse=True)
    total = np.bincount(at, np.concatenate([a[3] for a in asked]), minlength=len(keys)).astype(np.int64)
    single = (keys & np.uint64(1)).astype(bool)
    answers = np.split(total[at].astype("<u4"), np.cumsum([len(a[2]) for a in asked])[:-1])
    size = len(asked)
    yield pa.RecordBatch.from_arrays(
        [pa.array([a[0] for a in asked], pa.int32()), pa.array([a[1] for a in asked], pa.int32()),
         pa.array([x.tobytes() for x in answers], pa.binary()),
         pa.array([int(total[single].sum())] + [0] * (size - 1)), pa.array([int((total[single] > 0).sum())] + [0] * (size - 1))],
        ["range", "chunk", "totals", "n", "v"])


class _Counted:
    """A chunk's tokens with the corpus counts of each token, its context and the pair."""

    def __init__(self, table: pa.Table, answers: pa.Table):
        tokens, self.owner = _tokens(table.column("text").combine_chunks())
        _, single, pair = _distinct(tokens)
        order = np.argsort(answers.column("range").to_numpy())
        blobs = answers.column("totals").to_pylist()
        totals = np.concatenate([np.frombuffer(blobs[i], "<u4") for i in order])
        self.word, self.pair = totals[single], totals[pair]
        ends = self.word[-1]  # every text ends once, and begins after an end
        self.context = np.concatenate([[ends], self.word[:-1]])

    def parts(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """The tokens part by part: where the part stands, and its counts of tokens, contexts and pairs."""
        for first in range(0, len(self.word), PART_TOKENS):
            at = slice(first, first + PART_TOKENS)
            yield at, *(counts[at].astype(np.int64) for counts in (self.word, self.context, self.pair))


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context + 1)).astype(np.int64), BUCKETS - 1)


def _shares(word, context, pair, n: int, v: int) -> np.ndarray:
    """Probability of each token from its pair, from its own count and from the floor."""
    return np.stack([pair / np.maximum(context, 1), word / max(n, 1), np.full(len(word), 1 / (v + 1))])


def learn_weights(cells: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation per context bucket over rows (bucket, three probabilities, occurrences)."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    for bucket in range(BUCKETS):
        rows = cells[cells[:, 0] == bucket]
        for _ in range(rounds if len(rows) else 0):
            part = rows[:, 1:4] * weights[bucket]
            part = part / part.sum(axis=1, keepdims=True) * rows[:, 4:]
            weights[bucket] = (part.sum(axis=0) + 0.01) / (part.sum() + 0.03)
    return weights


def score_documents(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text, train): doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Rows whose ``train`` is true supply the counts. Scores are base-10 logarithms of a text's probability;
    ``base_score`` is the one of single words with half a count added to each. Null and empty
    texts are one end token. Without training rows all words are unknown and equally likely.
    """
    spark = documents.sparkSession
    chunks = max(1, -(-documents.count() // CHUNK_DOCUMENTS))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(chunks, tasks)
    rows = documents.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"),
                            F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"))
    path = fresh_dir(spark, "corpus-counts")
    (rows.groupBy("chunk").applyInArrow(lambda t: _ask(t, ranges), "range int, chunk int, keys binary, counts binary")
     .repartition(ranges, "range").mapInArrow(_answer, "range int, chunk int, totals binary, n long, v long").write.parquet(path))
    answers = spark.read.schema("range int, chunk int, totals binary, n long, v long").parquet(path)
    n, v = (x or 0 for x in answers.agg(F.sum("n"), F.sum("v")).first())
    answers = answers.select("chunk", "range", "totals")

    def histogram(table: pa.Table, totals: pa.Table) -> pa.Table:
        """Occurrences in training texts by context bucket and rounded probabilities, each without itself."""
        counted = _Counted(table, totals)
        train, found = table.column("train").to_numpy(), []
        for at, *counts in counted.parts():
            known = train[counted.owner[at]]
            word, context, pair = (np.maximum(c[known] - 1, 0) for c in counts)
            shares = _shares(word, context, pair, n - 1, v)
            steps = np.where(shares[:2] > 0, np.rint(4 * np.log2(np.maximum(shares[:2], 1e-30))), -999).astype(np.int64)
            # one number for each cell, as sorting these takes a fraction of the memory of sorting triples
            found.append(np.unique((_bucket(context) * _STEPS - steps[0]) * _STEPS - steps[1], return_counts=True))
        cells, count = (np.concatenate(x) for x in zip(*found))
        return pa.table({"bucket": cells // _STEPS ** 2, "pair": -(cells // _STEPS % _STEPS), "word": -(cells % _STEPS), "n": count})

    cells = (rows.groupBy("chunk").cogroup(answers.groupBy("chunk"))
             .applyInArrow(histogram, "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.float64).reshape(-1, 4))
    chance = lambda steps: np.where(steps == -999, 0.0, 2.0 ** (steps / 4))
    weights = learn_weights(np.stack([cells[:, 0], chance(cells[:, 1]), chance(cells[:, 2]),
                                      np.full(len(cells), 1 / (v + 1)), cells[:, 3]], axis=1))

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        counted = _Counted(table, totals)
        size = table.num_rows
        base, mixed = np.empty(len(counted.word)), np.empty(len(counted.word))
        for at, word, context, pair in counted.parts():
            mixed[at] = np.log10((_shares(word, context, pair, n, v) * weights[_bucket(context)].T).sum(axis=0))
            base[at] = np.log10((word + 0.5) / (n + 0.5 * (v + 1)))
        per_text = lambda values=None: np.bincount(counted.owner, values, minlength=size)
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": per_text().astype(np.int64),
                         "n_known": per_text(counted.word > 0).astype(np.int64), "train_tokens": np.full(size, n, np.int64),
                         "base_score": per_text(base), "score": per_text(mixed)})

    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
