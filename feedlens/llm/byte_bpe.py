"""Byte-level BPE encoding of whole texts, fast on text whose words repeat.

A blank or a line feed between two words ends a token, so a word with the blank before it has the
same ids wherever it stands. Words are therefore encoded once and remembered; text with any other
white space is encoded as a whole.
"""

from __future__ import annotations

import json
from struct import pack

#: How byte-level BPE files cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a worker remembers, and the longest of them: some 50 MB.
REMEMBERED, LONGEST = 200_000, 40
_encoders: dict[int, "_Encoder"] = {}


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter to byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary read on the driver; each Python worker builds its encoder from it once."""

    def __init__(self, vocabulary: dict[str, int], specials: dict[str, int]):
        letters = _byte_letters()
        self.specials = specials
        self.ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in specials}
        self.key = hash(frozenset(self.ranks.items()))

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        return cls(content["model"]["vocab"], {t["content"]: t["id"] for t in content.get("added_tokens", [])})

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit numbers; special tokens keep their own ids."""
        encoder = _encoders.get(self.key)
        if encoder is None:
            encoder = _encoders[self.key] = _Encoder(self.ranks, self.specials)
        return encoder.encode(text)


class _Words(dict):
    """Ids of words, encoded when first asked for. The first ``REMEMBERED`` of them stay: common words come early."""

    def __init__(self, bpe):
        self.encode = bpe.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        body = word[1:] if word[:1] == "\n" else word
        if body.split() != [body]:
            raise ValueError("white space that is not one blank or line feed between words")
        ids = self.encode(word if word[:1] == "\n" else " " + word)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = packed
        return packed


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], specials: dict[str, int]):
        import tiktoken

        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=specials)
        self.specials = list(specials)
        self.words = _Words(self.bpe)
        self.line_feed = 4 * len(self.bpe.encode_ordinary("\n"))

    def encode(self, text: str) -> bytes:
        if not any(special in text for special in self.specials):
            # every word takes the blank or line feed before it; the first gets a line feed that is cut off again
            words = text.replace("\n", " \n").split(" ")
            words[0] = "\n" + words[0]
            try:
                return b"".join(map(self.words.__getitem__, words))[self.line_feed:]
            except ValueError:
                pass
        ids = self.bpe.encode(text, allowed_special="all")
        return pack(f"<{len(ids)}I", *ids)
