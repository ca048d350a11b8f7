"""Which tokens of two tokenizers cover the same text, for every document, and how common each link is.

Both tokenizers encode the whole text. Where tokens of both end at the same byte and the next tokens of both begin
with a blank, the document is cut: such windows are about a word long and recur, so each pair of id
tuples is aligned once and remembered. Within a window, every shared end closes a group, and each
token of one side is linked with each token of the other side of its group.

How many documents hold a link is known only corpus-wide. Each task therefore packs its documents into chunks
with one list of distinct links; only these lists are counted and answered, not every document's links.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedlens.llm.byte_bpe import SPLIT, ByteBpe
from feedlens.session import fresh_dir

#: Links after which a task closes a chunk; only a document with more makes a larger one.
CHUNK_LINKS = 2_000_000
BLOCK_CHARACTERS = 200_000
#: Windows that a task remembers before it starts anew.
REMEMBERED = 100_000


class PieceModel:
    """A sentencepiece model with byte fallback that puts a blank before each text, read on the driver."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.content = f.read()

    def load(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.content)


def piece_bytes(model) -> list[bytes]:
    """The bytes that each piece id stands for."""
    ids = range(model.get_piece_size())
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in ids]


def _spread(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers first[i] .. first[i] + many[i] - 1 of every i in turn."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def _written(ids: list[np.ndarray], places: list[np.ndarray], marks: list[np.ndarray]) -> tuple[bytes, np.ndarray]:
    """Ids in decimal, each at its place in one row and followed by its mark; and where each ends."""
    values, after = np.empty(sum(map(len, ids)), np.int64), np.empty(sum(map(len, ids)), np.uint8)
    for i, place, mark in zip(ids, places, marks):
        values[place], after[place] = i, mark
    text = np.full((len(values), 11), after[:, None], np.uint8)
    digits = values[:, None] // 10 ** np.arange(9, -1, -1)
    text[:, :10] = digits % 10 + ord("0")
    shown = np.concatenate([digits > 0, np.ones((len(values), 1), bool)], axis=1)
    shown[:, 9] = True
    return text[shown].tobytes(), np.cumsum(shown.sum(axis=1))


class Aligner:
    """Aligns texts within one task and remembers the windows it met."""

    def __init__(self, ranks: dict[bytes, int], pieces: PieceModel):
        import tiktoken

        self.bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.model = pieces.load()
        self.piece_bytes = piece_bytes(self.model)
        by_id = {i: token for token, i in ranks.items()}
        known = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (known, self.piece_bytes)]
        self.marked = [np.array([t[:1] == b" " for t in tokens]) for tokens in (known, self.piece_bytes)]
        self.forget()

    def forget(self) -> None:
        """Start anew with no windows. What was found for a window stands at its number in the lists."""
        self.windows: dict[tuple[bytes, bytes], int] = {}
        self.texts: list[bytes] = []
        self.groups, self.links, self.link_ends = array("q"), array("q"), array("q", [0])

    def tokens(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of the text with a blank before it, by both tokenizers; none if they do not give it back."""
        if not text:
            return b"", b""
        b = self.model.encode(text)
        text = " " + text
        if b"".join([self.piece_bytes[i] for i in b]) != text.encode():
            return b"", b""
        return self.bpe.encode_to_numpy(text).astype("<u4").tobytes(), np.array(b, "<u4").tobytes()

    def shared_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of both sides that end at the same byte."""
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b)))
        at = np.searchsorted(ends_b, ends_a)
        last = np.flatnonzero(ends_b[at] == ends_a) if len(a) else at
        return last, at[last]

    def learn(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Align windows not met before, all at once: every shared end closes a group."""
        a, b = (np.frombuffer(b"".join(w[side] for w in windows), "<u4").astype(np.int64) for side in (0, 1))
        last_a, last_b = self.shared_ends(a, b)
        first_a, first_b = (np.concatenate([[0], last[:-1] + 1]) for last in (last_a, last_b))
        size_a, size_b = last_a - first_a + 1, last_b - first_b + 1
        group_a, group_b = (np.repeat(np.arange(len(size)), size) for size in (size_a, size_b))
        mark_a, mark_b = (np.full(len(ids), ord(","), np.uint8) for ids in (a, b))
        mark_a[last_a], mark_b[last_b] = ord("|"), ord(";")
        place_b = np.arange(len(b)) + last_a[group_b] + 1
        text, ends = _written([a, b], [np.arange(len(a)) + first_b[group_a], place_b], [mark_a, mark_b])
        links = np.repeat(a, size_b[group_a]) << 32 | b[_spread(first_b[group_a], size_b[group_a])]
        closing = np.searchsorted(last_a, np.cumsum([len(w[0]) // 4 for w in windows]) - 1)  # last group of each window
        text_ends = ends[place_b[last_b[closing]]].tolist()
        self.texts += [text[s:e - 1] for s, e in zip([0, *text_ends], text_ends)]
        self.groups.extend(np.diff(closing, prepend=-1).tolist())
        self.link_ends.extend((np.cumsum(size_a * size_b)[closing] + len(self.links)).tolist())
        self.links.frombytes(links.tobytes())
        self.windows.update(zip(windows, range(len(self.windows), len(self.texts))))

    def align(self, texts: list[str | None]) -> tuple[dict, np.ndarray, np.ndarray]:
        """Counts and digest of each text, and all links with the text of each."""
        if len(self.windows) > REMEMBERED:
            self.forget()
        tokens = [self.tokens(text) for text in texts]
        a, b = (b"".join(t[side] for t in tokens) for side in (0, 1))
        n_a, n_b = (np.array([len(t[side]) // 4 for t in tokens], np.int64) for side in (0, 1))
        ids = [np.frombuffer(packed, "<u4") for packed in (a, b)]
        last_a, last_b = self.shared_ends(*ids)
        next_marked = [np.append(marked[i][1:], True) for marked, i in zip(self.marked, ids)]
        cut = next_marked[0][last_a] & next_marked[1][last_b]
        last_a, last_b = last_a[cut], last_b[cut]
        ends_a, ends_b = (4 * last_a + 4).tolist(), (4 * last_b + 4).tolist()
        windows = [(a[s:e], b[u:v]) for s, e, u, v in zip([0, *ends_a], ends_a, [0, *ends_b], ends_b)]
        if new := [w for w in dict.fromkeys(windows) if w not in self.windows]:
            self.learn(new)
        numbers = [self.windows[w] for w in windows]
        # texts begin with a blank for both tokenizers, so no window holds parts of two
        own = np.searchsorted(np.cumsum(n_a), last_a, side="right")
        number, link_ends = np.array(numbers, np.int64), np.array(self.link_ends)
        many = link_ends[number + 1] - link_ends[number]
        links = np.array(self.links, np.int64)[_spread(link_ends[number], many)]
        total = lambda values: np.bincount(own, values, minlength=len(texts)).astype(np.int64)
        cuts = np.searchsorted(own, np.arange(len(texts) + 1)).tolist()
        digests = [sha256(b";".join([self.texts[w] for w in numbers[s:e]])).hexdigest() if e > s else "" for s, e in zip(cuts, cuts[1:])]
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": total(np.array(self.groups, np.int64)[number]), "n_links": total(many),
                  "groups_sha256": digests}
        return counts, links, np.repeat(own, many)


_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class _Chunk:
    """Documents of one task with the list of their distinct links."""

    def __init__(self, number: int, id_type: pa.DataType):
        self.number, self.id_type = number, id_type
        self.ids, self.columns, self.links, self.owners, self.size = [], [], [], [], 0

    def add(self, ids: pa.Array, counts: dict, links: np.ndarray, owner: np.ndarray) -> None:
        self.owners.append(owner + sum(map(len, self.ids)))
        self.ids.append(ids)
        self.columns.append(counts)
        self.links.append(links)
        self.size += len(links)

    def rows(self) -> pa.RecordBatch:
        """One row per document, with the places of its links in the chunk's list and how often each occurs, then one with the list."""
        links, place = np.unique(np.concatenate(self.links), return_inverse=True)
        n, width = sum(map(len, self.ids)), max(len(links), 1)
        held, times = np.unique(np.concatenate(self.owners) * width + place, return_counts=True)
        document, place = held // width, held % width
        cuts = np.searchsorted(document, np.arange(1, n))
        binary = lambda values: pa.array([v.astype("<u4").tobytes() for v in np.split(values, cuts)] + [None], pa.binary())
        merged = {name: np.concatenate([c[name] for c in self.columns]).tolist() + [None] for name in self.columns[0]}
        listed = lambda values: pa.array([None] * n + [values], pa.list_(pa.int64()))
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([self.number] * (n + 1), pa.int64()), "doc_id": pa.concat_arrays([*self.ids, pa.nulls(1, self.id_type)]),
            **{name: pa.array(v, pa.string() if name == "groups_sha256" else pa.int64()) for name, v in merged.items()},
            "places": binary(place), "times": binary(times),
            "links": listed(links), "holders": listed(np.bincount(place, minlength=len(links)))})


def align_tokens(documents: DataFrame, byte_bpe_file: str, piece_model_file: str) -> DataFrame:
    """Per row of (doc_id, text): how two tokenizers' tokens group and link, and how common the links are.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, tokens of the byte-level and of the piece tokenizer; ``n_groups``; ``n_links``;
    ``n_best``, links held by as many documents as any link of the same byte-level token; ``count_sum``, the
    number of documents that hold a link, summed over links; ``groups_sha256``, a digest of all
    groups, written as ``a1,a2|b1;a3|b2``. Texts that are null, empty or not given back by their tokens have
    none: zeros and an empty digest. Strings of special tokens are plain text. Repeated rows count as documents of their own.
    """
    spark = documents.sparkSession
    whole = ByteBpe.from_file(byte_bpe_file)
    ranks, pieces = whole.ranks, PieceModel(piece_model_file)
    id_field = documents.schema["doc_id"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, number, chunk = Aligner(ranks, pieces), TaskContext.get().partitionId() << 32, None
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            first = 0
            while first < len(texts):
                block, characters = [], 0
                while first + len(block) < len(texts) and characters < BLOCK_CHARACTERS:
                    block.append(texts[first + len(block)].as_py())
                    characters += len(block[-1] or "")
                chunk = chunk or _Chunk(number, ids.type)
                chunk.add(ids.slice(first, len(block)), *aligner.align(block))
                first += len(block)
                if chunk.size >= CHUNK_LINKS:
                    yield chunk.rows()
                    number, chunk = number + 1, None
        if chunk:
            yield chunk.rows()

    id_type = id_field.dataType.simpleString()
    path = fresh_dir(spark, "token-links")
    schema = f"chunk long, doc_id {id_type}, {_COUNTS}, places binary, times binary, links array<long>, holders array<long>"
    documents.select("doc_id", "text").mapInArrow(align, schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    asked = stored.filter("links IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("links", "holders")).alias("place", "x")) \
        .select("chunk", "place", "x.links", "x.holders")
    # a byte-level token has at most as many partners as there are pieces
    partners = Window.partitionBy(F.shiftright("links", 32))
    totals = (asked.groupBy("links").agg(F.sum("holders").alias("documents"))
              .withColumn("best", F.col("documents") == F.max("documents").over(partners)))
    answers = asked.select("chunk", "place", "links").join(totals, "links").select(F.col("chunk").alias("part"), "place", "documents", "best")

    def add_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        count, best = np.zeros((2, answers.num_rows), np.int64)
        place = answers.column("place").to_numpy()
        count[place], best[place] = answers.column("documents").to_numpy(), answers.column("best").to_numpy()
        sums = []
        for places, times in zip(rows.column("places"), rows.column("times")):
            places, times = (np.frombuffer(x.as_buffer(), "<u4") for x in (places, times))
            sums.append((int(best[places] @ times), int(count[places] @ times)))
        rows = rows.drop_columns(["chunk", "places", "times"])
        return rows.append_column("n_best", pa.array([s[0] for s in sums], pa.int64())) \
            .append_column("count_sum", pa.array([s[1] for s in sums], pa.int64()))

    out = StructType([id_field, *StructType.fromDDL(_COUNTS).fields, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return (stored.filter("links IS NULL").drop("links", "holders").groupBy("chunk").cogroup(answers.groupBy("part"))
            .applyInArrow(add_up, out)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
