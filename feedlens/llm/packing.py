"""Pack tokenised documents into fixed-length training sequences with bounded-space best-fit.

Texts are cut into token pieces of at most one sequence. Full pieces fill a sequence alone; the
rest go through an online best-fit packer that keeps a fixed number of sequences open, so its
memory is constant and every task packs its own share of the documents in one pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.byte_bpe import ByteBpe

SEQUENCE_TOKENS = 2048
OPEN_BINS = 4096
#: Pieces looked at together, the longest placed first: short ones then fill what long ones leave.
SORTED_RUN = 2000

PIECE_TYPE = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                 ("ids_crc32", pa.int64())]))
PIECE_DDL = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


def cut_pieces(ids: bytes, sequence_tokens: int = SEQUENCE_TOKENS) -> list[dict]:
    """Cut a document's little-endian 32-bit ids into pieces; only the first may be short.

    A remainder at the front leaves every other piece exactly one sequence long.
    """
    n = len(ids) // 4
    first = n % sequence_tokens or sequence_tokens
    bounds = [0, *range(min(first, n), n + 1, sequence_tokens)]
    return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def tokenize_pieces(documents: DataFrame, tokenizer_file: str, end_id: int = 0,
                    sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Replace ``text`` by the ``pieces`` of its token ids followed by ``end_id``.

    Null and empty texts are one piece holding the end token. Other columns and repeated rows stay.
    """
    tokenizer = ByteBpe.from_file(tokenizer_file)
    end = int(end_id).to_bytes(4, "little")

    def pieces(texts: pa.Array) -> pa.Array:
        encode = tokenizer.encode
        return pa.array([cut_pieces(encode(text.as_py() or "") + end, sequence_tokens) for text in texts], PIECE_TYPE)

    return documents.withColumn("pieces", F.arrow_udf(pieces, PIECE_DDL)("text")).drop("text")


class BestFit:
    """Online best-fit over at most ``open_bins`` open sequences.

    Bit f of ``free`` is set while some open sequence has exactly f free places, so the tightest
    fit is the lowest set bit at or above the length. When too many are open, the fullest closes.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free, self.open, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.capacity, self.made
            self.made += 1
        if room > length:
            if self.open == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            self.bins[room - length].append(number)
            self.free |= 1 << (room - length)
            self.open += 1
        return number, self.capacity - room

    def _take(self, room: int) -> int:
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.free &= ~(1 << room)
        self.open -= 1
        return number


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` between 1 and ``sequence_tokens``.

    Each partition packs the pieces it holds in short runs as they come. Sequence numbers are unique
    over all partitions; they may differ between runs, the packing rules do not.
    """
    schema = "sequence_id long, offset long, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name not in ("sequence_id", "offset"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 40
        packer = BestFit(sequence_tokens, open_bins)
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            placed = np.zeros((len(lengths), 2), np.int64)
            for at in range(0, len(lengths), SORTED_RUN):
                for i in at + np.argsort(-lengths[at:at + SORTED_RUN], kind="stable"):
                    placed[i] = packer.place(int(lengths[i]))
            kept = [(name, batch.column(name)) for name in batch.schema.names if name not in ("sequence_id", "offset")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(placed[:, 0] + base), pa.array(placed[:, 1]), *[c for _, c in kept]],
                ["sequence_id", "offset", *[name for name, _ in kept]])

    return pieces.mapInArrow(pack, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   open_bins: int = OPEN_BINS, tasks: int | None = None) -> DataFrame:
    """Tokenise ``documents`` and give every piece its sequence and offset.

    Pieces are dealt evenly over ``tasks`` partitions (default: the session's shuffle partitions)
    before packing: each task leaves a few sequences part-filled, so fewer tasks pack tighter.
    An empty table gives no pieces.
    """
    spark = documents.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = tokenize_pieces(documents, tokenizer_file, sequence_tokens=sequence_tokens)
    others = [c for c in cut.columns if c != "pieces" and c not in ("piece", "start", "length", "ids_crc32")]
    pieces = cut.select(*others, F.inline_outer("pieces"))
    return pack_pieces(pieces.repartition(tasks), sequence_tokens, open_bins)
