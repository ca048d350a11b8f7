"""Remove long byte strings that occur more than once in a corpus, by refining buckets of equal beginnings.

A string of ``LENGTH`` bytes can only repeat where a shorter piece of it does. So every possible
start is first put into a bucket named by one short gram inside its string, the one of least
hash, which equal strings have at the same place. Neighbouring starts share their bucket and travel
as one span. Spans whose whole surroundings are equal repeat as a whole; spans alone in their
bucket do not repeat. Only the starts of the remaining spans, the edges of repeated passages,
are refined one by one, by the buckets of their string's parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.text_blocks import TextBlock, mix, text_blocks
from feedlens.session import fresh_dir

LENGTH = 200
GRAM = 100


def _buckets(block: TextBlock, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Spans of string starts with a common least gram: text, first and last start, bucket, surroundings."""
    size, window = len(block.data), length - gram + 1
    none = np.zeros(0, np.int64)
    if size < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    at = np.arange(size - gram + 1)
    bits = np.uint64(max(24, int(size).bit_length()))
    least = block.hashes(at, at + gram) >> bits << bits | at.astype(np.uint64)
    span = 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[:len(least) - (window - span)], least[window - span:])
    owner = np.repeat(np.arange(block.n), np.diff(block.bounds))
    starts = np.flatnonzero(owner[:size - length + 1] == owner[length - 1:])
    chosen = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = owner[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    low, high, anchor = starts[first], starts[last], chosen[first]
    around = mix(block.hashes(low, high + length) + (anchor - low).astype(np.uint64))
    return text[first], low, high, block.hashes(anchor, anchor + gram), around


#: What is known of a row before rows meet: nothing, that its batch holds an equal one, or that it is settled.
_NEW, _DOUBLED, _SETTLED = 0, 1, 2
#: What a row is after they met: repeated as a whole, to be refined, or a known repeat that others are refined against.
_REPEATED, _REFINE, _WITNESS = 0, 1, 2
_ROW = "bucket long, around long, state int, key long, low int, high int"


def _rows(bucket, around, key, low, high) -> pa.RecordBatch:
    """Rows to compare. Of equal ones in a batch only the first goes to its bucket, so none grows with the copies."""
    order = np.lexsort((around, bucket))
    same = (bucket[order][1:] == bucket[order][:-1]) & (around[order][1:] == around[order][:-1])
    later, doubled = np.zeros(len(bucket), bool), np.zeros(len(bucket), bool)
    later[order[1:]], doubled[order[:-1]] = same, same
    state = np.where(later, _SETTLED, np.where(doubled, _DOUBLED, _NEW))
    bucket = np.where(later, mix(bucket + key.view(np.uint64) + low.astype(np.uint64)), bucket)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket.view(np.int64)), pa.array(around.view(np.int64)), pa.array(state, pa.int32()), pa.array(key),
         pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["bucket", "around", "state", "key", "low", "high"])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of every text, under the bucket of their common gram."""
    for batch in batches:
        keys = batch.column("key").to_numpy()
        parts = [[np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)]
        for block in text_blocks(batch.column("text")):
            text, low, high, bucket, around = _buckets(block)
            offset = block.bounds[text]
            for part, values in zip(parts, (bucket, around, keys[block.first + text], low - offset, high - offset)):
                part.append(values)
        yield _rows(*[np.concatenate(p) for p in parts])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every start of the spans to refine, under the bucket of its whole string."""
    for batch in batches:
        keys = batch.column("key").to_numpy()
        lists = batch.column("spans")
        flat, counts = lists.flatten(), lists.value_lengths().to_numpy(zero_copy_only=False)
        low, high = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        row = np.repeat(np.arange(len(keys)), counts)
        parts = [[np.zeros(0, t)] for t in (np.uint64, np.int64, np.int64)]
        for block in text_blocks(batch.column("text")):
            mine = (row >= block.first) & (row < block.first + block.n)
            size = (high - low + 1)[mine]
            start = np.repeat(low[mine] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
            owner = np.repeat(row[mine], size)
            at = start + block.bounds[owner - block.first]
            for part, values in zip(parts, (block.hashes(at, at + LENGTH), keys[owner], start)):
                part.append(values)
        string, key, start = (np.concatenate(p) for p in parts)
        yield _rows(string, string, key, start, start)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by bucket and surroundings with their neighbours; rows alone in a bucket go."""
    names = ["bucket", "around", "state", "key", "low", "high"]
    held = [np.zeros(0, np.int64)] * 6
    done = 0  # rows at the front of ``held`` that were judged already and only serve as neighbours

    def judged(rows: list[np.ndarray], first: int, last: int) -> pa.RecordBatch:
        bucket, around, state, key, low, high = rows
        near = bucket[1:] == bucket[:-1]
        same = near & (around[1:] == around[:-1])
        either = lambda x: np.concatenate([[False], x])[:len(bucket)] | np.concatenate([x, [False]])[:len(bucket)]
        repeated = either(same) | (state != _NEW)
        others = near & ~same
        # does the bucket hold other surroundings? At the ends of the rows at hand that is not known, and assumed
        starts = np.flatnonzero(np.concatenate([[True], ~near])) if len(bucket) else np.zeros(0, np.int64)
        mixed = np.add.reduceat(np.concatenate([[False], others]).astype(int), starts) > 0 if len(starts) else starts
        mixed = np.repeat(mixed, np.diff(np.append(starts, len(bucket))))
        if len(bucket):
            mixed |= (bucket == bucket[0]) | (bucket == bucket[-1])
        opens = np.concatenate([[True], ~same])[:len(bucket)]
        kind = np.where(repeated, _REPEATED, _REFINE)
        keep = (repeated | either(near)) & (np.arange(len(bucket)) >= first) & (np.arange(len(bucket)) < last)
        witness = keep & repeated & opens & mixed & (state != _SETTLED)
        take = np.concatenate([np.flatnonzero(keep), np.flatnonzero(witness)])
        kinds = np.concatenate([kind[keep], np.full(witness.sum(), _WITNESS)])
        return pa.RecordBatch.from_arrays([pa.array(key[take]), pa.array(low[take], pa.int32()), pa.array(high[take], pa.int32()),
                                           pa.array(kinds, pa.int32())], ["key", "low", "high", "kind"])

    for batch in batches:
        rows = [np.concatenate([h, batch.column(n).to_numpy()]) for h, n in zip(held, names)]
        if len(rows[0]) > 1:
            yield judged(rows, done, len(rows[0]) - 1)
            held, done = [r[-2:] for r in rows], 1
        else:
            held = rows
    yield judged(held, done, len(held[0]))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Sizes and digest of each text without the bytes that its spans of repeated strings cover."""
    out = []
    for text, ranges in zip(texts, spans):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        change = np.zeros(len(data) + 1, np.int64)
        if ranges.is_valid and len(ranges.values):
            low, high = (ranges.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            np.add.at(change, low, 1)
            np.add.at(change, high + LENGTH, -1)
        removed = np.cumsum(change[:-1]) > 0
        runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
        out.append({"n_bytes": len(data), "n_removed": int(removed.sum()), "n_spans": runs,
                    "kept": data[~removed].tobytes()})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                    ("kept", pa.binary())]))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    A byte goes when it lies in a string of ``LENGTH`` bytes that also starts anywhere else, in the
    same text or another; overlapping strings count, and all are judged on the input. Texts are
    UTF-8; null and empty texts have no bytes. Repeated rows are copies of each other, so long
    ones lose everything. Kept bytes may cut a character in two, so they are not text.
    """
    spark = documents.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_dir(spark, "repeats")
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))

    def judge(rows: DataFrame, name: str) -> DataFrame:
        (rows.repartition(tasks, "bucket").sortWithinPartitions("bucket", "around")
         .mapInArrow(_judge, "key long, low int, high int, kind int").write.parquet(f"{path}/{name}"))
        return spark.read.schema("key long, low int, high int, kind int").parquet(f"{path}/{name}")

    per_text = lambda rows: rows.groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    spans = judge(texts.select("key", "text").mapInArrow(_spans, _ROW), "spans")
    edges = per_text(spans.filter(F.col("kind") != _REPEATED).distinct())
    one_each = texts.select("key", "text").join(edges, "key")
    strings = judge(one_each.mapInArrow(_strings, _ROW), "strings")
    repeated = per_text(spans.unionByName(strings).filter(F.col("kind") == _REPEATED))
    cut = F.arrow_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    return texts.join(repeated, "key", "left").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
