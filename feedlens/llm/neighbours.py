"""Approximate nearest neighbours with cross-polytope hashing and multiprobe tables.

A table's hash turns a unit vector by a fast pseudo-random rotation and names the signed axis it
then lies closest to; near vectors often share that axis. Every vector is stored under its own
axis in each table, a query looks under its closest few axes, and whatever it meets there
is ranked by the exact inner product. Vectors of similar length have tables of their own, so a few long ones
do not blur the rest. Lengths that few vectors have, and queries that meet too few, are compared exactly.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from feedlens.session import fresh_dir

TABLES = 12
PROBES = 12
#: Vectors of one bucket compared in one task; larger buckets are split.
BLOCK_ROWS = 4096
#: Lengths of one set of tables differ by this factor at most.
BAND_RATIO = 1.25
_COPIES_SALT = 64


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random sign flips and a Hadamard transform; the width must be a power of two."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, vectors.shape[1]))
    out = vectors
    for flips in signs:
        out = out * flips
        step = 1
        while step < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), -1)
            step *= 2
    return out


def unit_rows(vectors: np.ndarray, norms: np.ndarray, padded: int) -> np.ndarray:
    """Rows of unit length with ``padded`` coordinates, a power of two.

    ``norms`` holds the largest length among the candidates that each vector is searched with. Shorter vectors get
    the length they lack in the last coordinate: the largest inner product then is the smallest angle.
    """
    out = np.zeros((len(vectors), padded))
    out[:, :vectors.shape[1]] = vectors / norms[:, None]
    if padded > vectors.shape[1]:
        out[:, -1] = np.sqrt(np.maximum(0.0, 1 - (np.linalg.norm(vectors, axis=1) / norms) ** 2))
    return out


def probe_buckets(rotated: list[np.ndarray], probes: int) -> np.ndarray:
    """The ``probes`` closest buckets of each row, closest first; a bucket joins one signed axis of each rotation."""
    codes = scores = None
    for turned in rotated:
        both = np.concatenate([turned, -turned], axis=1)
        near = np.argsort(-both, axis=1, kind="stable")[:, :probes]
        value = np.take_along_axis(both, near, axis=1)
        if codes is None:
            codes, scores = near.astype(np.int64), value
            continue
        mixed = (codes[:, :, None] * both.shape[1] + near[:, None, :]).reshape(len(near), -1)
        total = (scores[:, :, None] + value[:, None, :]).reshape(len(near), -1)
        best = np.argsort(-total, axis=1, kind="stable")[:, :probes]
        codes, scores = np.take_along_axis(mixed, best, axis=1), np.take_along_axis(total, best, axis=1)
    return codes


def _hash_rows(units: np.ndarray, tables: int, axes: int, probes: int) -> np.ndarray:
    """Buckets of each row in every table: shape (rows, tables, probes)."""
    return np.stack([probe_buckets([rotate(units, 1000 * t + k) for k in range(axes)], probes)
                     for t in range(tables)], axis=1)


def _best(groups: pa.Table, queries: pa.Table, keep: int) -> pa.Table:
    """The ``keep`` nearest vectors of one bucket block for each query that looks into it."""
    stack = lambda table: np.array(table.column("vector").combine_chunks().flatten()).reshape(table.num_rows, -1)
    key = groups.column("key").to_numpy()
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if groups.num_rows and queries.num_rows:
        vectors, asked, query_key = stack(groups), stack(queries), queries.column("key").to_numpy()
        for at in range(0, len(asked), 512):
            score = asked[at:at + 512] @ vectors.T
            take = min(keep, score.shape[1])
            near = np.argpartition(-score, take - 1, axis=1)[:, :take]
            out.append((np.repeat(query_key[at:at + 512], take), key[near].ravel(),
                        np.take_along_axis(score, near, axis=1).ravel()))
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.table({"query": columns[0], "key": columns[1], "score": columns[2]})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", tables: int = TABLES, probes: int = PROBES,
                       axes: int = 1) -> DataFrame:
    """The ``k`` rows of largest inner product found for each row where ``is_query`` holds.

    Columns query_id, rank (from 1), vec_id, score; ties go to the smaller id, a row never finds itself.
    Rows whose vector is null, zero, of another length than most, or holds a null or non-finite
    number take no part. With ``axes`` above 1 each table has (twice the width) ** axes buckets:
    raise it by one for every hundredfold growth, with more ``probes``.

    Equal vectors are searched once: copies keep their ``k + 1`` smallest ids, all that a result can
    hold. Buckets are split into blocks of ``BLOCK_ROWS``, so no task depends on how full one is.
    Only rows in tables of more than ``BLOCK_ROWS`` vectors of similar length can be missed, and a query
    always gets ``k`` rows if there are as many.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "neighbours")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    values = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).alias("id"), values.alias("vector"), is_query.alias("asks")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)).withColumn("key", F.xxhash64("vector"))
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], schema)
    usable = usable.filter(F.size("vector") == width["width"])
    first_ids = lambda ids: F.slice(F.sort_array(ids), 1, k + 1)
    copies = (usable.groupBy("key", (F.xxhash64("id") % _COPIES_SALT).alias("salt"))
              .agg(F.first("vector").alias("vector"), first_ids(F.collect_list("id")).alias("ids"), F.max("asks").alias("asks"))
              .groupBy("key").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks"),
                                  first_ids(F.flatten(F.collect_list("ids"))).alias("ids")))
    distinct = store(copies, "distinct")
    again = lambda: spark.read.schema(distinct.schema).parquet(f"{path}/distinct")  # joined with itself below
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # rounded, so that lengths of about one share a band
    in_bands = lambda: again().withColumn("length", length).withColumn("band", F.round(F.log("length") / math.log(BAND_RATIO)))
    bands = in_bands().groupBy("band").agg(F.count("*").alias("n"), F.min("length").alias("shortest"),
                                           F.max("length").alias("longest"), F.sum(F.size("ids")).alias("ids")).collect()
    large = [b for b in bands if b["n"] > BLOCK_ROWS]
    uneven = any(b["shortest"] < b["longest"] * (1 - 1e-6) for b in large)
    padded = 1 << (width["width"] + uneven - 1).bit_length()
    places = F.broadcast(spark.createDataFrame([(b["band"], i, b["longest"]) for i, b in enumerate(large)],
                                               "band double, place long, longest double"))

    def hashed(rows: DataFrame, norm: str, probes: int) -> DataFrame:
        """The ``probes`` closest buckets of each row in every table."""
        def buckets(column: pa.Array, norms: pa.Array) -> pa.Array:
            matrix = np.array(column.flatten()).reshape(len(column), -1)
            codes = _hash_rows(unit_rows(matrix, np.array(norms), padded), tables, axes, probes)
            codes = codes * tables + np.arange(tables)[None, :, None]
            return pa.array(list(codes.reshape(len(codes), -1)), pa.list_(pa.int64()))
        return rows.withColumn("code", F.explode_outer(F.arrow_udf(buckets, "array<long>")("vector", norm)))

    def compared(stored: DataFrame, asked: DataFrame, name: str) -> DataFrame:
        """The ``k + 1`` best ids for each query among the vectors that share a bucket with it."""
        blocks = lambda rows, part: rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(part))
        sizes = store(blocks(stored, "parts").join(blocks(asked, "query_parts"), "bucket"), f"sizes-{name}")

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            """Each row in one of its side's parts, once for every part of the other side."""
            parts = {own: F.pmod(F.xxhash64("key"), F.col(own)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
            return rows.join(sizes, "bucket").select("key", "vector", "bucket", *[
                parts[side].alias(f"{side[0]}_part") for side in ("parts", "query_parts")])

        group = ["bucket", "p_part", "q_part"]
        found = (dealt(stored, "parts", "query_parts").groupBy(*group)
                 .cogroup(dealt(asked, "query_parts", "parts").groupBy(*group))
                 .applyInArrow(lambda left, right: _best(left, right, k + 1), "query long, key long, score double"))
        # one score for a pair however often it was met, then the ids behind each vector
        nearest = (found.groupBy("query", "key").agg(F.max("score").alias("score"))
                   .join(again().select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id")))
        return store(ranked(nearest, "query").filter(F.col("rank") <= k + 1).drop("rank"), name)

    ranked = lambda rows, by: rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "vec_id")))
    everywhere = F.lit(-1).cast("long").alias("bucket")
    queries = lambda: again().filter("asks")
    stored, asked = [], []
    if len(large) < len(bands):
        stored.append(in_bands().join(places, "band", "left_anti").select("key", "vector", everywhere))
        asked.append(queries().select("key", "vector", everywhere))
    if large:
        bucket = (F.col("code") * len(large) + F.col("place")).alias("bucket")
        stored.append(hashed(in_bands().join(places, "band"), "longest", 1).select("key", "vector", bucket))
        asked.append(hashed(queries().withColumn("length", length), "length", probes).crossJoin(places).select("key", "vector", bucket))
    short = compared(reduce(DataFrame.unionByName, stored), reduce(DataFrame.unionByName, asked), "nearest")

    enough = min(k + 1, sum(b["ids"] for b in bands))
    served = short.groupBy("query").count().filter(F.col("count") >= enough).select(F.col("query").alias("key"))
    left = store(queries().join(served, "key", "left_anti").select("key", "vector", everywhere), "left")
    if not left.isEmpty():
        whole = compared(again().select("key", "vector", everywhere), left, "whole")
        short = short.join(left.select(F.col("key").alias("query")), "query", "left_anti").unionByName(whole)
    asking = usable.filter("asks").select(F.col("id").alias("query_id"), F.col("key").alias("query"))
    return ranked(asking.join(short, "query").filter("query_id <> vec_id"), "query_id").filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
