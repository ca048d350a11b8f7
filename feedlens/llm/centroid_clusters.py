"""Exact clustering around centroids, with zone maps that spare most comparisons where vectors lie close together.

Vectors are put in the order of a Hilbert curve, so neighbours on the curve are neighbours in space, and cut into
blocks. Each block keeps the smallest and largest value of every component. The distance from that box to
a centroid is at least what any of its vectors has, so centroids further away than another one can be at
most are out for the whole block. Only the others are compared, vector by vector; a block left with
one adds its stored sum without a look at its vectors. All arithmetic is on integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from feedlens.session import fresh_dir

BLOCK_ROWS = 256
#: The curve runs through the components that vary most, each cut into 2 ** CURVE_BITS steps.
CURVE_AXES, CURVE_BITS = 9, 7
#: Scaled components beyond this size count as this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Up to this size, sums of products are exact in double precision, which is faster.
EXACT_DOUBLE = 1 << 22


def curve_position(steps: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve of points whose coordinates are 0 .. 2 ** bits - 1, one row each.

    From the highest bit down, each coordinate's bit decides whether the finer bits of the first coordinate are mirrored
    or exchanged with its own; the Gray code of the bits left is the place.
    """
    x = steps.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in range(len(x)):
            high = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(high, finer, swapped)
            x[axis] ^= swapped
    place, ones = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            ones ^= x[axis] >> bit & 1
            place = place << 1 | ones
    return place


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest <= EXACT_DOUBLE else np.int64
    x, c = vectors.astype(kind), centroids.astype(kind)
    if kind is np.int64:
        return np.stack([((x - one) ** 2).sum(axis=1) for one in c], axis=1)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box whether each centroid can be the nearest of a vector inside."""
    beyond = np.maximum(np.maximum(low[:, None] - centroids, centroids - high[:, None]), 0)
    reach = np.maximum(np.abs(centroids - low[:, None]), np.abs(centroids - high[:, None]))
    return (beyond ** 2).sum(axis=2) <= (reach ** 2).sum(axis=2).min(axis=1, keepdims=True)


def _blocks(width: int):
    """Cut sorted rows into blocks: their ids, values, box and sum."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = _matrix(batch.column("vector"), width), batch.column("vec_id")
            starts = range(0, len(x), BLOCK_ROWS)
            ends = pa.array([*starts, len(x)], pa.int32())
            parts = [x[s:s + BLOCK_ROWS] for s in starts]
            packed = lambda values: pa.array([v.astype("<i8").tobytes() for v in values], pa.binary())
            yield pa.RecordBatch.from_pydict({
                "ids": pa.ListArray.from_arrays(ends, ids),
                "vectors": pa.array([p.astype("<i4").tobytes() for p in parts], pa.binary()),
                "low": packed([p.min(axis=0) for p in parts]), "high": packed([p.max(axis=0) for p in parts]),
                "total": packed([p.sum(axis=0, dtype=np.int64) for p in parts])})
    return build


def _boxes(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(batch.column(name).to_pylist()), "<i8").reshape(-1, width) for name in ("low", "high", "total")]


def _members(centroids: np.ndarray):
    """Sum and number of the vectors nearest to each centroid, by component; the last component is the number."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            low, high, total = _boxes(batch, width)
            possible = candidates(low, high, centroids)
            for i, row in enumerate(possible):
                near = np.flatnonzero(row)
                values = batch.column("vectors")[i].as_buffer()
                if len(near) == 1:
                    sums[near[0], :width] += total[i]
                    sums[near[0], width] += values.size // (4 * width)
                    continue
                x = np.frombuffer(values, "<i4").reshape(-1, width)
                own = near[_squares(x, centroids[near]).argmin(axis=1)]
                np.add.at(sums, own, np.append(x, np.ones((len(x), 1), np.int64), axis=1))
        cluster, component = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (cluster, component, sums)], ["cluster", "component", "total"])
    return add


def _assign(centroids: np.ndarray):
    """Nearest centroid of every vector, ties to the smaller number, and its squared distance."""
    width = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high, _ = _boxes(batch, width)
            for i, row in enumerate(candidates(low, high, centroids)):
                near = np.flatnonzero(row)
                squares = _squares(np.frombuffer(batch.column("vectors")[i].as_buffer(), "<i4").reshape(-1, width), centroids[near])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(near[squares.argmin(axis=1)].astype(np.int32)),
                     pa.array(squares.min(axis=1))], ["vec_id", "cluster", "distance"])
    return assign


def whole_vectors(embeddings: DataFrame, width: int, scale: float) -> DataFrame:
    """Rows whose ``embedding`` has ``width`` finite components, with ``vector``: each times ``scale``, rounded down."""
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return embeddings.filter((F.size("embedding") == width) & finite).select("vec_id", scaled.alias("vector"))


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: float = 64,
                    seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Cluster rows of (vec_id, embedding); returns the assignments and the clusters.

    Assignments have ``vec_id``, ``cluster`` and ``distance``, the squared distance to its centroid in scaled integers.
    Clusters, at most ``clusters`` rows, have ``cluster``, ``centroid``, ``cluster_inertia`` (sum of its distances)
    and ``inertia`` (of all). Vectors that are null, of another width or hold null or non-finite
    components take no part. The first centroids are the vectors whose ids have the smallest hashes under ``seed``, or
    all vectors if there are fewer; ids may be null and repeat, each row counts. An empty
    table has no clusters.
    """
    spark = embeddings.sparkSession
    path = fresh_dir(spark, "centroid-clusters")
    id_field = embeddings.schema["vec_id"]
    kept = whole_vectors(embeddings, width, scale)
    start = (kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector")
             .limit(clusters).collect())
    out = StructType([id_field, StructField("cluster", IntegerType()), StructField("distance", LongType())])
    clusters_schema = "cluster int, centroid array<long>, cluster_inertia long, inertia long"
    if not start:
        return spark.createDataFrame([], out), spark.createDataFrame([], clusters_schema)
    centroids = np.array([r.vector for r in start], np.int64)

    numbers = array_to_vector(F.col("vector").cast("array<double>"))
    spread = kept.select(Summarizer.metrics("mean", "std").summary(numbers).alias("s")).first().s
    mean, std = spread.mean.toArray(), spread.std.toArray()
    axes = np.argsort(-std, kind="stable")[:CURVE_AXES]
    low, step = mean[axes] - 2 * std[axes], np.maximum(4 * std[axes], 1e-9) / (1 << CURVE_BITS)

    def place(vectors: pa.Array) -> pa.Array:
        steps = np.clip((_matrix(vectors, width)[:, axes] - low) / step, 0, (1 << CURVE_BITS) - 1)
        return pa.array(curve_position(steps))

    id_type = id_field.dataType.simpleString()
    schema = f"ids array<{id_type}>, vectors binary, low binary, high binary, total binary"
    # the hash spreads a vector that is very common over several tasks
    (kept.withColumn("place", F.arrow_udf(place, "long")("vector")).withColumn("spread", F.xxhash64("vec_id"))
     .repartitionByRange("place", "spread").sortWithinPartitions("place", "spread").select("vec_id", "vector")
     .mapInArrow(_blocks(width), schema).write.parquet(f"{path}/blocks"))
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks")

    for _ in range(rounds):
        members = (blocks.mapInArrow(_members(centroids), "cluster long, component long, total long")
                   .groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect())
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for row in members:
            sums[row.cluster, row.component] = row.total
        filled = sums[:, width] > 0
        centroids[filled] = sums[filled, :width] // sums[filled, width:]

    blocks.mapInArrow(_assign(centroids), out).write.parquet(f"{path}/assigned")
    assigned = spark.read.schema(out).parquet(f"{path}/assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = [(i, c.tolist(), inertia.get(i, 0), sum(inertia.values())) for i, c in enumerate(centroids)]
    return assigned, spark.createDataFrame(found, clusters_schema)
