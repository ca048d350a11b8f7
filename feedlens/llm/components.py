"""Connected components of a table of links, computed with windows and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from feedlens.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: columns node, component.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Components become stars around their smallest
    node in a number of rounds that grows with the logarithm of their size. Each round is
    written to the shared folder, so a lost executor repeats one round at most. Links with a
    null end are ignored; an empty table has no nodes.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "components")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{path}/{name}")

    def checksum(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # a > b throughout: b is the candidate for a's component
    edges = store(links.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "start")
    state, rounds, node = checksum(edges), 0, Window.partitionBy("a")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).withColumn("m", F.min("b").over(node))
        large = (both.filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                 .withColumn("m", F.min("b").over(node)))
        # every node and its neighbours go to the smallest of them
        small = large.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        rounds += 1
        edges = store(small, f"round-{rounds}")
        before, state = state, checksum(edges)
        if before == state:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
