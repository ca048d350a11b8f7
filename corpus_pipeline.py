"""A corpus made ready for training: good documents, one of each near copy, no secrets, mixed and packed.

Each stage takes the documents its predecessor kept and returns documents with the same columns; the
last returns token pieces with their places in training sequences. ``run`` stores what every
stage returns in the shared folder, so a restart or a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.llm import mixing, near_duplicates, packing, quality, secrets
from feedlens.llm.queries import LANGUAGE_TARGETS, read_table, stored, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train_quality_model(docs.select("doc_id", "text"), read_table(spark, store_dir, "labels"))
    return quality.score_quality(docs, model, "__score").filter(F.col("__score") >= 0.5).drop("__score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates, once.

    Rows are told apart by a key of their own: those without an id, or with the id of another text, stay.
    """
    keyed = stored(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("__row").alias("doc_id"), "text"))
    first = (keyed.select("__row", F.col("doc_id").alias("id")).join(groups.withColumnRenamed("doc_id", "__row"), "__row")
             .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "__row"))["__row"].alias("__row")))
    return keyed.join(first, "__row", "left_semi").select(*docs.columns)


def take_out_secrets(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Replace secrets by a mark; the documents stay."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Repeat documents of languages that are short of their share of the mix; none is dropped."""
    model = mixing.train_domain_model(docs.select("doc_id", "text", F.col("lang").alias("domain")), list(LANGUAGE_TARGETS))
    members = stored(spark, mixing.domain_memberships(docs, model), "memberships")
    rated = mixing.apply_rates(members, mixing.fit_rates(members, LANGUAGE_TARGETS))
    return rated.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), "copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Token pieces of all documents with their sequence and offset."""
    return packing.pack_documents(docs.select("doc_id", "text"), tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", take_out_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stages over the documents of a store folder."""
    docs = read_table(spark, store_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, store_dir), name.replace(" ", "-"))
    return docs
