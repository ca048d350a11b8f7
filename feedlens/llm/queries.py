"""Corpus jobs over a store folder: each applies one operator to a whole table and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlens.llm import (centroid_clusters, host_rules, licences, lm_score, mixing, near_duplicates, neighbours, packing, quality,
                          repeats, secrets, token_alignment, warc)
from feedlens.session import fresh_dir


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/{name}.parquet")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back, so later steps do not repeat it."""
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(parts: int) -> Column:
    """A document's fold, from its id alone; fold 1 is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_quality(spark: SparkSession, store_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two folds in three."""
    documents = read_table(spark, store_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, store_dir, "labels").select("doc_id", "quality")
    model = quality.train_quality_model(documents.filter(fold(3) != 1), labels.filter(fold(3) != 1))
    scored = quality.score_quality(documents, model, "score")
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def host_rule_verdicts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Text measures of every document, its own verdict, and whether it stays after its source is judged."""
    documents = read_table(spark, store_dir, "documents")
    measured = stored(spark, documents.select("doc_id", "source", host_rules.text_measures("text").alias("measures")),
                      "text-measures")
    judged = host_rules.judge_documents(measured)
    return judged.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                         "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept")


def _joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document, with a digest of those found by fixed patterns."""
    found = secrets.scan_secrets(read_table(spark, store_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("guess"),
                        F.sha2(_joined(by_pattern), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 2048 tokens."""
    documents = read_table(spark, store_dir, "documents").select("doc_id", "text")
    packed = packing.pack_documents(documents, tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicates_of_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Groups of documents that share four fifths or more of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, store_dir, "documents"))


def embedding_neighbours(spark: SparkSession, store_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    embeddings = read_table(spark, store_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)


#: Share of tokens each language gets in the training mix.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def mixing_rates(spark: SparkSession, store_dir: str) -> DataFrame:
    """How often each document enters a training mix with fixed token shares of four languages."""
    documents = read_table(spark, store_dir, "documents").select("doc_id", "text", "lang")
    labelled = documents.select("doc_id", "text", F.col("lang").alias("domain"))
    model = mixing.train_domain_model(labelled, list(LANGUAGE_TARGETS))
    members = stored(spark, mixing.domain_memberships(documents.select("doc_id", "text"), model).drop("text"), "memberships")
    plan = mixing.fit_rates(members, LANGUAGE_TARGETS)
    return mixing.apply_rates(members, plan).select("doc_id", "n_tokens", "membership", "rate", "copies")


def repeated_passages(spark: SparkSession, store_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere, as sizes and a digest."""
    kept = repeats.remove_repeats(read_table(spark, store_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents in four folds out of five."""
    documents = read_table(spark, store_dir, "documents").select("doc_id", "text", (fold(5) != 1).alias("train"))
    return lm_score.score_documents(documents).withColumn("held_out", fold(5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_licences(spark: SparkSession, store_dir: str) -> DataFrame:
    """Licence statements of every document: how many, their families, and those confirmed by a known notice.

    A document without a statement has none: 0 and two empty lists.
    """
    documents = read_table(spark, store_dir, "documents").select("doc_id", "text")
    found = licences.scan_licences(documents, licences.train_licence_model(documents))
    families = lambda of: F.sort_array(F.collect_set(of))
    per_document = found.groupBy("doc_id").agg(F.count("*").alias("n_statements"), families("family").alias("families"),
                                               families(F.when(F.col("confirmed"), F.col("family"))).alias("confirmed_families"))
    or_none = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return documents.select("doc_id").join(per_document, "doc_id", "left").select(
        "doc_id", F.coalesce("n_statements", F.lit(0)).alias("n_statements"), or_none("families"), or_none("confirmed_families"))


def archived_pages(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every page as its record in web archives written from the table, read back."""
    path = fresh_dir(spark, "archives")
    warc.write_pages(read_table(spark, store_dir, "pages"), path)
    return warc.read_pages(spark, path).filter("damage IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_clusters(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every embedding of 64 components with its nearest of 16 centroids, after three rounds."""
    assigned, clusters = centroid_clusters.cluster_vectors(read_table(spark, store_dir, "embeddings").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return (assigned.join(F.broadcast(clusters.select("cluster", "cluster_inertia", "inertia", digest)), "cluster")  # 16 rows
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def aligned_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_table(spark, store_dir, "documents").select("doc_id", "text"), tokenizer_file(),
                                        os.path.join(folder, "piece_bpe_32k.model"))
