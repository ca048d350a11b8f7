"""Quality classifier trained from trusted positives and unlabelled text (positive-unlabelled learning).

Known good documents are easy to name; bad ones come in too many forms to collect. The
classifier therefore minimises the non-negative unbiased risk: the loss of unlabelled text as
negatives, less the share that good text hidden in it contributes (its size is the class
prior), never letting that difference fall below zero, plus the loss of the positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.text_blocks import text_blocks

SAMPLE_ROWS = 20_000
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "markup": b"#*$%&<>^~@_=\\{}[]", "bar": b"|",
    "shout": b"!?", "stop": b".,;:", "line": b"\n",
}


def text_features(texts: pa.Array) -> np.ndarray:
    """Shape of each text, one row per text: sizes, character classes, word lengths, stuttering."""
    rows = []
    for block in text_blocks(texts):
        start, end, text = block.words()
        size = np.diff(block.bounds)
        words = np.bincount(text, minlength=block.n)
        per_word = np.maximum(words, 1)
        seen = np.bincount(block.data.astype(np.int64) + 0, minlength=256) > 0
        columns = [np.log1p(words), size / per_word]
        for letters in _CLASSES.values():
            member = np.zeros(256, bool)
            member[list(letters)] = True
            columns.append(block.count(member[block.data]) / per_word if (member & seen).any() else np.zeros(block.n))
        hashes = block.hashes(start, end)
        same = np.zeros(len(start), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        columns.append(np.bincount(text[same], minlength=block.n) / per_word)
        ratios = np.stack(columns, axis=1)
        rows.append(np.concatenate([ratios, np.log1p(50 * ratios[:, 2:])], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 2 + 2 * (len(_CLASSES) + 1)))


@dataclass
class QualityModel:
    """A logistic score over standardised text features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        z = np.clip((text_features(texts) - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(z @ self.weights + self.bias, -50, 50)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 1500, rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk of a logistic model with Adam.

    When the estimated negative risk falls below zero the model has begun to treat hidden
    positives as negatives; that step then climbs back along this part of the risk alone.
    Without positives or unlabelled rows the model scores everything with the class prior.
    """
    width = text_features(pa.array([""])).shape[1]
    prior = min(max(prior, 0.01), 0.99)
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))))
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    good, web = (np.hstack([np.clip((x - centre) / scale, -8, 8), np.ones((len(x), 1))]) for x in (positive, unlabelled))
    weights, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        margin_good, margin_web = good @ weights, web @ weights
        # logistic losses: log(1 + e^-m) as a positive, log(1 + e^m) as a negative
        p_good, p_web = (1 / (1 + np.exp(-np.clip(m, -50, 50))) for m in (margin_good, margin_web))
        negative_risk = np.logaddexp(0, margin_web).mean() - prior * np.logaddexp(0, margin_good).mean()
        negative_slope = web.T @ p_web / len(web) - prior * (good.T @ p_good) / len(good)
        positive_slope = prior * (good.T @ (p_good - 1)) / len(good)
        slope = positive_slope + negative_slope if negative_risk >= 0 else -negative_slope
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, scale, weights[:-1], float(weights[-1]))


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` documents with a trusted label and as many of unknown quality.

    ``labels`` has ``doc_id`` and ``quality``: rows of quality 1 are the trusted positives and the
    share of ones estimates the class prior; rows of other quality are only used for that
    share. ``documents`` are the texts that may be learned from. Samples are the rows of least
    hash, so they do not depend on row order; both are bounded, and only their features
    reach the driver.
    """
    known = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    order = F.xxhash64("doc_id", F.lit("quality sample"))
    positives = known.filter(F.col("quality") == 1).join(documents.select("doc_id"), "doc_id", "left_semi")
    picked = [ids.select("doc_id").orderBy(order).limit(sample_rows).withColumn("positive", F.lit(flag))
              for ids, flag in ((positives, True), (documents.select("doc_id").filter("doc_id IS NOT NULL"), False))]
    sample = picked[0].unionByName(picked[1])
    features = F.arrow_udf(lambda texts: pa.array(list(text_features(texts)), pa.list_(pa.float64())), "array<double>")
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("positive", features("text").alias("features")).toPandas())
    split = [np.array(rows.loc[rows["positive"] == flag, "features"].tolist()) for flag in (True, False)]
    return fit_positive_unlabelled(*split, prior=0.5 if prior is None else prior)


def score_quality(documents: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """Add the score of every text (0 to 1, higher is better); null texts score as empty ones.

    All columns stay, repeated rows keep equal scores, and an existing ``column`` is replaced.
    """
    score = F.arrow_udf(lambda texts: pa.array(model.score(texts), pa.float64()), "double")
    return documents.withColumn(column, score("text"))
