"""Mix documents to target token totals per domain when each document belongs to several domains in part.

A classifier trained on labelled documents gives every document a membership in each domain.
Projected gradient descent then finds nonnegative rates, how often to use each document, whose
expected tokens per domain match the targets in the least-squares sense while staying
close to using everything once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.text_blocks import text_blocks
from feedlens.session import fresh_dir

FEATURES = 512
SAMPLE_ROWS = 8_000
#: Memberships are kept in steps of one hundredth, so that equal ones can be added up before fitting.
STEPS = 100
#: Gradient steps between two looks at whether the mix must grow to keep every document.
GROW_EVERY = 8


def pair_shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Share of each hashed pair of neighbouring bytes in a text (square root), and its word count, a block of texts at a time."""
    for block in text_blocks(texts):
        block = block.lower()
        data = block.data.astype(np.int64)
        owner = np.repeat(np.arange(block.n), np.diff(block.bounds))
        pair = (data[:-1] * 167 + data[1:] * 31) % FEATURES if len(data) else data
        same = owner[:-1] == owner[1:]
        counts = np.bincount(owner[:-1][same] * FEATURES + pair[same], minlength=block.n * FEATURES)
        counts = counts.reshape(block.n, FEATURES)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)), np.bincount(block.words()[2], minlength=block.n)


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posterior(self, shares: np.ndarray) -> np.ndarray:
        z = shares @ self.weights + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def train_domain_model(labelled: DataFrame, domains: list[str], sample_rows: int = SAMPLE_ROWS,
                       steps: int = 300, decay: float = 1e-4) -> DomainModel:
    """Softmax regression on at most ``sample_rows`` rows of ``labelled`` (doc_id, text, domain).

    The sample is the rows of least hash; rows of other or null domains are ignored. Without any
    row, every text gets equal memberships.
    """
    order = F.xxhash64("doc_id", F.lit("domain sample"))
    picked = (labelled.filter(F.col("domain").isin(domains)).select("doc_id", "domain").orderBy(order).limit(sample_rows))
    features = F.arrow_udf(lambda t: pa.array([row for shares, _ in pair_shares(t) for row in shares.astype(np.float32)], pa.list_(pa.float32())), "array<float>")
    rows = (labelled.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("domain", features("text").alias("features")).toPandas())
    weights, bias = np.zeros((FEATURES, len(domains))), np.zeros(len(domains))
    if len(rows):
        x, y = np.array(rows["features"].tolist(), np.float64), np.eye(len(domains))[rows["domain"].map(domains.index)]
        model = DomainModel(domains, weights, bias)
        speed_w, speed_b = np.zeros_like(weights), np.zeros_like(bias)
        for _ in range(steps):
            error = (model.posterior(x) - y) / len(x)
            speed_w = 0.9 * speed_w - 2.0 * (x.T @ error + decay * model.weights)
            speed_b = 0.9 * speed_b - 2.0 * error.sum(axis=0)
            model.weights, model.bias = model.weights + speed_w, model.bias + speed_b
        return model
    return DomainModel(domains, weights, bias)


def domain_memberships(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``n_tokens`` (words) and ``membership``, hundredths per domain in the model's order.

    Null and empty texts have no tokens and the membership of an empty text. Other columns stay.
    """
    def members(texts: pa.Array) -> pa.Array:
        words, steps = [], []
        for shares, counts in pair_shares(texts):
            words += counts.tolist()
            steps += list(np.rint(model.posterior(shares) * STEPS).astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(steps, pa.list_(pa.int32()))],
                                          ["n_tokens", "membership"])

    udf = F.arrow_udf(members, "n_tokens long, membership array<int>")
    return (documents.withColumn("__member", udf("text"))
            .withColumns({"n_tokens": F.col("__member.n_tokens"), "membership": F.col("__member.membership")}).drop("__member"))


@dataclass
class MixingPlan:
    """The gradient steps taken: a document's rate follows from its membership and these alone."""

    steps: list[list[float]]
    pull: float
    least: float = 0.0

    def rate(self, membership: np.ndarray) -> np.ndarray:
        rate = np.ones(len(membership))
        for step in self.steps:
            rate = np.maximum(self.least, rate - membership @ np.array(step) - self.pull * (rate - 1))
        return rate


def fit_rates(members: DataFrame, targets: dict[str, float], total_tokens: float | None = None,
              pull: float = 1e-4, max_steps: int = 40, tolerance: float = 1e-3) -> MixingPlan:
    """Rates whose expected tokens per domain match ``targets`` (shares, in the order of the model's domains).

    Without ``total_tokens`` no document is dropped: no rate is below 1, and the mix grows until the domain
    that has most for its share, with what raised documents add to it, is no longer above its target. Each step is one
    aggregation over the table of distinct memberships: the token totals under the current rates
    come back, one number per domain, and their relative misses are the next step. Domains without any
    token are left out. An empty table needs no steps.
    """
    share = np.array(list(targets.values())) / sum(targets.values())
    places = range(len(share))
    path = fresh_dir(members.sparkSession, "membership-totals")
    members.groupBy("membership").agg(F.sum("n_tokens").alias("n_tokens")).filter("n_tokens > 0").write.parquet(path)
    cells = members.sparkSession.read.schema("membership array<int>, n_tokens long").parquet(path)
    plan = MixingPlan([], pull, 0.0 if total_tokens else 1.0)

    def totals() -> np.ndarray:
        rate = F.arrow_udf(lambda m: pa.array(plan.rate(np.array(m.flatten()).reshape(len(m), -1) / STEPS)), "double")
        used = cells.withColumn("used", F.col("n_tokens") * rate("membership"))
        row = used.agg(*[F.sum(F.col("used") * F.col("membership")[i] / STEPS) for i in places]).first()
        return np.array([v or 0.0 for v in row])

    available = totals()
    there = available > 0
    if not there.any():
        return plan
    total = total_tokens or 0.0
    for step in range(max_steps):
        used = totals() if step else available
        if not total_tokens and step % GROW_EVERY == 0:
            total = max(total, (used[there] / share[there]).max())
        miss = np.where(there, (used - share * total) / np.where(there, available, 1), 0.0)
        if np.abs(miss).max() < tolerance:
            break
        plan.steps.append(miss.tolist())
    return plan


def apply_rates(members: DataFrame, plan: MixingPlan) -> DataFrame:
    """Add ``rate`` and ``copies``: its whole part, and one more for a share of documents equal to the rest.

    Which documents get the extra copy depends on a hash of ``doc_id`` only.
    """
    rate = F.arrow_udf(lambda m: pa.array(plan.rate(np.array(m.flatten()).reshape(len(m), -1) / STEPS)), "double")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return members.withColumn("rate", rate("membership")).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
