"""Host-level quality rules: documents fail simple text rules, hosts are judged by their shrunk failure rates.

A rule that misfires on single documents is reliable over a whole host. So failures are summed
per host, each host's rate is shrunk towards the corpus with a beta prior fitted to all hosts
(few documents: close to the corpus mean; many: close to the host's own rate), and the verdict
on the host is joined back to its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from feedlens.llm.text_blocks import text_blocks, within_text, word_runs

WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether it stood earlier already."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order[1:]] = same
    later[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def measure_texts(texts: pa.Array) -> pa.Array:
    """The ``MEASURES`` of each text; a null or empty text has no words, one line and zeros otherwise."""
    columns: list[list[np.ndarray]] = [[] for _ in MEASURES]
    for block in text_blocks(texts):
        start, end, text = block.words()
        per_text = lambda index: np.bincount(index, minlength=block.n)
        wordlike = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum((block.data & 0xC0) != 0x80, out=wordlike[1:])
        chars = np.bincount(text, wordlike[end] - wordlike[start], minlength=block.n).astype(np.int64)
        runs, first = word_runs(block.hashes(start, end), text, WINDOW)
        covered = np.zeros(len(start) + 1, np.int64)
        repeated = first[_repeated(within_text(runs, text[first]))[0]]
        covered[repeated] += 1
        covered[repeated + WINDOW] -= 1
        line_start, line_end, line_text = block.lines()
        filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
        keys = within_text(block.hashes(line_start[filled], line_end[filled]), line_text[filled])
        for column, values in zip(columns, (
                per_text(text), chars, block.count(_SYMBOL[block.data]), per_text(line_text),
                per_text(line_text[filled][_repeated(keys)[1]]), per_text(text[np.cumsum(covered[:-1]) > 0]))):
            column.append(values)
    arrays = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64()) for c in columns]
    return pa.StructArray.from_arrays(arrays, MEASURES)


def text_measures(text: str = "text") -> Column:
    """The measures of a text column, as one struct."""
    return F.arrow_udf(measure_texts, ", ".join(f"{name} long" for name in MEASURES))(text)


def document_fails(measures: str = "measures") -> Column:
    """A document's own verdict: too few words, or over a fifth of them in repeated five-word windows."""
    m = F.col(measures)
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rule_failures(measures: str = "measures") -> dict[str, Column]:
    """The rules summed per host."""
    m = F.col(measures)
    return {
        "document": document_fails(measures),
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "lines": 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    }


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, shrunk failure rate of each rule, and ``host_kept``.

    A host is refused when any shrunk rate exceeds ``max_rate``. The beta prior of a rule has the
    mean of all hosts' rates and the variance left after taking off what chance alone would
    give; when chance explains everything, all hosts get nearly the corpus rate. A null host
    gets no row. The prior is two numbers per rule, the only values that reach the driver.
    """
    rules = rule_failures()
    hosts = measured.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), *[F.sum(fails.cast("long")).alias(rule) for rule, fails in rules.items()])
    moments = []
    for rule in rules:
        rate = F.col(rule) / F.col("n_docs")
        moments += [F.avg(rate).alias(f"{rule}_mean"), F.var_pop(rate).alias(f"{rule}_var")]
    prior = hosts.agg(F.avg(1 / F.col("n_docs")).alias("inverse_n"), *moments).first()
    rates = []
    for rule in rules:
        mean, var = prior[f"{rule}_mean"] or 0.0, prior[f"{rule}_var"] or 0.0
        mean = min(max(mean, 1e-6), 1 - 1e-6)
        between = max(var - mean * (1 - mean) * (prior["inverse_n"] or 0.0), 1e-6)
        strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4)
        rates.append(((F.col(rule) + mean * strength) / (F.col("n_docs") + strength)).alias(f"{rule}_rate"))
    judged = hosts.select("host", "n_docs", *rates)
    worst = F.greatest(*[F.col(f"{rule}_rate") for rule in rules])
    return judged.withColumn("host_kept", worst <= max_rate)


def judge_documents(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their ``measures``.

    ``kept`` is false for a document that fails its own rules and for every document of a refused
    host. Documents without a host stand for themselves. All columns and repeated rows stay.
    ``measured`` is read twice, so store it first.
    """
    verdicts = host_verdicts(measured, host, max_rate).select(
        F.col("host").alias("__host"), F.col("host_kept").alias("__host_kept"))
    joined = measured.join(verdicts, F.col(host) == F.col("__host"), "left")
    failed = document_fails()
    return (joined.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("__host_kept"), F.lit(True)))
            .drop("__host", "__host_kept"))
