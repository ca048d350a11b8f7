"""Secret scans: fixed credential patterns, and values in a credential context that would be hard to guess.

A pattern cannot tell ``password = changeme`` from a live password. So every value that follows
a credential name is priced like an attacker would: a dynamic programme cuts it into the
cheapest sequence of known words, dates, repeats, keyboard walks and brute-force stretches, and
only values that take at least ``10 ** MIN_COST`` guesses are reported. Known words are those that the
scanned documents use most, so that prose after "password is" stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(r"""(?:pass(?:word|wd|code|phrase)?|pwd|secret|token|credentials?|api[_-]?key|access[_-]?key|"""
                     r"""private[_-]?key)["']?\x20*(?:[:=]|\x20is\x20)\x20*["']?([^\x20\x09-\x0D"'<>]{6,})""",
                     re.IGNORECASE | re.ASCII)
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
KINDS = ("assign", "access", "hex", "guess")
MIN_COST = 8.0
#: The most used words of a corpus told to every task, about 1 MB, and the uses that make a letter sequence a word.
WORDS_KEPT = 50_000
MIN_USES = 3

# Words people build passwords and placeholders from, most common first.
COMMON_WORDS = """
password admin welcome login user test secret example changeme qwerty letmein monkey dragon master hello
love money summer winter spring autumn baseball football soccer hockey shadow sunshine princess superman batman
michael jordan jennifer charlie thomas george daniel robert andrew access token key pass root guest default demo
sample your here placeholder dummy public private server service database account email phone home work office
company internet computer system network windows google apple orange banana cheese coffee chocolate cookie
freedom liberty flower purple yellow silver golden diamond black white green blue red happy lucky magic star
sky moon sun fire water snow rain tiger lion eagle wolf bear horse dog cat the and for not none null true false
""".split()
_WORD_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST_WORD = 24
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT_KEYS = {a + b for row in _KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
_DATE = re.compile(r"(?=((?:19|20)\d\d[-/._]?\d\d[-/._]?\d\d|\d\d[-/._]?\d\d[-/._]?(?:19|20)\d\d|(?:19|20)\d\d))")


def word_ranks(documents: DataFrame) -> dict[str, int]:
    """Ranks of the ``WORDS_KEPT`` most used words of all texts, and of ``COMMON_WORDS``.

    Values that follow a credential name are not counted, so no secret becomes a word by being repeated there.
    """
    prose = F.regexp_replace(F.col("text"), f"(?i){CONTEXT.pattern}", " ")
    counted = (documents.select(F.explode(F.split(F.lower(prose), r"[\s\p{P}]+")).alias("word"))
               .filter(F.length("word").between(3, _LONGEST_WORD) & F.col("word").rlike(r"^\p{L}+$"))
               .groupBy("word").count().filter(F.col("count") >= MIN_USES)
               .orderBy(F.desc("count"), "word").limit(WORDS_KEPT).collect())
    ranks = {row["word"]: rank for rank, row in enumerate(counted, 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in _WORD_RANK.items()}


def _run_ends(start: int, end: int) -> Iterator[int]:
    """Where a repeat or walk from ``start`` may stop: anywhere from three characters on, so that a word can begin within it.

    Of a very long one only ends near its start and its end are tried; a word from further inside would not reach beyond it.
    """
    near = min(end, start + 2 * _LONGEST_WORD)
    yield from range(start + 3, near + 1)
    yield from range(max(near + 1, end - _LONGEST_WORD), end + 1)


def guess_cost(value: str, ranks: dict[str, int] = _WORD_RANK) -> float:
    """Base-10 logarithm of the guesses that the cheapest way to build ``value`` takes.

    Each piece costs the logarithm of its choices (a word its rank, twice that with capitals; a
    date the days of a century; a repeat or a keyboard walk its start and length; any other
    character ten guesses), and a factor of two for starting another piece. The empty
    value costs nothing.
    """
    low, n = value.lower(), len(value)
    if len(low) != n:  # a few letters change length in lower case
        low = value
    dates: dict[int, int] = {}
    for m in _DATE.finditer(value):
        dates[m.start()] = len(m.group(1))
    best = [0.0] + [math.inf] * n
    start_new = math.log10(2)
    repeat = walk = 0  # ends of the repeat and of the walk that hold position i
    for i in range(n):
        here = best[i] + start_new * (i > 0)
        best[i + 1] = min(best[i + 1], best[i] + 1.0)
        for j in range(i + 3, min(n, i + _LONGEST_WORD) + 1):
            rank = ranks.get(low[i:j])
            if rank:
                best[j] = min(best[j], here + math.log10(rank + 1) + start_new * (low[i:j] != value[i:j]))
        if i in dates:
            best[i + dates[i]] = min(best[i + dates[i]], here + math.log10(36525 if dates[i] > 4 else 100))
        if repeat <= i:
            repeat = i + 1
            while repeat < n and value[repeat] == value[i]:
                repeat += 1
        for j in _run_ends(i, repeat):
            best[j] = min(best[j], here + math.log10(95 * (j - i)))
        if walk <= i + 1:
            walk = i + 1
            while walk < n and low[walk - 1:walk + 1] in _NEXT_KEYS:
                walk += 1
        for j in _run_ends(i, walk):
            best[j] = min(best[j], here + math.log10(47 * (j - i)))
    return best[n]


def find_secrets(text: str | None, min_cost: float = MIN_COST, ranks: dict[str, int] = _WORD_RANK) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then kind; none for null or empty text.

    Patterns match leftmost and without overlap within a kind. A context value is added when it
    is hard to guess and no pattern covers it yet.
    """
    if not text:
        return []
    found = [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
        known = list(found)
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            covered = any(a <= start and end <= b for _, a, b in known)
            if not covered and guess_cost(m.group(1), ranks) >= min_cost:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(documents: DataFrame, column: str = "secrets", min_cost: float = MIN_COST) -> DataFrame:
    """Add the secrets of each text as an array of (kind, start, end); every row and column stays."""
    ranks = word_ranks(documents)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py(), min_cost, ranks)]
                         for t in texts], kind)

    udf = F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")
    return documents.withColumn(column, udf("text"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]", min_cost: float = MIN_COST) -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping secrets become one. Null texts stay null."""
    ranks = word_ranks(documents)

    def redact(texts: pa.Array) -> pa.Array:
        clean = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for _, start, end in find_secrets(text, min_cost, ranks):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            clean.append("".join(parts) + text[at:] if parts else text)
        return pa.array(clean, pa.string())

    return documents.withColumn("text", F.arrow_udf(redact, "string")("text"))
