import math
import random

from feedlens.llm import secrets


def test_prose_after_a_credential_name_stays(spark):
    # the credential here is made up for the test
    texts = ["The password is incorrect.", "This secret is extraordinary, they said.", "The password is kX9#mQ2!vL", None,
             *["An incorrect answer is nothing extraordinary."] * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(rows).collect()}
    assert clean == dict(enumerate(texts)) | {2: "The password is [secret]"}


def plain_cost(value, ranks):
    """The cheapest segmentation, with every piece tried at every place."""
    low, best = value.lower(), [0.0] + [math.inf] * len(value)
    dates = {m.span(1) for m in secrets._DATE.finditer(value)}
    for end in range(1, len(value) + 1):
        for start in range(end):
            size, costs = end - start, []
            if size == 1:
                best[end] = min(best[end], best[start] + 1)
            if size >= 3 and low[start:end] in ranks:
                costs.append(math.log10(ranks[low[start:end]] + 1) + math.log10(2) * (low[start:end] != value[start:end]))
            if size >= 3 and len(set(value[start:end])) == 1:
                costs.append(math.log10(95 * size))
            if size >= 3 and all(low[i:i + 2] in secrets._NEXT_KEYS for i in range(start, end - 1)):
                costs.append(math.log10(47 * size))
            if (start, end) in dates:
                costs.append(math.log10(36525 if size > 4 else 100))
            best[end] = min([best[end], *[best[start] + cost + math.log10(2) * (start > 0) for cost in costs]])
    return best[-1]


def test_guess_costs_are_the_least(spark):
    # all values are made up for the test
    rng, ranks = random.Random(8), {"sun": 3, "yellow": 40, "password": 2, "red": 9, "aaab": 5, "tree": 30}
    parts = [*ranks, "qwer", "asdf", "1999", "aaa", "111", "x", "K", "9", "Sun", "poiu", "2001", "eee"]
    values = ["yellowqwersun", "aaaab", "a" * 300 + "aaab", *["".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(600)]]
    for value in values:
        assert math.isclose(secrets.guess_cost(value, ranks), plain_cost(value, ranks), abs_tol=1e-9), value
