import os
import random
import sys

import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import brute_force
from feedlens.llm import near_duplicates, repeats

SCHEMA = "doc_id long, text string"


def edited_copies(seed):
    """Made-up word texts: groups of copies with a few changed words, some holding one common passage."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(2000)]
    passage = rng.choices(words, k=60)
    docs = [(0, None), (1, ""), (2, " \n"), (3, "a b"), (4, "A  b"), (5, "a b c d e"), (6, "a b c d e f")]
    for _ in range(20):
        base = rng.choices(words, k=rng.choice([6, 12, 30, 100]))
        for _ in range(rng.choice([1, 2, 3, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
            docs.append((len(docs) + 10, " ".join(text + passage * (rng.random() < 0.3))))
    return docs + [(len(docs) + 100 + i, " ".join(passage + rng.choices(words, k=rng.choice([1, 8, 15, 60])))) for i in range(25)]


@pytest.mark.parametrize("frequent", [6, 3, 10 ** 9])
def test_groups_equal_brute_force(spark, monkeypatch, frequent):
    found = near_duplicates.frequent_shingles
    monkeypatch.setattr(near_duplicates, "frequent_shingles", lambda docs, tasks: found(docs, tasks, at_least=frequent))
    docs = edited_copies(frequent)
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force.near_duplicate_groups(docs)


def test_hub_turns_end_when_large_groups_stay(spark, monkeypatch):
    rng, docs, passes, group = random.Random(1), [], [], near_duplicates.connected_components
    for i in range(150):  # made-up near copies of one text, most of them just not similar enough
        words = [f"w{j}" for j in range(100)]
        for j in rng.sample(range(100), 3):
            words[j] += "ab"[rng.randrange(2)]
        docs.append((i, " ".join(words)))
    monkeypatch.setattr(near_duplicates, "connected_components", lambda links: (passes.append(1), group(links))[1])
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force.near_duplicate_groups(docs)
    assert len(passes) < near_duplicates.HUB_TURNS + 2


def test_sketches_take_less_than_a_byte_per_shingle():
    text = " ".join(f"w{i}" for i in range(1004))
    described = near_duplicates.describe_sets(pa.array([text])).to_pylist()[0]
    assert described["n_shingles"] == 1000 and len(described["sketch"]) < 1000


def test_removed_repeats_equal_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passages = [text(n) for n in (150, 199, 200, 260, 600)]
    docs = [(0, None), (1, ""), (2, "a" * 150), (3, "b" * 500), (4, "c" * 201), (5, "c" * 200)]
    for i in range(6, 90):
        parts = [text(rng.choice([0, 50, 300]))]
        for _ in range(rng.choice([0, 1, 2])):
            parts += [rng.choice(passages)[rng.choice([0, 0, 30]):], text(rng.choice([0, 1, 80]))]
        docs.append((i, "".join(parts)))
    docs += [(200 + i, docs[30][1]) for i in range(12)]
    rows = repeats.remove_repeats(spark.createDataFrame(docs, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == brute_force.without_repeats(docs)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_and_missing_ids_lose_no_links(spark):
    text = lambda name, changed=0: " ".join([f"{name}{i}" for i in range(40)] + [f"x{name}{i}" for i in range(changed)])
    rows = [(1, text("a")), (1, text("b")), (3, text("b", 2)), (None, text("c")), (7, text("c", 1)), (None, text("d")), (None, text("d", 1))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 36, 0), (0, 36, 7), (0, 37, 0), (1, 36, 1), (1, 36, 1), (3, 38, 1), (7, 37, 7)]
