"""A chunk of documents is counted in memory of a few numbers for each of its tokens."""

import tracemalloc

import numpy as np

from feedlens.llm.lm_score import _distinct, _keys


def test_distinct_keys_take_little_memory_for_each_token():
    tokens = np.random.default_rng(1).zipf(1.3, 300_000).astype(np.uint64)
    tracemalloc.start()
    try:
        keys, single, pair = _distinct(tokens)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    words, pairs = _keys(tokens)
    assert (keys[single] == words).all() and (keys[pair] == pairs).all() and (np.diff(keys.astype(object)) > 0).all()
    assert peak / len(tokens) < 80
