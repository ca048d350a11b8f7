"""Plain single-machine versions of the corpus operators, for small inputs."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def near_duplicate_groups(docs, percent=80):
    sets = {}
    for doc, text in docs:
        words = WORD.findall(lower(text))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {doc: (len(sets[doc]), root(doc)) for doc in ids}


def without_repeats(docs, length=200):
    texts = {doc: (text or "").encode() for doc, text in docs}
    starts = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, t in texts.items():
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if starts[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out[doc] = (len(t), sum(gone), runs, bytes(x for x, g in zip(t, gone) if not g))
    return out


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = text.split("\n")
    filled = [line for line in lines if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(filled) - len(set(filled)), "n_repeat_words": len(covered)}
