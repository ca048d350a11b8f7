"""Exact Jaccard similarity join of documents on five-word shingles, and the groups it links.

Two sets that are similar enough must share a signature taken from a short prefix of each, when
all sets list their shingles in one global order. Rare shingles come first and are
signatures by themselves. Frequent shingles (common passages, large groups of copies) would
pair up everything that holds them, so they come last, prefixes are extended by a few
of them, and only combinations of two are signatures. Candidates are then verified on whole sets.

Many sets may hold one combination. They are compared with one hub instead of with each other: what
two of them have in common lies within the hub, which bounds their similarity, or they also share a shingle
that the hub lacks, which few sets do. Combinations whose heaviest holders are linked already have one hub, so a
large group of near copies meets one text and not hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.text_blocks import mix, text_blocks, within_text, word_runs
from feedlens.session import fresh_dir

SHINGLE_WORDS = 5
#: A shingle in this many documents or more counts as frequent.
FREQUENT = 6
#: The most frequent shingles told to every task: 8 MB. Rarer ones count as rare; results do not depend on it.
FREQUENT_KEPT = 1 << 20
#: Shingles are ordered by hash, so most prefixes end in the lowest fifth of their range. Only this share
#: is counted; shingles beyond it are taken for frequent.
COUNTED_SHARE = 0.35
#: Rare shingles that two prefixes must have in common; prefixes are longer by as much. Chance meetings share fewer.
SHARED_RARE = 3
#: Sets that share a signature are compared in pairs as soon as this makes no more pairs for each document; before that, they meet hubs.
PAIRS_PER_DOCUMENT = 8
#: Most turns in which sets meet hubs. They end early when a turn leaves more than half of the pairs; what is left is then compared in pairs.
HUB_TURNS = 4
_COUNTED = np.uint64(int(COUNTED_SHARE * 2 ** 64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle, an empty one none."""
    for block in text_blocks(texts):
        block = block.lower()
        start, end, text = block.words()
        words = block.hashes(start, end)
        runs, first = word_runs(words, text, SHINGLE_WORDS)
        starts = np.searchsorted(text, np.arange(block.n + 1)).tolist()
        cuts = np.searchsorted(text[first], np.arange(block.n + 1)).tolist()
        for t in range(block.n):
            own = runs[cuts[t]:cuts[t + 1]]
            if len(own):
                own.sort()
                new = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield own[new]
            else:
                few = words[starts[t]:starts[t + 1]]
                yield mix(np.sum(mix(few + np.arange(len(few), dtype=np.uint64)), keepdims=True)) if len(few) else few


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a whole set, equal for equal sets."""
    total = np.sum(shingles, keepdims=True) + mix(shingles[:1]) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """Whether each of 2 to 4 buckets per shingle (64 or more) holds an odd number of them, as bits.

    A shingle that only one of two sets holds changes one bit, so sets differ in as many shingles as their sketches in bits, or more.
    """
    buckets = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def describe_sets(texts: pa.Array) -> pa.Array:
    """Size, key and sketch of each text's shingle set; the key of an empty set is null."""
    sizes, keys, sketches = [], [], []
    for shingles in shingle_sets(texts):
        sizes.append(len(shingles))
        keys.append(set_key(shingles) if len(shingles) else None)
        sketches.append(sketch(shingles))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())],
                                      ["n_shingles", "set_key", "sketch"])


def frequent_shingles(documents: DataFrame, tasks: int, at_least: int = FREQUENT, keep: int = FREQUENT_KEPT) -> np.ndarray:
    """The shingles found in most documents (``at_least`` or more), at most ``keep`` of them.

    Every task adds up its own documents first and sends packed counts by hash range, so a shingle
    that stands in a third of all documents costs one entry per task.
    """
    limit = _COUNTED
    width = np.uint64(int(limit) // tasks + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = [s[:np.searchsorted(s, limit)] for s in shingle_sets(batch.column("text"))]
            keys, n = np.unique(np.concatenate(low) if low else np.zeros(0, np.uint64), return_counts=True)
            cuts = np.searchsorted(keys, np.arange(1, tasks, dtype=np.uint64) * width)
            packed = [(i, k.tobytes(), c.astype("<u4").tobytes())
                      for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(n, cuts))) if len(k)]
            ranges, k, c = zip(*packed) if packed else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), pa.array(k, pa.binary()),
                                              pa.array(c, pa.binary())], ["range", "keys", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def merged():
            k = np.concatenate([keys, *[p[0] for p in parts]])
            c = np.concatenate([counts, *[p[1] for p in parts]])
            order = np.argsort(k, kind="stable")
            k, c = k[order], c[order]
            first = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]])) if len(k) else np.zeros(0, np.int64)
            return k[first], np.add.reduceat(c, first) if len(first) else c

        for batch in batches:
            for k, c in zip(batch.column("keys"), batch.column("counts")):
                parts.append((np.frombuffer(k.as_py(), np.uint64), np.frombuffer(c.as_py(), "<u4").astype(np.int64)))
        keys, counts = merged()
        often = counts >= at_least
        yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(counts[often])], ["key", "n"])

    found = (documents.select("text").mapInArrow(count, "range int, keys binary, counts binary")
             .repartition(tasks, "range").mapInArrow(total, "key long, n long")
             .orderBy(F.desc("n"), "key").limit(keep).toPandas())
    return np.sort(found["key"].to_numpy(np.int64).view(np.uint64))


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set. Those with their lowest bit set (combinations) link sets by themselves; others
    only when two sets share ``SHARED_RARE`` of them, which similar sets do if one has rare shingles enough.

    ``spare`` shingles of a set may be missing from a similar one. A prefix is long enough when
    losing any ``spare`` of its shingles leaves a rare one, or two frequent ones of one class.
    Classes split the frequent shingles so that few combinations arise; their number depends
    on the set's size, which may differ between similar sets, so a set signs for its own size
    class and the next. When a set is too small for that, its usual prefix signs singly.
    """
    n = len(shingles)
    spare = n - -(-percent * n // 100)
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    often = shingles >= _COUNTED
    if len(frequent):
        often |= frequent[at] == shingles
    rare = shingles[~often][:spare + SHARED_RARE]
    single = rare & ~np.uint64(1)
    if len(rare) == spare + SHARED_RARE:
        return single
    rare = rare[:spare + 1]
    common, needed = shingles[often], spare + 1 - len(rare)
    out = [single, mix(rare) | np.uint64(1)]
    if needed <= 0:
        return np.unique(np.concatenate(out))
    own = int(np.floor(np.log(n) / np.log(100 / percent) + 1e-9))
    for size_class in (own, own + 1):
        classes = max(1, int((100 / percent) ** size_class * (100 - percent) / 250))
        groups: dict[int, list[int]] = {}
        left = needed
        for shingle in common.tolist():
            group = groups.setdefault((shingle >> 7) % classes, [])
            left -= bool(group)
            group.append(shingle)
            if left <= 0:
                break
        pairs = np.array([p for g in groups.values() for p in combinations(g, 2)], np.uint64).reshape(-1, 2)
        out.append(mix(pairs[:, 0] + mix(pairs[:, 1] + np.uint64(size_class))) | np.uint64(1))
        if left > 0:
            prefix = np.concatenate([rare, common])[:spare + 1]
            out.append(mix(prefix + np.uint64(77)) | np.uint64(1))
    return np.unique(np.concatenate(out))


def _sign(frequent: np.ndarray, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done: set[int] = set()  # copies within a batch sign once
            signed, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles) and (key := set_key(shingles)) not in done:
                    done.add(key)
                    signed.append(signatures(shingles, frequent, percent))
                    keys.append(np.full(len(signed[-1]), key))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signed).view(np.int64)),
                                              pa.array(np.concatenate(keys))], ["signature", "set_key"])
    return sign


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and set: pairs under a rare shingle, and for combinations
    each set with the first one, plus the membership itself (b null) for later.
    The first column is the number of rare shingles shared, or the combination."""
    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    first_of = (None, None)  # signature and first set of a combination that began in an earlier batch

    def emit(sig, key):
        nonlocal first_of
        new = np.ones(len(sig), bool)
        new[1:] = (sig[1:] != sig[:-1]) | (key[1:] != key[:-1])
        sig, key = sig[new], key[new]
        combined = (sig & 1).astype(bool)
        begins = np.ones(len(sig), bool)
        begins[1:] = sig[1:] != sig[:-1]
        leader = key[np.maximum.accumulate(np.where(begins, np.arange(len(sig)), 0))] if len(sig) else key
        if len(sig) and first_of[0] == sig[0]:
            leader[sig == sig[0]] = first_of[1]
        if len(sig):
            first_of = (sig[-1], leader[-1])
        a, b, n = [], [], []  # pairs, and how many rare shingles each meeting stands for
        star = combined & (leader != key)
        a.append(leader[star]), b.append(key[star]), n.append(np.full(star.sum(), SHARED_RARE))
        step = 1
        while (same := (sig[step:] == sig[:-step]) & ~combined[step:]).any():
            a.append(key[:-step][same]), b.append(key[step:][same]), n.append(np.ones(same.sum(), np.int64))
            step += 1
        return np.concatenate(a), np.concatenate(b), np.concatenate(n), sig[combined], key[combined]

    def batch_of(sig, key):
        a, b, n, member_sig, member = emit(sig, key)
        pairs = np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        pairs, n = pairs[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])[:len(pairs)])
        pairs, n = pairs[first], np.add.reduceat(n, first) if len(first) else n
        repeated = np.ones(len(member), bool)
        if len(member):
            same = member_sig[1:] == member_sig[:-1]
            repeated = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            repeated |= (member_sig == member_sig[0]) | (member_sig == member_sig[-1])  # may go on in another batch
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([n, member_sig[repeated]])),
             pa.array(np.concatenate([pairs[:, 0], member[repeated]])),
             pa.array(np.concatenate([pairs[:, 1], np.zeros(repeated.sum(), np.int64)]),
                      mask=np.concatenate([np.zeros(len(pairs), bool), np.ones(repeated.sum(), bool)]))],
            ["signature", "a", "b"])

    for batch in batches:
        sig = np.concatenate([held[0], batch.column("signature").to_numpy(zero_copy_only=False)])
        key = np.concatenate([held[1], batch.column("set_key").to_numpy(zero_copy_only=False)])
        if not len(sig):
            continue
        # a group of rare-shingle rows is small and waits for its end; combinations stream through
        cut = int(np.searchsorted(sig, sig[-1])) if not sig[-1] & 1 else len(sig)
        held = sig[cut:], key[cut:]
        yield batch_of(sig[:cut], key[:cut])
    yield batch_of(*held)


def _pack(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to compare two sets."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _packed_sets(texts: pa.Array) -> pa.Array:
    """Key and packed set of each text."""
    sets = list(shingle_sets(texts))
    return pa.StructArray.from_arrays([pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                                       pa.array([_pack(s) for s in sets], pa.binary())], ["own_key", "packed"])


def _unpack(packed: pa.Scalar) -> np.ndarray:
    short = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(short, ((0, 0), (0, 2))).view("<u8").ravel()


def _common(x: np.ndarray, y: np.ndarray) -> int:
    both = np.concatenate([x, y])
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def _similar(a: pa.Array, b: pa.Array, percent: int) -> pa.Array:
    """Whether two packed sets are similar enough."""
    out = []
    for x, y in zip(a, b):
        x, y = _unpack(x), _unpack(y)
        common = _common(x, y)
        out.append(100 * common >= percent * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


def _possible(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array, percent: int) -> pa.Array:
    """False where the sketches of two sets already differ in more bits than similar sets of these sizes in shingles."""
    out = []
    for x, y, m, n in zip(a, b, size_a.to_pylist(), size_b.to_pylist()):
        x, y = sorted((np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)), key=len)
        while len(x) < len(y):  # the same set with half as many buckets
            y = y[:len(y) // 2] ^ y[len(y) // 2:]
        out.append((100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * (m + n))
    return pa.array(out, pa.bool_())


def _against_hubs(sets: pa.Array, hubs: pa.Array, popular: pa.Array, percent: int) -> pa.Array:
    """Size of each packed set, whether it is similar to its hub, and how it relates to all that its group has in common.

    That is the hub and some popular shingles together. ``shared`` counts the set's shingles in there;
    ``outside`` lists others as signatures. A similar set holds at least ``percent`` of this one's shingles,
    so all but the number not accounted for, in hash order, suffice.
    """
    sizes, linked, shared, outside = [], [], [], []
    for x, hub, more in zip(sets, hubs, popular):
        x, hub = _unpack(x), _unpack(hub)
        alike = _common(x, hub)
        known = np.concatenate([hub, np.array(more.as_py(), np.uint64)])
        rest = x[~np.isin(x, known)]
        needed = max(1, -(-percent * len(x) // 100) - (len(x) - len(rest)))
        sizes.append(len(x)), shared.append(len(x) - len(rest))
        linked.append(100 * alike >= percent * (len(x) + len(hub) - alike))
        outside.append(rest[:max(len(rest) - needed + 1, 0)].astype(np.int64))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(linked, pa.bool_()), pa.array(shared, pa.int64()),
                                       pa.array(outside, pa.list_(pa.int64()))], ["n", "linked", "shared", "outside"])


def _better_hubs(met: DataFrame) -> DataFrame:
    """Per hub: the set of its group closest to what most of the group holds, and the shingles the hub lacks of that."""
    lists = met.select("hub", "set_key", F.explode("outside").alias("shingle"))
    popular = (lists.groupBy("hub", "shingle").agg(F.count("*").alias("holders"))
               .join(met.groupBy("hub").agg(F.count("*").alias("sets")), "hub").filter("2 * holders >= sets").select("hub", "shingle"))
    gained = lists.join(popular, ["hub", "shingle"]).groupBy("hub", "set_key").agg(F.count("*").alias("gained"))
    # a popular shingle counts for more than one that may be the hub's own
    close = 2 * F.col("shared") + 3 * F.coalesce("gained", F.lit(0)) - F.col("n")
    return (met.join(gained, ["hub", "set_key"], "left").groupBy("hub").agg(F.max(F.struct(close, "set_key"))["set_key"].alias("centre"))
            .join(popular.groupBy("hub").agg(F.collect_list("shingle").alias("popular")), "hub", "left")
            .withColumn("popular", F.coalesce("popular", F.array().cast("array<long>"))))


def _within_hubs(met: DataFrame, percent: int) -> DataFrame:
    """Pairs of one hub's sets that may be similar by their shares of the hub alone: columns a, b.

    One of the two is not similar to the hub itself, else both are linked already.
    Sizes are matched in steps of 2%, so no set meets all others.
    """
    step = lambda n: F.floor(F.log(n) / np.log(1.02)).cast("int")
    lowest, highest = F.col("n") * percent / 100, F.col("shared") * (100 + percent) / percent - F.col("n")
    far = (met.filter(~F.col("linked") & (highest >= lowest))
           .select("hub", F.col("set_key").alias("a"), F.col("n").alias("na"), F.col("shared").alias("sa"),
                   F.explode(F.sequence(step(lowest) - 1, step(highest) + 1)).alias("step")))
    near = met.select("hub", F.col("set_key").alias("b"), F.col("n").alias("nb"), F.col("shared").alias("sb"), step(F.col("n")).alias("step"))
    return far.join(near, ["hub", "step"]).filter(
        (F.col("a") != F.col("b")) & ((100 + percent) * F.least("sa", "sb") >= percent * (F.col("na") + F.col("nb")))).select("a", "b")


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest document it is linked to.

    Documents link when their shingle sets have a Jaccard similarity of ``percent`` or more;
    groups are what can be reached over links. Letters A-Z compare in lower case. Null and
    empty texts have no shingles and stand alone. Repeated rows of a document stay repeated. Rows may share an id or have none; a group
    without any id has a null ``component_id``.

    Equal sets become one before anything is paired. Each set is first compared with the first holder of a
    combination. Where the holders of one are still in different groups, they meet a hub: first the set of a group that shares
    most combinations with others, then the one closest to what most of them hold. After that, only those sets meet
    that share a shingle outside the hub, or enough of it.
    """
    spark = documents.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    path = fresh_dir(spark, "near-duplicates")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    texts = documents.select("doc_id", "text")
    described = store(texts.withColumn("s", F.arrow_udf(describe_sets, "n_shingles long, set_key long, sketch binary")("text"))
                      .select("doc_id", "s.*"), "sets")
    frequent = frequent_shingles(texts, tasks)
    candidates = store(texts.select("text").mapInArrow(_sign(frequent, percent), "signature long, set_key long")
                       .repartition(tasks, "signature").sortWithinPartitions("signature", "set_key")
                       .mapInArrow(_candidates, "signature long, a long, b long"), "candidates")
    pairs = store(candidates.filter("b IS NOT NULL").groupBy("a", "b").agg(F.sum("signature").alias("n"))
                  .filter(F.col("n") >= SHARED_RARE).select("a", "b"), "pairs")
    members = candidates.filter("b IS NULL").select("signature", F.col("a").alias("set_key"))

    def possible(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose sketches do not rule them out."""
        sketches = described.filter("set_key IS NOT NULL").dropDuplicates(["set_key"])
        side = lambda c: sketches.select(F.col("set_key").alias(c), F.col("n_shingles").alias(f"n{c}"), F.col("sketch").alias(f"s{c}"))
        check = F.arrow_udf(lambda a, b, m, n: _possible(a, b, m, n, percent), "boolean")
        return store(pairs.join(side("a"), "a").join(side("b"), "b").filter(check("sa", "sb", "na", "nb")).select("a", "b"), name)

    def whole_sets(keys: DataFrame, name: str) -> DataFrame:
        """The packed sets behind ``keys``, rebuilt from one text each; texts of one id are told apart by their keys."""
        one_text = (described.filter("set_key IS NOT NULL").join(keys.distinct(), "set_key", "left_semi")
                    .groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))
        pack = F.arrow_udf(_packed_sets, "own_key long, packed binary")
        return store(texts.join(one_text.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
                     .select("set_key", F.inline_outer(F.array(pack("text")))).filter("set_key = own_key")
                     .dropDuplicates(["set_key"]).select("set_key", "packed"), name)

    def similar(pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        check = F.arrow_udf(lambda a, b: _similar(a, b, percent), "boolean")
        return store(pairs.join(sets.select(F.col("set_key").alias("a"), F.col("packed").alias("pa")), "a")
                     .join(sets.select(F.col("set_key").alias("b"), F.col("packed").alias("pb")), "b")
                     .filter(check("pa", "pb")).select("a", "b"), name)

    left = possible(pairs, "possible")
    keys = left.select(F.explode(F.array("a", "b")).alias("set_key")).unionByName(members.select("set_key"))
    sets = whole_sets(keys, "whole-sets")
    links = similar(left, sets, "links")
    groups = connected_components(links)

    def across(members: DataFrame) -> DataFrame:
        """Holders of the signatures that more than one group still holds, with their groups and number."""
        held = members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left") \
            .withColumn("component", F.coalesce("component", "set_key"))
        split = held.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("holders"))
        return held.join(split.filter("x < y").select("signature", "holders"), "signature")

    # of a set that met a hub: its size and how much of it lies in what the hub's group has in common
    members = members.distinct().withColumns({"n": F.lit(None).cast("long"), "shared": F.lit(None).cast("long")})
    few, n_pairs = PAIRS_PER_DOCUMENT * described.count(), float("inf")
    for turn in range(HUB_TURNS + 1):
        held = store(across(members), f"held-{turn}")
        before, n_pairs = n_pairs, held.agg(F.sum(F.col("holders") - 1) / 2).first()[0]
        if n_pairs is None:
            break
        if turn == HUB_TURNS or n_pairs <= few or 2 * n_pairs > before:  # hubs have told apart what they can
            side = lambda c: held.select("signature", F.col("set_key").alias(c), F.col("component").alias(f"c{c}"),
                                         F.col("n").alias(f"n{c}"), F.col("shared").alias(f"s{c}"))
            most = F.least("sa", "sb") + F.least(F.col("na") - F.col("sa"), F.col("nb") - F.col("sb"))
            enough = (100 + percent) * most >= percent * (F.col("na") + F.col("nb"))
            paired = (side("a").join(side("b"), "signature").filter((F.col("ca") < F.col("cb")) & F.coalesce(enough, F.lit(True)))
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
            groups = connected_components(links.unionByName(similar(possible(paired, "possible-last"), sets, "links-last")))
            break
        weight = held.groupBy("set_key", "component").agg(F.sum("holders").alias("weight"))
        heaviest = lambda by, of: F.max(F.struct("weight", "set_key", "component"))[of].alias(by)
        hubs = held.join(weight, ["set_key", "component"]).groupBy("signature").agg(heaviest("hub", "component"))
        centres = weight.groupBy(F.col("component").alias("hub")).agg(heaviest("centre", "set_key"))
        compare = F.arrow_udf(lambda x, hub, popular: _against_hubs(x, hub, popular, percent),
                              "n long, linked boolean, shared long, outside array<long>")

        def meet(pairs: DataFrame, centres: DataFrame, name: str) -> DataFrame:
            """Every set against what is known of its hub's group."""
            centre_sets = sets.select(F.col("set_key").alias("centre"), F.col("packed").alias("centre_set"))
            return store(pairs.join(sets, "set_key").join(centres.join(centre_sets, "centre"), "hub").select(
                "hub", "set_key", "centre", compare("packed", "centre_set", "popular").alias("m"))
                .select("hub", "set_key", "centre", "m.*"), name)

        pairs = held.join(hubs, "signature").select("set_key", "hub").distinct()
        first = meet(pairs, centres.withColumn("popular", F.array().cast("array<long>")), f"first-{turn}")
        met = meet(first.select("hub", "set_key"), _better_hubs(first), f"met-{turn}")
        links = links.unionByName(first.unionByName(met).filter("linked AND centre <> set_key")
                                  .select(F.col("centre").alias("a"), F.col("set_key").alias("b")))
        groups = connected_components(links)
        unknown = F.lit(None).cast("long")
        within = _within_hubs(met, percent).select(F.xxhash64(F.least("a", "b"), F.greatest("a", "b")).alias("signature"),
                                                   F.explode(F.array("a", "b")).alias("set_key"), unknown.alias("n"), unknown.alias("shared"))
        members = (met.select("hub", "set_key", "n", "shared", F.explode("outside").alias("shingle"))
                   .select(F.xxhash64("hub", "shingle").alias("signature"), "set_key", "n", "shared").unionByName(within).distinct())
    labelled = described.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left") \
        .withColumn("component", F.coalesce("component", "set_key"))
    smallest = labelled.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
