"""Fingerprints and groups against a direct computation over all pairs."""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import functions as F

from ordermill.llm import near_duplicates
from ordermill.llm.components import connected_components


def direct_fingerprint(text, shingle=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints, distance):
    """Smallest id that links reach, for each id of ``prints``."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in ids}


def unsigned(value):
    return value & (1 << 64) - 1


def test_fingerprint_of_odd_texts(odd_documents):
    got = odd_documents.select("text", near_duplicates.fingerprints("text").alias("f")).collect()
    for row in got:
        assert unsigned(row["f"]) == direct_fingerprint(row["text"])


def test_manhattan_is_a_lower_bound(spark, rng):
    pairs = [(rng.getrandbits(64) - (1 << 63), rng.getrandbits(64) - (1 << 63)) for _ in range(500)]
    pairs += [(a, a ^ (1 << rng.randrange(63))) for a, _ in pairs]
    df = spark.createDataFrame(pairs, "a long, b long")
    count = near_duplicates.segment_counts
    bound = near_duplicates.manhattan(count(F.col("a")), count(F.col("b")))
    for row in df.select("a", "b", bound.alias("bound")).collect():
        a, b = unsigned(row["a"]), unsigned(row["b"])
        exact = sum(abs((a >> s & 3).bit_count() - (b >> s & 3).bit_count()) for s in range(0, 64, 2))
        assert row["bound"] == exact <= (a ^ b).bit_count()


def test_links_every_close_pair(spark, rng):
    """Clusters of close fingerprints, chains and lone ones, with copies."""
    prints = []
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            prints.append(at)
            for _ in range(rng.randrange(0, 6)):
                at ^= 1 << rng.randrange(64)
    rng.shuffle(prints)
    by_id = dict(enumerate(prints))
    signed = {f - (1 << 64) if f >> 63 else f for f in prints}
    points = spark.createDataFrame([(f,) for f in signed], "fp long")
    roots = {unsigned(r["fp"]): r["root"] for r in near_duplicates.link_fingerprints(points, 4).collect()}
    assert len(roots) == len(set(prints))
    want = direct_groups(by_id, 4)
    same = {}
    for i, f in by_id.items():
        assert same.setdefault(roots[f], want[i]) == want[i]
    assert len(same) == len(set(want.values()))


def test_groups_of_documents(spark, rng):
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "  ", "one"]
    for _ in range(25):
        base = rng.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(rng.randrange(0, 4)):
            changed = list(base)
            changed[rng.randrange(400)] = "changed"
            texts.append("  ".join(changed).upper())
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(df).collect()}
    want = direct_groups({i: direct_fingerprint(t) for i, t in enumerate(texts)}, 4)
    assert {i: r["component_id"] for i, r in got.items()} == want
    kept = {r["doc_id"] for r in near_duplicates.drop_near_duplicates(df).collect()}
    assert kept == set(want.values())


def test_one_row_of_each_group_stays(spark, rng):
    """Repeated rows, different texts that share a doc_id, and no doc_id at all."""
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(500)], k=100)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (5, a), (5, b), (None, b), (None, c), (None, c), (7, d), (7, d)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = [tuple(r) for r in near_duplicates.drop_near_duplicates(df).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (5, b), (None, c), (7, d)], key=str)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = connected_components(chain)
    assert got.count() == 299 and got.where("root <> 0").count() == 0


def test_odd_and_empty_tables(odd_documents, empty_documents):
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns or sorted(kept.columns) == sorted(odd_documents.columns)
    assert near_duplicates.group_near_duplicates(empty_documents).count() == 0
