"""Text measures against plain Python, and the guarantee of the cutoffs."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from ordermill.llm import quality


def direct(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    )


def check(df):
    for r in quality.measure(df).collect():
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == direct(r["text"]), r["text"]
        assert r["base_failed"] == (got[0] < 50 or 100 * got[4] > 50 * got[0])


def test_measures_of_odd_texts(odd_documents):
    check(odd_documents)


def test_measures_of_random_texts(spark, rng):
    pieces = ["a", "b", "c", "#", "<>", " ", " ", "\n", "\t", "é", "漢"]
    texts = [("".join(rng.choices(pieces, k=rng.randrange(200))),) for _ in range(2000)]
    check(spark.createDataFrame(texts, "text string"))


def test_exact_binomial_bound(spark):
    cases = [(0, 200), (1, 500), (3, 1000), (10, 1000), (40, 100)]
    df = spark.createDataFrame(cases, "k long, n long")
    p = 0.01
    got = df.select("k", "n", quality.binomial_at_most(F.col("k"), F.col("n"), p).alias("p")).collect()
    for r in got:
        want = sum(math.comb(r["n"], i) * p**i * (1 - p) ** (r["n"] - i) for i in range(r["k"] + 1))
        assert math.isclose(r["p"], want if r["k"] <= r["n"] * p else 1.0, rel_tol=1e-9)


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(n))


def test_noise_goes_and_good_documents_stay(spark, rng):
    """Many good documents prove the cutoffs of one language; the other has too
    few, so nothing beyond the fixed rules is rejected there."""
    good = [(i, "en", prose(rng, 80)) for i in range(6000)]
    noisy = [(6000 + i, "en", " ".join(w + "<<##>>" for w in prose(rng, 80).split())) for i in range(20)]
    rare = [(7000 + i, "xx", " ".join(w + "<<##>>" for w in prose(rng, 80).split())) for i in range(20)]
    documents = spark.createDataFrame([*good, *noisy, *rare], "doc_id long, lang string, text string")
    labels = documents.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 1).otherwise(None).alias("quality")).where("doc_id < 6000")
    kept = {r["doc_id"]: r["kept"] for r in quality.apply_quality_rules(documents, labels).collect()}
    assert sum(not kept[i] for i, _, _ in good) <= 0.02 * len(good)
    assert not any(kept[i] for i, _, _ in noisy)
    assert all(kept[i] for i, _, _ in rare)


def test_few_hundred_labels_prove_cutoffs(spark):
    """Four languages with 300 good documents each, some of which repeat lines."""
    i = F.col("id")
    measures = {"symbol_share": 0.0, "repeated_word_share": 0.0, "word_length": 5.0}
    good = spark.range(1200).select(
        (i % 4).cast("string").alias("lang"),
        F.when(i < 40, 0.4).otherwise(0.0).alias("repeated_line_share"),
        *[F.lit(value).alias(name) for name, value in measures.items()],
    )
    rows = quality.choose_cutoffs(good).collect()
    assert len(rows) == 4
    for r in rows:
        assert (r["symbol_share_cutoff"], r["word_length_cutoff"]) == (0.02, 8.0)
        assert r["repeated_line_share_cutoff"] == 0.5  # the next step rejects 10 of 300
    few = quality.choose_cutoffs(good.limit(0).unionByName(good.where("repeated_line_share > 0"))).collect()
    assert all(r["symbol_share_cutoff"] is None for r in few)


def test_odd_and_empty_tables(spark, odd_documents, empty_documents):
    labels = spark.createDataFrame([(7, 1), (8, 0), (8, 0), (9, None), (None, 1)], "doc_id long, quality int")
    judged = quality.apply_quality_rules(odd_documents, labels)
    assert judged.count() == odd_documents.count()
    assert judged.where("kept is null").count() == 0
    assert quality.apply_quality_rules(empty_documents, labels).count() == 0
    assert quality.apply_quality_rules(odd_documents, labels.limit(0)).count() == odd_documents.count()
