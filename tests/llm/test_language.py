"""Languages told apart on documents that the model has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.llm import language
from ordermill.llm.staging import held_out

WORDS = {
    "en": "the and that with have this from they would there which their about people water could",
    "de": "der und nicht eine auch werden wurde durch schon über zwischen können Straße wieder gegen heute",
    "fr": "les des une dans pour être avec cette aussi même très après où déjà encore toujours",
    "es": "los que una para con también está más año donde siempre después mañana todavía hacia ciudad",
}


def made_up(spark, rng, n):
    rows = []
    for i in range(n):
        lang = list(WORDS)[i % 4]
        rows.append((i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(8, 60))), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark, rng):
    df = made_up(spark, rng, 800)
    model = language.train(df.where(~held_out(F.col("doc_id"))))
    assert model.languages == ("de", "en", "es", "fr")
    unseen = language.identify(df.where(held_out(F.col("doc_id"))), model).collect()
    assert len(unseen) > 150 and all(r["lang_pred"] == r["lang"] for r in unseen)
    assert all(0.9 < r["lang_score"] <= 1 for r in unseen)


def test_texts_without_letters(spark, rng):
    model = language.train(made_up(spark, rng, 40))
    rows = [(1, None), (2, ""), (3, " 12-34 \n"), (4, "🙂"), (5, "x")]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] == "und" for r in got} == {1: True, 2: True, 3: True, 4: True, 5: False}
    assert all(r["lang_score"] == 0 for r in got if r["lang_pred"] == "und")


def test_long_texts_are_counted_whole(monkeypatch):
    text = "The quick brown fox, naïve and 漢字. " * 30
    whole = [sorted(b.tolist()) for b in language.ngram_buckets(text)]
    monkeypatch.setattr(language, "_WINDOW", 17)
    parts = list(language.ngram_buckets(text))
    assert sorted(x for p in parts[::2] for x in p) == whole[0]
    assert sorted(x for p in parts[1::2] for x in p) == whole[1]


def test_odd_and_empty_tables(odd_documents, empty_documents):
    model = language.train(odd_documents)
    assert language.identify(odd_documents, model).count() == odd_documents.count()
    untrained = language.train(empty_documents)
    assert {r["lang_pred"] for r in language.identify(odd_documents, untrained).select("lang_pred").collect()} == {"und"}
    assert language.identify(empty_documents, model).count() == 0


def test_repeated_rows_count_once(spark):
    # Made-up texts; one document was loaded a thousand times.
    rows = [(1, "the cat sat on the mat", "en"), (2, "die katze liegt auf der matte", "de"), (3, "der hund schläft", "de")]
    once = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    often = language.train(spark.createDataFrame(rows + rows[:1] * 1000, "doc_id long, text string, lang string"))
    assert once.languages == often.languages
    assert (once.log_priors == often.log_priors).all() and (once.log_probabilities == often.log_probabilities).all()
