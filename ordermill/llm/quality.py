"""Quality rules whose cutoffs keep the risk of losing good documents limited.

Fixed rules drop texts that are too short or mostly repeat themselves.  On top
of them, four measures of noise get a cutoff for each language.  Cutoffs may
only be used if labelled good documents prove, by an exact binomial bound,
that together they reject no more than the allowed share of good documents.
They are tightened in a fixed order up to the first step that is not proven, so
only one true bound can be missed in each language, and the bound's error is
divided by the number of languages alone.  Where labels are too few to prove
anything, nothing is rejected.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.staging import pin
from ordermill.operators.joins import MOST_BROADCAST_GROUPS, has_at_most

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Cutoffs tried for each measure; a document above the chosen one is rejected.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.2, 0.3),
    "repeated_line_share": (0.1, 0.2, 0.3, 0.5, 0.7),
    "repeated_word_share": (0.05, 0.1, 0.2, 0.3, 0.4),
    "word_length": (8.0, 9.0, 10.0, 12.0, 15.0),
}
# Measures tightened together, in this order.  Prose seldom has many symbols or
# very long words, while lists and verse do repeat themselves.
TIGHTENED = (("symbol_share", "word_length"), ("repeated_line_share", "repeated_word_share"))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The stretches of a text between ASCII white space."""
    return F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Windows are compared by their 64-bit hash and sorted with their position,
    so that equal ones are neighbours.
    """

    def windows(w: Column) -> Column:
        def window(i: Column) -> Column:
            return F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))

        return F.when(F.size(w) > 3, F.transform(F.sequence(F.lit(0), F.size(w) - 3), window))

    def repeats(ordered: Column) -> Column:
        def has_equal(x: Column, i: Column) -> Column:
            return (F.get(ordered, i - 1)["hash"] == x["hash"]) | (F.get(ordered, i + 1)["hash"] == x["hash"])

        return F.sort_array(F.transform(F.filter(ordered, has_equal), lambda x: x["at"]))

    def covered(state: Column, at: Column) -> Column:
        more = F.least(F.lit(3), at - state["last"])
        return F.struct(at.alias("last"), (state["n"] + more).alias("n"))

    positions = _bound(F.sort_array(_bound(words, windows)), repeats)
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.coalesce(F.aggregate(positions, start, covered)["n"], F.lit(0)).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    length = F.char_length(text)
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (length - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``text_measures``, the four noise measures of
    ``CUTOFFS`` and ``base_failed``; columns of these names are replaced."""
    counted = documents.withColumns(text_measures(F.col(text)))
    words, characters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    short = F.col("n_words") < 50
    repetitive = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return counted.withColumns(
        {
            "base_failed": short | repetitive,
            "symbol_share": F.col("n_symbols") / characters,
            "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_word_share": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words,
        }
    )


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` draws of chance ``p``,
    summed exactly; above the expected number the answer is given as 1."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high = F.greatest(state["sum"], term)
        total = high + F.log(F.exp(state["sum"] - high) + F.exp(term - high))
        return F.struct(term.alias("term"), total.alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    start = F.struct(first.cast("double").alias("term"), first.cast("double").alias("sum"))
    return F.when(k > n * p, F.lit(1.0)).otherwise(F.exp(F.aggregate(steps, start, add)["sum"]))


def cutoff_steps() -> list[dict[str, float]]:
    """The cutoffs of all measures at each step, from the loosest to the strictest."""
    steps = [{name: cutoffs[-1] for name, cutoffs in CUTOFFS.items()}]
    for names in TIGHTENED:
        for tighter in zip(*[CUTOFFS[name][-2::-1] for name in names]):
            steps.append(steps[-1] | dict(zip(names, tighter)))
    return steps


def choose_cutoffs(
    good: DataFrame, stratum: str = "lang", risk: float = 0.02, confidence: float = 0.95
) -> DataFrame:
    """For each stratum the strictest of the ``cutoff_steps`` that is proven safe.

    ``good`` holds the measures of labelled good documents.  With the given
    confidence, the cutoffs together reject at most the share ``risk`` of the
    good documents of every stratum.  NULL means that no step is proven.
    """
    steps = cutoff_steps()
    rejected = [F.count_if(_above({name: F.lit(c) for name, c in step.items()})) for step in steps]
    counts = pin(
        good.groupBy(F.col(stratum).alias("stratum")).agg(
            F.count(F.lit(1)).alias("n"), *[count.alias(f"rejected_{i}") for i, count in enumerate(rejected)]
        )
    )
    error = (1 - confidence) / max(counts.count(), 1)
    # A step rejects all that looser ones do, so if it is proven, they are too.
    safe = [
        F.when(
            binomial_at_most(F.col(f"rejected_{i}"), F.col("n"), risk) <= error,
            F.struct(*[F.lit(cutoff).alias(name) for name, cutoff in step.items()]),
        )
        for i, step in reversed(list(enumerate(steps)))
    ]
    chosen = counts.select("stratum", F.coalesce(*safe).alias("chosen"))
    return chosen.select("stratum", *[F.col("chosen")[name].alias(f"{name}_cutoff") for name in CUTOFFS])


def _above(cutoffs: dict[str, Column]) -> Column:
    """Whether any measure lies above its cutoff; a NULL cutoff rejects nothing."""
    above = F.lit(False)
    for name, cutoff in cutoffs.items():
        above = above | F.coalesce(F.col(name) > cutoff, F.lit(False))
    return above


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false if a fixed rule fails or a measure lies above its
    stratum's cutoff.  A stratum without cutoffs only has the fixed rules."""
    cutoffs = pin(cutoffs)
    if has_at_most(cutoffs, MOST_BROADCAST_GROUPS):
        cutoffs = F.broadcast(cutoffs)
    above = _above({name: F.col(f"{name}_cutoff") for name in CUTOFFS})
    joined = measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["stratum"]), "left")
    return joined.withColumn("kept", ~(F.col("base_failed") | above)).drop(*cutoffs.columns)


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, confidence: float = 0.95
) -> DataFrame:
    """Measures and verdict of every document: doc_id, ``stratum``, the columns
    of ``measure`` and ``kept``.  Cutoffs come from the documents that
    ``labels`` (doc_id, quality) marks as good and no fixed rule drops."""
    measured = pin(measure(documents.select("doc_id", stratum, "text")).drop("text"))
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = choose_cutoffs(measured.where("not base_failed").join(good, "doc_id", "left_semi"), stratum, risk, confidence)
    return judge(measured, cutoffs, stratum)
