"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word that has a far commoner near word is a variant of it.

A word is embedded as its letter counts.  One edit changes them by a squared
distance of at most two, so near words are found by multiplying matrices of
letter counts, and only pairs that come so close are compared letter by letter.

To multiply small blocks instead of all words with all words, the alphabet is
dealt into four groups.  One edit touches at most two of them, so near words
agree in all letter counts of some two groups, and it is enough to compare words
that share such a cell.  Within a cell, words meet those of their own length and
of the next.  Crowded cells are split further, so that no task gets more than a
bounded number of words however large a cell becomes.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.staging import pin

# Letters are those of ISO 8859-1 from A to Z, a to z and U+00C0 to U+00FF.  Each
# is one byte there; all other bytes separate words.
_UPPER, _LOWER, _HIGH = range(65, 91), range(97, 123), range(0xC0, 0x100)
WORD_BYTES = bytes(b + 32 if b in _UPPER else b if b in _LOWER or b in _HIGH else 32 for b in range(256))
_LETTERS = [*_LOWER, *_HIGH]
_COLUMN = np.zeros(256, dtype=np.int64)
_COLUMN[_LETTERS] = np.arange(len(_LETTERS))

_GROUPS = 4
_GROUP_OF = np.arange(len(_LETTERS)) % _GROUPS
_SHARED = list(combinations(range(_GROUPS), 2))

# Distinct words counted in memory before they are passed on.
_COUNTED = 400_000
# Most words of a cell that one task compares with each other, twice over.
CROWD = 4096
# Rows of a matrix product, and letters compared at a time.
_ROWS = 1024
_COMPARED = 4_000_000


def count_words(documents: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """The words of all texts: word and ``n``, how often it occurs.

    Words are unbroken runs of letters, with A to Z in lower case.  Those of fewer
    than ``shortest`` letters or ``least`` occurrences are left out.  NULL texts
    have no words.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.record_batch({"word": pa.array(words, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                found = (value.as_py() or "").encode("latin-1", "replace").translate(WORD_BYTES).split()
                counts.update(w for w in found if len(w) >= shortest)
                if len(counts) > _COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = documents.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class _Words:
    """Words as one array of letters, with their letter counts."""

    def __init__(self, words: list[str]):
        self.length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        # One more letter, so that the place after the last word can be read.
        self.letters = np.frombuffer("".join([*words, "a"]).encode("latin-1"), dtype=np.uint8)
        self.start = np.cumsum(self.length) - self.length
        row = np.repeat(np.arange(len(words)), self.length)
        cell = row * len(_LETTERS) + _COLUMN[self.letters[:-1]]
        self.counts = np.bincount(cell, minlength=len(words) * len(_LETTERS)).reshape(-1, len(_LETTERS))

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs differ by one edit; b's words are as long as a's or one
        letter longer."""
        width = int(self.length[a].max(initial=1))
        rows = max(1, _COMPARED // width)
        return np.concatenate([self._compare(a[i : i + rows], b[i : i + rows], width) for i in range(0, len(a), rows)])

    def _compare(self, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
        at, last = np.arange(width), len(self.letters) - 1
        outside = at >= self.length[a][:, None]
        own = self.letters[np.minimum(self.start[a][:, None] + at, last)]
        other = self.start[b][:, None] + at
        same = (own == self.letters[np.minimum(other, last)]) | outside
        after = (own == self.letters[np.minimum(other + 1, last)]) | outside
        # With one letter more, a common start and a common end cover the shorter word.
        common = np.logical_and.accumulate(same, axis=1).sum(axis=1)
        common += np.logical_and.accumulate(after[:, ::-1], axis=1).sum(axis=1)
        return np.where(self.length[a] == self.length[b], (~same).sum(axis=1) == 1, common >= width)


def _near_pairs(words: _Words, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs among the words ``first`` to ``end``, which are in order of length,
    whose letter counts and lengths allow one edit."""
    counts, length = words.counts[first:end], words.length[first:end]
    half = (counts * counts).sum(axis=1, keepdims=True) / 2
    # Whole and half numbers below 2**22 are exact in single precision.
    exact = np.float32 if half.max() < 1 << 22 else np.float64
    one = np.ones_like(half)
    # The products are half the squared distances, with a minus sign.
    left, right = np.hstack([counts, one, -half]).astype(exact), np.hstack([counts, -half, one]).astype(exact).T
    found = [(np.array([], dtype=np.int64),) * 2]
    for at in range(0, end - first, _ROWS):
        last = int(np.searchsorted(length, length[at : at + _ROWS][-1] + 1, side="right"))
        product = left[at : at + _ROWS] @ right[:, at:last]
        a, b = np.divmod(np.flatnonzero(product >= -1), product.shape[1])
        # Words with the same letters in another order are not one edit apart.
        kept = (a < b) & (product[a, b] < 0) & (length[at + b] - length[at + a] <= 1)
        found.append((a[kept] + at + first, b[kept] + at + first))
    return tuple(np.concatenate(side) for side in zip(*found))


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once for every two groups of letters, with the cell that their
    counts give.  The cell's last three bits number the two groups."""
    weight = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(len(_LETTERS))], dtype=np.uint64)
    for batch in batches:
        counts = _Words(batch["word"].to_pylist()).counts.astype(np.uint64)
        for number, groups in enumerate(_SHARED):
            own = np.isin(_GROUP_OF, groups)
            mixed = counts[:, own] @ weight[own]
            mixed ^= mixed >> np.uint64(29)
            cell = (mixed * np.uint64(0xBF58476D1CE4E5B9) & ~np.uint64(7)) | np.uint64(number)
            yield pa.record_batch({"cell": pa.array(cell.view(np.int64)), "word": batch["word"], "n": batch["n"]})


def _compare_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the words of each cell, how many near words the cell adds and the
    commonest of them.  Rows come ordered by cell, parts and length."""
    first_shared = {}
    for touched in range(1 << _GROUPS):
        same = [n for n, groups in enumerate(_SHARED) if not any(touched >> g & 1 for g in groups)]
        first_shared[touched] = same[0] if same else -1
    first_cell = np.array([first_shared[t] for t in range(1 << _GROUPS)])
    # Two words whose counts differ in a letter or two differ in this sum of them.
    weight = 1 << np.arange(len(_LETTERS)) // _GROUPS

    def compare(rows: pa.Table) -> pa.RecordBatch:
        names, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        cell, low, high, part = (rows[c].to_numpy() for c in ("cell", "low", "high", "part"))
        words = _Words(names)
        sums = np.stack([words.counts[:, _GROUP_OF == g] @ weight[_GROUP_OF == g] for g in range(_GROUPS)], axis=1)
        cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        bounds = [0, *cuts.tolist(), len(names)]
        pairs = [_near_pairs(words, *bound) for bound in zip(bounds, bounds[1:]) if bound[1] - bound[0] > 1]
        a, b = (np.concatenate([np.array([], dtype=np.int64), *side]) for side in (zip(*pairs) if pairs else ((), ())))
        # Words of one part meet in the task of that part alone, and a pair that
        # shares several cells counts in the first.
        differing = sums[a] != sums[b]
        touched = differing @ (1 << np.arange(_GROUPS))
        kept = ((low[a] == high[a]) | (part[a] != part[b])) & (first_cell[touched] == (cell[a] & 7))
        a, b = a[kept], b[kept]
        if len(a):
            kept = words.one_edit_apart(a, b)
            a, b = np.concatenate([a[kept], b[kept]]), np.concatenate([b[kept], a[kept]])
        place = np.empty(len(names), dtype=np.int64)
        place[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
        order = np.lexsort((place[b], -n[b], a))
        own, at, near = np.unique(a[order], return_index=True, return_counts=True)
        best = b[order][at]
        return pa.record_batch(
            {
                "word": pa.array([names[i] for i in own.tolist()], pa.string()),
                "near": pa.array(near, pa.int64()),
                "rarity": pa.array(-n[best], pa.int64()),
                "form": pa.array([names[i] for i in best.tolist()], pa.string()),
            }
        )

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        # The last cell may go on in the next batch.
        last = np.ones(len(held), dtype=bool)
        for c in ("cell", "low", "high"):
            values = held[c].to_numpy()
            last &= values == values[-1]
        complete = len(held) - int(last.sum())
        if complete:
            yield compare(held.slice(0, complete).combine_chunks())
            held = held.slice(complete)
    if held:
        yield compare(held.combine_chunks())


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): where following the
    forms ends.  Each round doubles the steps taken, and since a form is at least
    twice as common as its word, there are never more than 63 steps."""
    links = pin(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = pin(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if links.where("next is not null").isEmpty():
            return links.select("word", "root")
        links = links.drop("next")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Near words and common forms of ``words`` (word, n), which are distinct and
    made of letters as :func:`count_words` gives them.

    Returns for each word: ``form``, its commonest near word (of equally common
    ones the first in code-point order) if that is at least ``times`` (2 or more)
    as common, else NULL; ``root``, reached by following forms as far as they go;
    ``n``; ``n_near``, the number of near words; and ``form_n``.
    """
    words = pin(words.select("word", "n"))
    cells = pin(words.mapInArrow(_cells, "cell long, word string, n long"))
    crowded = cells.groupBy("cell").count().where(F.col("count") > CROWD)
    parts = F.coalesce(F.ceil(F.col("count") / CROWD), F.lit(1)).cast("int")
    dealt = (
        cells.join(crowded, "cell", "left")
        .withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")
    )
    together = dealt.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high", F.char_length("word"))
    found = together.mapInArrow(_compare_cells, "word string, near long, rarity long, form string")
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best"))
    near = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.rarity") >= times * F.col("n"), F.col("best")).alias("best"),
    )
    formed = pin(near.select("word", F.col("best.form").alias("form"), "n", "n_near", (-F.col("best.rarity")).alias("form_n")))
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
