"""Stretches of text that repeat themselves, such as a looping generator leaves.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, at least two periods long, and which cannot be made longer on either
side.

Runs are found by scale.  At block length B, every run whose period belongs to
that scale repeats one of the blocks that start at multiples of B/2.  The sum of
squared differences between a block and every place of the words that follow it
is zero exactly where the block occurs again; all those sums come from one
convolution, computed with a number-theoretic transform and so without rounding.
The distance to such a place is a possible period, which is then extended to
both sides word by word.

Two tests spare blocks the transform, and neither can lose a run: a block whose
words do not all occur again soon enough cannot repeat, and one that lies deep
inside a run with a shorter period would only find multiples of that period.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count
from math import isqrt
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are numbers below this prime, for which 3 generates all roots of unity
# up to order 2**23.
_PRIME = 998244353
_GENERATOR = 3
_LONGEST_TRANSFORM = 1 << 23
# Words of several texts are searched together until there are this many.
_TOGETHER = 200_000
# Numbers transformed at a time.
_TRANSFORMED = 1 << 20

RUN = "struct<start: bigint, length: bigint, period: bigint>"


@lru_cache(maxsize=None)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half."""
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    if inverse:
        root = pow(root, -1, _PRIME)
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < half:
        step = np.uint64(pow(root, len(powers), _PRIME))
        powers = np.concatenate([powers, powers * step % np.uint64(_PRIME)])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    prime, (n, size) = np.uint64(_PRIME), rows.shape
    half = size // 2
    while half:
        low, high = np.moveaxis(rows.reshape(n, -1, 2, half), 2, 0)
        rows = np.stack([(low + high) % prime, (low + prime - high) * _roots(half, False) % prime], axis=2)
        half //= 2
    return rows.reshape(n, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`transform`."""
    prime, (n, size) = np.uint64(_PRIME), rows.shape
    half = 1
    while half < size:
        low, high = np.moveaxis(rows.reshape(n, -1, 2, half), 2, 0)
        high = high * _roots(half, True) % prime
        rows = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=2)
        half *= 2
    return rows.reshape(n, size) * np.uint64(pow(size, -1, _PRIME)) % prime


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each block and every place in its window, the sum of the squared
    differences, exact as long as it stays below the prime."""
    prime = np.uint64(_PRIME)
    n, length = blocks.shape
    places = windows.shape[1] - length + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    padded = np.zeros((2 * n, size), dtype=np.uint64)
    padded[:n, :length] = blocks[:, ::-1]
    padded[n:, : windows.shape[1]] = windows
    spectra = transform(padded)
    products = transform_back(spectra[:n] * spectra[n:] % prime)[:, length - 1 : length - 1 + places]
    sums = np.zeros((n, windows.shape[1] + 1), dtype=np.uint64)
    np.cumsum(windows * windows, axis=1, out=sums[:, 1:])
    squares = sums[:, length:] - sums[:, :places] + (blocks * blocks).sum(axis=1, keepdims=True)
    return (squares + 2 * (prime - products)) % prime


def _next_distance(words: np.ndarray) -> np.ndarray:
    """How many words later each word occurs again; a huge number if never."""
    order = np.argsort(words, kind="stable")
    distance = np.full(len(words), np.iinfo(np.int64).max)
    again = words[order[1:]] == words[order[:-1]]
    distance[order[:-1][again]] = np.diff(order)[again]
    return distance


def _matching_stretch(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words recur ``distance`` later."""
    end, step = at, 64
    while end + distance < len(words):
        part = words[end : end + step][: len(words) - end - distance]
        differing = np.flatnonzero(part != words[end + distance : end + distance + len(part)])
        if len(differing):
            end += int(differing[0])
            break
        end, step = end + len(part), 2 * step
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        differing = np.flatnonzero(words[low:start] != words[low + distance : start + distance])
        if len(differing):
            start = low + int(differing[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def _repetitions(words: np.ndarray, starts: np.ndarray, length: int, low: int, high: int) -> np.ndarray:
    """Blocks that occur again ``low`` to ``high`` words later, as sorted numbers
    distance * len(words) + start."""
    # Small enough numbers that no sum of squares reaches the prime.  Different
    # words may share one, so whatever is found is checked word by word.
    values = words % isqrt(_PRIME // length - 1)
    padded = np.concatenate([values, np.zeros(high + length, dtype=values.dtype)]).astype(np.uint64)
    width = high - low + length
    rows = max(1, _TRANSFORMED // (4 * width))
    found = []
    for at in range(0, len(starts), rows):
        own = starts[at : at + rows, None]
        differences = squared_differences(padded[own + np.arange(length)], padded[own + low + np.arange(width)])
        block, distance = np.nonzero(differences == 0)
        distance, start = distance + low, own[block, 0]
        found.append((distance * len(words) + start)[start + distance + length <= len(words)])
    return np.sort(np.concatenate(found))


def find_runs(words: np.ndarray, shortest: int = 12, longest_text: int | None = None) -> list[tuple[int, int, int]]:
    """All runs of at least ``shortest`` words (4 or more) in a sequence of word
    numbers: (start, length, smallest period), in that order.  If the sequence
    holds several texts, ``longest_text`` is the length of the longest."""
    longest_period = min(len(words), longest_text or len(words)) // 2
    never = np.iinfo(np.int64).max
    runs: dict[tuple[int, int], int] = {}
    short_runs: list[tuple[int, int]] = []
    # For each word, the furthest end of a run around it whose period fits in a block.
    inside = np.zeros(len(words), dtype=np.int64)
    again = _next_distance(words)
    low, length = 1, 2
    halves = np.append(again, never)
    while low <= longest_period:
        # Any run with a period of ``low`` or more repeats at least this many words.
        repeated = max(low, (shortest + 1) // 2)
        while 3 * length - 1 <= repeated and 8 * length <= _LONGEST_TRANSFORM:
            halves = np.append(halves, [never] * (len(halves) % 2)).reshape(-1, 2).max(axis=1)
            length *= 2
        high = min(max(3 * length - 2, low + length), longest_period)
        starts = np.flatnonzero(np.maximum(halves[:-1], halves[1:]) <= high) * (length // 2)
        for start, end in [run for run in short_runs if runs[run] <= length]:
            np.maximum(inside[start:end], end, out=inside[start:end])
        short_runs = [run for run in short_runs if runs[run] > length]
        starts = starts[inside[starts] < starts + high + length]
        found = _repetitions(words, starts, length, low, high) if len(starts) else starts
        at = 0
        while at < len(found):
            distance, start = divmod(int(found[at]), len(words))
            first, end = _matching_stretch(words, start, distance)
            run = first, end + distance
            # Multiples of a period come later and give the same stretch.
            if end - first + distance >= max(shortest, 2 * distance) and run not in runs:
                runs[run] = distance
                short_runs.append(run)
            # The other blocks of this stretch would find it again.
            at = max(at + 1, int(np.searchsorted(found, distance * len(words) + end)))
        low = high + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def _searched_together(texts: list[list[bytes]], shortest: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text and what is left of it without their repetitions."""
    # A number of its own after each text keeps runs from crossing over.
    codes: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes + 1)
    numbers = np.empty(int(ends[-1]), dtype=np.int64)
    serial = count()
    for words, end in zip(texts, ends.tolist()):
        numbers[end - 1 - len(words) : end - 1] = np.fromiter(map(codes.setdefault, words, serial), np.int64, len(words))
    numbers[ends - 1] = np.arange(len(ends)) + next(serial)
    runs = np.array(find_runs(numbers, shortest, int(sizes.max())), dtype=np.int64).reshape(-1, 3)
    bounds = np.searchsorted(runs[:, 0], [0, *ends])
    for words, first, last, end in zip(texts, bounds, bounds[1:], ends.tolist()):
        own = runs[first:last] - [end - 1 - len(words), 0, 0]
        if len(own):
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in own.tolist():
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield own.tolist(), b" ".join(words)


def collapse_runs(text: str | Column = "text", shortest: int = 12) -> Column:
    """A struct of ``runs`` (start, length and period in words, in that order)
    and ``collapsed``: the words of the text, joined by blanks, without those
    that only repeat the first period of a run.

    Words are separated by ASCII white space.  NULL and empty texts have no run
    and an empty ``collapsed``.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        found: list[tuple[list, bytes]] = []
        waiting: list[list[bytes]] = []
        size = 0
        for value in texts:
            waiting.append((value.as_py() or "").encode("utf-8", "replace").split())
            size += len(waiting[-1])
            if size >= _TOGETHER:
                found.extend(_searched_together(waiting, shortest))
                waiting, size = [], 0
        if waiting:
            found.extend(_searched_together(waiting, shortest))
        own = np.array([run for runs, _ in found for run in runs], dtype=np.int64).reshape(-1, 3)
        structs = pa.StructArray.from_arrays(
            [pa.array(column, pa.int64()) for column in own.T], names=["start", "length", "period"]
        )
        ends = np.cumsum([0, *(len(runs) for runs, _ in found)])
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                pa.array([rest.decode() for _, rest in found], pa.string()),
            ],
            names=["runs", "collapsed"],
        )

    # Else Spark searches again for every function that reads the result.
    return search.asNondeterministic()(text)


def find_periodic_runs(documents: DataFrame, text: str = "text", shortest: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed`` (see :func:`collapse_runs`) to each row.
    Columns of these names that the input already has are replaced."""
    found = documents.withColumn("runs", collapse_runs(text, shortest))
    return found.withColumn("collapsed", F.col("runs.collapsed")).withColumn("runs", F.col("runs.runs"))
