"""Adaptive range coder for token ids.

Ids are cut into blocks of ``BLOCK`` ids.  Every block starts from the same model,
the frequencies of the ids in the whole corpus, so any block can be decoded alone
with them; the coder works on many blocks at once, one numpy lane for each.

For the next id the model makes three guesses: the id that followed the last
two ids (order 2), the one that followed the last id (order 1) and the one
that dominates the block (order 0).  Either a guess is right or the id is coded
by its frequency in the corpus.  Each order keeps adaptive chances of these four
events, apart for how often its guess has been right lately.  Their weighted mean
drives the range coder; an order gains weight in a block by giving what happens
there a better chance than the others do.

A packed sequence is, for each block: number of ids, number of 16-bit words,
CRC-32 of the ids (three little-endian 32-bit integers), then the words.
"""

from __future__ import annotations

import zlib
from typing import Sequence

import numpy as np

BLOCK = 4096
MOST = (1 << 20) - 1  # largest id

_EVENTS, _LISTED = 4, 3
# Chances are kept as running sums: the place from 0 to 2**14 at which each
# event starts.  Four such 16-bit numbers are moved about as one value.
_WHOLE, _RATE, _LEAST = 1 << 14, 5, 40
_ROW = np.int64
# The sums that each event moves them towards; no event ever becomes impossible.
_TARGETS = np.array(
    [[_LEAST * k if k <= event else _WHOLE - _LEAST * (_EVENTS - k) for k in range(_EVENTS)] for event in range(_EVENTS)],
    dtype=np.int16,
).view(_ROW)[:, 0]
_MIXED_BITS = np.uint64(18)  # places that the weighted mean is spread over
_LISTED_BITS = np.uint64(20)  # places that the corpus frequencies are spread over
_WEIGHT_RATE, _LEAST_WEIGHT = 0.02, 0.02
_FOLLOWERS = (512, 1024)  # remembered followers of one id and of two
_NONE = np.uint32(MOST + 1)
_LOW = np.uint64((1 << 32) - 1)
_TOP, _SHIFT = np.uint64(1 << 48), np.uint64(16)


class CorruptBlock(ValueError):
    """A block whose ids do not have the checksum written with them."""


class Frequencies:
    """How often each id occurs in a corpus, as places on a scale: more for frequent
    ids, but at least one for each.  ``ids`` are distinct and ``counts`` positive."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        if len(ids) and max(ids) > MOST:
            raise ValueError(f"ids above {MOST} cannot be packed")
        order = np.argsort(ids)
        self.ids, self.counts = np.asarray(ids, dtype=np.uint32)[order], np.asarray(counts, dtype=np.int64)[order]
        whole = 1 << int(_LISTED_BITS)
        places = 1 + (self.counts / max(1, self.counts.sum()) * (whole - len(ids))).astype(np.int64)
        if len(ids):
            places[np.argmax(places)] += whole - places.sum()
        self.start = np.zeros(int(self.ids.max(initial=0)) + 1, dtype=np.uint64)
        self.places = np.zeros_like(self.start)
        self.start[self.ids], self.places[self.ids] = np.cumsum(places) - places, places
        self.owner = np.repeat(self.ids, places)

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray]) -> Frequencies:
        return cls(*np.unique(np.concatenate([np.array([], dtype=np.uint32), *sequences]), return_counts=True))

    def check(self, ids: np.ndarray) -> None:
        if ids.size and (ids.max() >= len(self.places) or not self.places[ids].all()):
            raise ValueError("an id is not among the frequencies")


class _Model:
    """Guesses and chances of ``lanes`` blocks.  Each table entry holds an id
    and, in its two lowest bits, how often it has been right in a row."""

    def __init__(self, lanes: int):
        self.tables = [np.full(lanes * size, _NONE << np.uint32(2)) for size in (1, *_FOLLOWERS)]
        self.chances = np.tile(np.arange(0, _WHOLE, _WHOLE // _EVENTS, dtype=np.int16).view(_ROW), 3 * lanes * 4)
        self.ends = np.zeros((lanes, _EVENTS + 1), dtype=np.int32)
        self.ends[:, -1] = 1 << int(_MIXED_BITS)
        self.weights = np.full((3, lanes), 1 / 3)
        self.lane = np.arange(lanes, dtype=np.int64)
        self.last = np.zeros((2, lanes), dtype=np.int64)

    def predict(self, active: int) -> tuple[np.ndarray, np.ndarray]:
        """The guesses of order 0, 1 and 2, and where each event starts and
        the last one ends."""
        lane, (one, two) = self.lane[:active], self.last[:, :active]
        one = one * 40503
        self.at = [
            lane,
            lane * _FOLLOWERS[0] + (one >> 4 & _FOLLOWERS[0] - 1),
            lane * _FOLLOWERS[1] + (one + two * 25717 >> 4 & _FOLLOWERS[1] - 1),
        ]
        self.entries = np.stack([table.take(at) for table, at in zip(self.tables, self.at)])
        self.trust = self.entries & np.uint32(3)
        self.guesses = self.entries >> np.uint32(2)
        self.rows = (lane * 4 + np.arange(3)[:, None] * (4 * len(self.lane))) + self.trust
        self.own = self.chances.take(self.rows).view(np.int16).reshape(3, active, _EVENTS)
        ends, weights = self.ends[:active], self.weights[:, :active, None]
        mean = self.own[0, :, 1:] * weights[0] + self.own[1, :, 1:] * weights[1] + self.own[2, :, 1:] * weights[2]
        ends[:, 1:-1] = mean * ((1 << int(_MIXED_BITS)) // _WHOLE)
        return self.guesses, ends

    def learn(self, ids: np.ndarray, events: np.ndarray) -> None:
        active = len(ids)
        fresh = np.where(self.guesses == ids, self.entries + (self.trust < 3), ids << np.uint32(2))
        # The guess of order 0 only gives way once it has lost all trust.
        doubted = (self.guesses[0] != ids) & (self.trust[0] > 0)
        fresh[0] = np.where(doubted, self.entries[0] - np.uint32(1), fresh[0])
        for table, at, entries in zip(self.tables, self.at, fresh):
            table[at] = entries
        self._weigh(events)
        self.own += _TARGETS.take(events).view(np.int16).reshape(active, _EVENTS) - self.own >> _RATE
        self.chances[self.rows] = self.own.view(_ROW)[:, :, 0]
        self.last[1, :active] = self.last[0, :active]
        self.last[0, :active] = ids

    def _weigh(self, events: np.ndarray) -> None:
        """Move weight to the orders that gave ``events`` the better chances."""
        active = len(events)
        at = np.arange(3 * active).reshape(3, active) * _EVENTS + events
        starts = self.own.reshape(-1)
        ends = np.where(events == _LISTED, _WHOLE, starts.take(at + 1, mode="clip"))
        weights = self.weights[:, :active]
        earned = weights * (ends - starts.take(at))
        earned /= earned[0] + earned[1] + earned[2]
        weights += (earned - weights) * _WEIGHT_RATE
        np.maximum(weights, _LEAST_WEIGHT, out=weights)
        weights /= weights[0] + weights[1] + weights[2]


def _settle(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose interval has become narrow, so that their highest 16 bits
    can go.  Where these are not decided yet, the interval is cut at the next
    boundary."""
    ready = np.flatnonzero(width <= _LOW)
    crosses = (low[ready] ^ (low[ready] + width[ready])) >= _TOP
    if crosses.any():
        cut = ready[crosses]
        width[cut] = (~low[cut] + np.uint64(1)) & _LOW
    return ready


def _lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the blocks, longest first, and for each step how many of them
    still have an id there."""
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(int(lengths.max(initial=0)))
    return order, len(lengths) - np.searchsorted(np.sort(lengths), steps, side="right")


def encode_blocks(blocks: Sequence[np.ndarray], known: Frequencies) -> list[np.ndarray]:
    """The 16-bit words of each block."""
    lengths = np.array([len(b) for b in blocks], dtype=np.int64)
    order, active_at = _lanes(lengths)
    ids = np.zeros((len(active_at), len(blocks)), dtype=np.uint32)
    for lane, block in enumerate(order):
        known.check(blocks[block])
        ids[: lengths[block], lane] = blocks[block]
    words = np.zeros((len(blocks), 2 * len(active_at) + 16), dtype=np.uint16)
    model, low = _Model(len(blocks)), np.zeros(len(blocks), dtype=np.uint64)
    width, filled = ~low, np.zeros(len(blocks), dtype=np.int64)
    for step, active in enumerate(active_at):
        (zero, one, two), ends = model.predict(active)
        now, lane, at, span = ids[step, :active], model.lane[:active], low[:active], width[:active]
        event = np.full(active, _LISTED)
        event[now == zero] = 2
        event[now == one] = 1
        event[now == two] = 0
        first = lane * (_EVENTS + 1) + event
        start = ends.take(first)
        span >>= _MIXED_BITS
        at += span * start.astype(np.uint64)
        span *= (ends.take(first + 1) - start).astype(np.uint64)
        listed = np.flatnonzero(event == _LISTED)
        place = span[listed] >> _LISTED_BITS
        at[listed] += known.start[now[listed]] * place
        span[listed] = known.places[now[listed]] * place
        while len(ready := _settle(at, span)):
            words[ready, filled[ready]] = at[ready] >> np.uint64(48)
            filled[ready] += 1
            at[ready] <<= _SHIFT
            span[ready] <<= _SHIFT
        model.learn(now, event)
    for _ in range(4):
        words[model.lane, filled] = low >> np.uint64(48)
        filled += 1
        low <<= _SHIFT
    out: list[np.ndarray] = [None] * len(blocks)
    for lane, block in enumerate(order):
        out[block] = words[lane, : filled[lane]]
    return out


def decode_blocks(blocks: Sequence[np.ndarray], lengths: Sequence[int], known: Frequencies) -> list[np.ndarray]:
    """The ids of each block, given its words and its number of ids."""
    lengths = np.array(lengths, dtype=np.int64)
    order, active_at = _lanes(lengths)
    words = np.zeros((len(blocks), max(map(len, blocks), default=0) + 8), dtype=np.uint16)
    for lane, block in enumerate(order):
        words[lane, : len(blocks[block])] = blocks[block]
    ids = np.zeros((len(active_at), len(blocks)), dtype=np.uint32)
    model, low = _Model(len(blocks)), np.zeros(len(blocks), dtype=np.uint64)
    width, read, code = ~low, np.full(len(blocks), 4, dtype=np.int64), low.copy()
    for word in words[:, :4].T:
        code = code << _SHIFT | word
    for step, active in enumerate(active_at):
        (zero, one, two), ends = model.predict(active)
        lane, at, span, value = model.lane[:active], low[:active], width[:active], code[:active]
        span >>= _MIXED_BITS
        place = ((value - at) // span).astype(np.int32)
        event = (place[:, None] >= ends[:, 1:-1]).sum(axis=1)
        first = lane * (_EVENTS + 1) + event
        start = ends.take(first)
        at += span * start.astype(np.uint64)
        span *= (ends.take(first + 1) - start).astype(np.uint64)
        listed = np.flatnonzero(event == _LISTED)
        place = span[listed] >> _LISTED_BITS
        now = np.zeros(active, dtype=np.uint32)
        # Damaged blocks may point past the end; their checksum tells.
        now[listed] = known.owner.take(((value[listed] - at[listed]) // place).astype(np.int64), mode="clip")
        at[listed] += known.start[now[listed]] * place
        span[listed] = known.places[now[listed]] * place
        for guessed, guess in enumerate((two, one, zero)):
            np.copyto(now, guess, where=event == guessed)
        ids[step, :active] = now
        while len(ready := _settle(at, span)):
            value[ready] = value[ready] << _SHIFT | words[ready, np.minimum(read[ready], words.shape[1] - 1)]
            read[ready] += 1
            at[ready] <<= _SHIFT
            span[ready] <<= _SHIFT
        model.learn(now, event)
    out: list[np.ndarray] = [None] * len(blocks)
    for lane, block in enumerate(order):
        out[block] = ids[: lengths[block], lane]
    return out


def pack(sequences: Sequence[np.ndarray], known: Frequencies) -> list[bytes]:
    """Each sequence of ids as a packed string of bytes.  All ids must be in ``known``."""
    cut = [[s[at : at + BLOCK] for at in range(0, len(s), BLOCK)] for s in sequences]
    coded = iter(encode_blocks([block for own in cut for block in own], known))
    out = []
    for own in cut:
        parts = []
        for block in own:
            words = next(coded)
            head = (len(block), len(words), zlib.crc32(block.astype("<u4").tobytes()))
            parts += [np.array(head, dtype="<u4").tobytes(), words.astype("<u2").tobytes()]
        out.append(b"".join(parts))
    return out


def unpack(packed: Sequence[bytes], known: Frequencies) -> list[np.ndarray]:
    """The ids of each sequence packed with ``known``; raises ``CorruptBlock`` on a mismatch."""
    heads, blocks, own = [], [], []
    for data in packed:
        at, first = 0, len(blocks)
        while at < len(data):
            head = np.frombuffer(data, dtype="<u4", count=3, offset=at)
            heads.append(head)
            blocks.append(np.frombuffer(data, dtype="<u2", count=int(head[1]), offset=at + 12))
            at += 12 + 2 * int(head[1])
        own.append((first, len(blocks)))
    found = decode_blocks(blocks, [int(head[0]) for head in heads], known)
    for ids, head in zip(found, heads):
        if zlib.crc32(ids.astype("<u4").tobytes()) != head[2]:
            raise CorruptBlock("a block's ids do not match its checksum")
    return [np.concatenate([np.array([], dtype=np.uint32), *found[a:b]]) for a, b in own]
