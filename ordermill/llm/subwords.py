"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

Two kinds of vocabulary file are read: the library's own JSON, and plain
ranks (``base64-token rank`` lines), from which the library's BPE model is
assembled.  A text never merges across the split pattern's matches, so the
library only has to see each distinct stretch of text once per worker; the
ids of a document are then put together from those stretches.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

# Spark already runs one worker for each core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Stretches remembered per worker; the memory is emptied when it is full.  Longer
# ones seldom come again and are not remembered, so that it stays below 150 MB.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 32

# Texts are looked up together until they have this many characters.  Of these a
# worker holds the ids, the words and tables over both at once.
TOGETHER = 2_000_000

# Tokens decoded at a time.
DECODED = 1_000_000

# No match of the pattern has a blank after anything but white space, nor a letter
# before a sign.  Letters and signs are those of common scripts; a cut more or less
# makes no difference to the ids.
_SPACE = r"\s\v\x1c-\x1f\x{85}\pZ"
_BEFORE_BLANK = rf"([^{_SPACE}]) "
_AFTER_SPACE = rf"[{_SPACE}] "
_LETTER = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}\x{3041}-\x{3096}\x{30A1}-\x{30FA}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
_BEFORE_SIGN = rf"([{_LETTER}])([\n!-/:-@\[-`{{-~\x{{3001}}\x{{3002}}\x{{FF01}}\x{{FF0C}}\x{{FF1F}}])"

# Characters of which one marks the cuts: one that the texts do not hold.
_MARKS = (0, *range(0xE000, 0xF900), *range(0xF0000, 0xFFFFE))


@lru_cache(maxsize=1)
def byte_characters() -> tuple[str, ...]:
    """The printable character that stands for each of the 256 byte values:
    itself where it is printable, else the next free one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return tuple(chr(b) if b in printable else chr(next(free)) for b in range(256))


def _as_characters(token: bytes) -> str:
    table = byte_characters()
    return "".join(table[b] for b in token)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """The library's BPE over ``ranks``.  Any two neighbours whose joined bytes
    form a token may merge, so every such pair is listed, lowest rank first."""
    merges = [
        (_as_characters(token[:cut]), _as_characters(token[cut:]))
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocab = {_as_characters(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def _free_mark(texts: pa.Array) -> str:
    return next(mark for mark in map(chr, _MARKS) if not pc.any(pc.match_substring(texts, mark)).as_py())


def _words(texts: pa.Array) -> pa.Array:
    """Each text as a list of words, cut before single blanks."""
    mark = _free_mark(texts)
    marked = pc.replace_substring(texts, " ", f"{mark} ")
    # The plain replacement is faster, but right only where no blank follows white space.
    spaced = pc.match_substring_regex(texts, _AFTER_SPACE)
    if pc.any(spaced).as_py():
        careful = pc.replace_substring_regex(texts.filter(spaced), _BEFORE_BLANK, rf"\1{mark} ")
        marked = pc.replace_with_mask(marked, spaced, careful)
    return pc.split_pattern(marked, mark)


def _without_signs(words: pa.Array) -> pa.Array:
    """Each word as a list of stretches, cut between letters and signs."""
    mark = _free_mark(words)
    return pc.split_pattern(pc.replace_substring_regex(words, _BEFORE_SIGN, rf"\1{mark}\2"), mark)


@dataclass(frozen=True)
class Rows:
    """Rows of different lengths, one after the other in ``values``."""

    values: np.ndarray
    ends: np.ndarray  # with 0 before the first

    def at(self, rows: np.ndarray) -> Rows:
        """The given rows, in their order."""
        lengths = np.diff(self.ends)[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self.ends[rows] - ends[:-1], lengths)
        places += np.arange(len(places))
        return Rows(self.values[places], ends)

    def joined(self, lists: pa.Array, numbers: np.ndarray) -> Rows:
        """One row for each of ``lists``, whose members are the rows ``numbers``."""
        members = self.at(numbers)
        return Rows(members.values, members.ends[lists.offsets.to_numpy()])


class Subwords:
    """A vocabulary file opened for encoding whole texts and decoding ids."""

    def __init__(self, path: str):
        self.path = path
        if path.endswith(".json"):
            value = {character: byte for byte, character in enumerate(byte_characters())}
            vocabulary = {
                bytes(map(value.__getitem__, token)) if all(c in value for c in token) else token.encode(): i
                for token, i in self.library.get_vocab().items()
            }
        else:
            vocabulary = read_ranks(path)
        self.token_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self.token_bytes[i] = token
        self.token_length = np.array([len(token) for token in self.token_bytes], dtype=np.int32)
        self.token_at = np.cumsum(self.token_length, dtype=np.int32) - self.token_length
        self.all_bytes = np.frombuffer(b"".join(self.token_bytes), dtype=np.uint8)
        self.known: dict[str, bytes] = {}

    @cached_property
    def library(self) -> Tokenizer:
        """The library's tokenizer; workers that only decode ids of a rank file
        never build it."""
        if not self.path.endswith(".json"):
            return tokenizer_from_ranks(read_ranks(self.path))
        library = Tokenizer.from_file(self.path)
        # The strings of special tokens are ordinary text in a document.
        library.encode_special_tokens = True
        return library

    def _learn(self, stretches: Iterable[str]) -> None:
        """Encode the stretches not met before.  Those that start with a blank
        and a sign are encoded as one text, in which the pattern cuts between
        them; the lengths of the tokens tell where each one ends."""
        words, others = [], []
        for stretch in stretches:
            if stretch not in self.known:
                starts_word = stretch[:1] == " " and (stretch[1:2].isalnum() or "!" <= stretch[1:2] <= "~")
                (words if starts_word else others).append(stretch)
        for at in range(0, len(words), 10_000):
            part = words[at : at + 10_000]
            ids = np.array(self.library.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = np.cumsum([len(word.encode()) for word in part])
            cuts = [0, *(4 * (1 + np.searchsorted(np.cumsum(self.token_length[ids]), ends))).tolist()]
            found = ids.tobytes()
            self.known.update(zip(part, map(found.__getitem__, map(slice, cuts, cuts[1:]))))
        for stretch, found in zip(others, self.library.encode_batch_fast(others, add_special_tokens=False)):
            self.known[stretch] = array("I", found.ids).tobytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text, as unsigned 32-bit integers; None is empty."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            waiting.append(text or "")
            size += len(text or "")
            if size >= TOGETHER:
                yield from self._look_up(waiting)
                waiting, size = [], 0
        yield from self._look_up(waiting)

    def _look_up(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Texts are cut into words, and each distinct word into stretches without
        the signs after it, so that the library sees few of them."""
        words = _words(pa.array(texts, pa.large_string()))
        distinct_words = words.values.dictionary_encode()
        parts = _without_signs(distinct_words.dictionary)
        distinct_parts = parts.values.dictionary_encode()

        stretches = distinct_parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(stretches)
        found = list(map(self.known.__getitem__, stretches))
        for stretch in stretches:
            if len(stretch) > LONGEST_REMEMBERED:
                del self.known[stretch]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = Rows(np.frombuffer(b"".join(found), dtype=np.uint32), ends)
        ids = ids.joined(parts, distinct_parts.indices.to_numpy()).joined(words, distinct_words.indices.to_numpy())
        for start, end in zip(ids.ends.tolist(), ids.ends[1:].tolist()):
            yield ids.values[start:end]

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all([text]))

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def decode_all(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for, looked up together."""
        lengths = self.token_length[ids]
        before = np.cumsum(lengths) - lengths
        at = np.repeat(self.token_at[ids] - before, lengths)
        at += np.arange(len(at), dtype=at.dtype)
        return self.all_bytes[at]

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Character position at which each token starts.  A token that starts
        inside a character gets that character's position."""
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        at = np.cumsum(self.token_length[ids]) - self.token_length[ids]
        return character[at].astype(np.int32)


@lru_cache(maxsize=4)
def opened(path: str) -> Subwords:
    """The vocabulary at ``path``, opened once per worker process."""
    return Subwords(path)


def portions(rows: pa.Array) -> Iterator[pa.Array]:
    """``rows``, of texts or lists, in slices of at most ``TOGETHER`` bytes or members,
    so that only one slice's results are held at a time.  A longer row stands alone."""
    length = pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    ends = np.cumsum(length(rows).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = before = 0
    while at < len(rows):
        upto = max(at + 1, int(np.searchsorted(ends, before + TOGETHER, side="right")))
        yield rows.slice(at, upto - at)
        at, before = upto, int(ends[upto - 1])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """The arrays, of 32-bit integers, as a column of lists."""
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.array([], dtype=arrays[0].dtype if arrays else np.int32), *arrays])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int32)))


def token_ids(text: Column | str, path: str) -> Column:
    """Array column of the token ids of a text; NULL counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chain.from_iterable(map(portions, batches)):
            yield _lists(list(opened(path).encode_all(texts.to_pylist())))
        # The worker may wait for its next task while others need the memory.
        pa.default_memory_pool().release_unused()

    # Else Spark encodes again for every function that reads the ids.
    return encode.asNondeterministic()(text)


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of a text; NULL counts as empty."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, opened(path).encode_all(texts.to_pylist())), pa.int64())

    return count(text)


def token_starts(text: Column | str, ids: Column | str, path: str) -> Column:
    """Array column of the character position at which each token starts."""

    @F.arrow_udf("array<int>")
    def locate(texts: pa.Array, tokens: pa.Array) -> pa.Array:
        subwords = opened(path)
        pairs = zip(texts.to_pylist(), tokens.to_pylist())
        return _lists([subwords.starts(t or "", np.array(i or [], dtype=np.int64)) for t, i in pairs])

    return locate(text, ids)


def decoded_bytes(ids: Column | str, path: str) -> Column:
    """Binary column of the bytes that the ids stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        subwords = opened(path)
        # Spark may have encoded in this worker before, and now does so in another.
        subwords.known = {}
        for tokens in chain.from_iterable(map(portions, batches)):
            texts = []
            for own in tokens:
                ids = own.values.to_numpy() if own.is_valid else np.array([], dtype=np.int32)
                parts = [subwords.decode_all(ids[at : at + DECODED]) for at in range(0, len(ids), DECODED)]
                texts.append(b"".join(part.tobytes() for part in parts))
            yield pa.array(texts, pa.binary())
        pa.default_memory_pool().release_unused()

    return decode(ids)


def decode_stream(parts: Iterable[Iterable[int]], path: str) -> Iterator[str]:
    """Text of ids that arrive in parts: a character whose bytes are split
    between two parts is given with the part that completes it."""
    subwords = opened(path)
    pending = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        yield pending.decode(subwords.decode_bytes(part))
    yield pending.decode(b"", final=True)


def encode_documents(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_starts`` (character offsets) to each row.

    NULL and empty texts have no tokens.  Columns of these names that the
    input already has are replaced; all others are kept.
    """
    encoded = documents.withColumn("token_ids", token_ids(text, path))
    return encoded.withColumn("token_starts", token_starts(text, "token_ids", path))
