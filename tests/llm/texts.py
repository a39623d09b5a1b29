"""Texts at the edges, and random ones in which all kinds of characters meet."""

from __future__ import annotations

ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "UPPER lower ÄÖÜ äöü",
    "naïve café 漢字かな 🙂🙂   é",
    "line\nline\n\nline\n line\n",
    "a b c a b c a b c",
    "<|endoftext|> it's we're  double  blanks\r\n\r\n\tend ",
    "1234567890 " * 40,
    "long " + "verylongword" * 3000,
    " ".join(str(i % 997) for i in range(30000)),
]

_PIECES = [" ", " ", "  ", "\n", "\t", "\r\n", " ", "　", "a", "the", "It's", "we'll", "'", "12", "3", "é", "漢", "字",
           "🙂", "é", ".", "...", "<|endoftext|>", "-", "привет", "½", "٣", "\x00", "\x1c", "\x85"]


def random_texts(rng, n: int = 4000) -> list[str]:
    return [t for t in ODD_TEXTS if t is not None] + ["".join(rng.choices(_PIECES, k=rng.randrange(25))) for _ in range(n)]
