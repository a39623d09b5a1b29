"""Variants against comparing all words with all words."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ordermill.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def direct_variants(counts, times=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words(rng, n):
    """Made-up words with their variants, anagrams and letters of all kinds."""
    words = Counter()
    while len(words) < n:
        word = "".join(rng.choices("abeinrté×ÿÀ", k=rng.randrange(1, 9)))
        for _ in range(rng.randrange(5)):
            words[word] += rng.choice([1, 2, 3, 40, 400])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "né", word[at] * 2]) + word[at + 1 :] or "a"
    return words


@pytest.mark.parametrize("crowd", [spelling.CROWD, 7])
def test_variants_equal_comparing_all_words(spark, rng, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    words = made_up_words(rng, 900)
    words["ab" * 4000] = words["ab" * 4000 + "b"] = 5
    rows = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == direct_variants(words) and len(rows) == len(words)


def test_words_of_odd_documents(odd_documents):
    want = Counter()
    for row in odd_documents.select("text").collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        want.update(re.findall("[a-zÀ-ÿ]+", lower))
    got = spelling.count_words(odd_documents, shortest=2, least=2).collect()
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in want.items() if len(w) >= 2 and n >= 2}


def test_empty_table(empty_documents):
    assert spelling.group_variants(spelling.count_words(empty_documents)).count() == 0
