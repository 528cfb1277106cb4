"""Spelling variants against comparing all words. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pawnstorm.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int], ratio: int) -> set[tuple]:
    out, forms = [], {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w)) if near else None
        forms[word] = best if best and counts[best] >= ratio * n else None
        out.append((word, n, len(near)))

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, near, counts.get(forms[w])) for w, n, near in out}


@pytest.mark.parametrize("letters", ["ab", "abcdefghé"])
def test_variants_match_comparing_all_words(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(250)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "b" * 3000, "b" * 3001, "b" * 1500 + "a" + "b" * 1499}
    for word in list(words):
        if len(word) < 20:
            i = rng.randrange(len(word))
            words |= {word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]}
    counts = {w: rng.choice([1, 2, 11, 25, 300, 300, 4000]) for w in words if len(w) > 1}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio=10)
    assert {tuple(r) for r in found.collect()} == expected(counts, 10)


def test_words_are_runs_of_letters_counted_over_all_texts(spark):
    rows = [("Lantern lantern, LANTERN's über-Größe1lantern", 1), (None, 2), ("", 3), ("Écharpe écharpe Écharpe", 4), ("short words", 5)]
    found = spelling.count_words(spark.createDataFrame(rows, "text string, word long"), least_length=5, least_count=2)
    assert Counter({r.word: r.n for r in found.collect()}) == {"lantern": 4, "Écharpe": 2}


def test_no_words_have_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
