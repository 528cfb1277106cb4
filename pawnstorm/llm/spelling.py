"""Groups of spelling variants: rare words and the frequent words one edit away.

Letters are hashed to a few symbols, so that a word's whole one-edit neighbourhood
is short. The neighbours of the reduced words are joined with the reduced vocabulary,
and what meets is compared letter by letter. One edit leaves the first or the second
half of a word as it is. Words are therefore dealt by their halves, and a task only
makes the neighbours that edit the other half.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save

LETTERS = "A-Za-zÀ-ÿ"
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

# Symbols that letters are hashed to.
SYMBOLS = 4

# Rows of half-words that one group compares, on average.
GROUP = 50_000

# Neighbours made at a time.
CHUNK = 1 << 20

# Odd multipliers of the hashes of reduced words and of halves.
_BASE, _HALF = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: runs of letters in the whole texts of ``docs(text)``, with A-Z in lower case.

    Words with fewer letters or occurrences are left out. Null texts have no words.
    """
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = Counter()
            for text in b["text"]:
                words.update(run.findall((text or "").translate(_LOWER)))
            yield pd.DataFrame({"word": pd.Series(list(words), dtype=object), "n": pd.Series(list(words.values()), dtype=np.int64)})

    found = docs.select("text").mapInPandas(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _letters(words: pd.Series, length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def _symbols(letters: np.ndarray) -> np.ndarray:
    return ((letters.astype(np.uint64) * np.uint64(2654435761)) >> np.uint64(16)) % np.uint64(SYMBOLS)


def _half(letters: np.ndarray, size: int, last: bool) -> np.ndarray:
    """Hash of the first or last ``size`` letters, which neighbours have in common."""
    part = letters[:, letters.shape[1] - size :] if last else letters[:, :size]
    return (part.astype(np.uint64) * _powers(_HALF, size)).sum(axis=1, dtype=np.uint64) * np.uint64(_HALF)


def _meetings(keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal values in ``keys`` and ``own``."""
    order = np.argsort(own, kind="stable")
    first, last = (np.searchsorted(own[order], keys, side) for side in ("left", "right"))
    size = last - first
    at = np.repeat(np.arange(len(keys)), size)
    return at, order[np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)]


def near_pairs(short: np.ndarray, long: np.ndarray, last: bool) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Pairs of words one edit apart that have a half in common, each pair once.

    ``short`` and ``long`` hold letters of words, those of ``long`` one more. Yields
    ``("same", i, j)`` for two short words, in both orders, and ``("more", i, j)`` for a
    long word ``i`` that becomes the short word ``j`` if a letter is dropped. The
    edit lies outside the common half, the ``last`` or the first one.
    """
    size = short.shape[1]
    half = size // 2
    power = _powers(_BASE, size + 1)
    symbols = _symbols(short)
    own = (symbols * power[:size]).sum(axis=1, dtype=np.uint64) + _half(short, half, last)
    places = np.arange(half) if last else np.arange(half, size)

    step = max(1, CHUNK // (len(places) * SYMBOLS))
    for a in range(0, len(short), step):
        here = symbols[a : a + step, places]
        # Every other symbol at every place, and the reduced word itself.
        other = (here[:, :, None] + np.arange(1, SYMBOLS, dtype=np.uint64)) % np.uint64(SYMBOLS)
        changed = own[a : a + step, None, None] + (other - here[:, :, None]) * power[places][:, None]
        keys = np.concatenate([own[a : a + step, None], changed.reshape(len(here), -1)], axis=1)
        at, j = _meetings(keys.ravel(), own)
        i = a + at // keys.shape[1]
        for b in range(0, len(i), step):
            differs = short[i[b : b + step]] != short[j[b : b + step]]
            right = (differs.sum(axis=1) == 1) & differs[:, places].any(axis=1)
            yield "same", i[b : b + step][right], j[b : b + step][right]

    places = np.arange(half) if last else np.arange(half, size + 1)
    for a in range(0, len(long), step):
        letters = long[a : a + step]
        terms = _symbols(letters)
        before = np.cumsum(terms * power, axis=1, dtype=np.uint64) - terms * power
        # Letters behind the dropped one move up by a place.
        moved = terms[:, 1:] * power[:size]
        after = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        after = np.concatenate([after, np.zeros((len(letters), 1), np.uint64)], axis=1)
        keys = (before + after + _half(letters, half, last)[:, None])[:, places]
        at, j = _meetings(keys.ravel(), own)
        i, dropped = at // len(places), places[at % len(places)]
        for b in range(0, len(i), step):
            word, k = letters[i[b : b + step]], dropped[b : b + step, None]
            rest = np.where(np.arange(size) < k, word[:, :-1], word[:, 1:])
            # Of equal letters in a row, only the first counts as dropped.
            again = (k[:, 0] > 0) & (np.take_along_axis(word, k, 1) == np.take_along_axis(word, np.maximum(k - 1, 0), 1))[:, 0]
            right = (rest == short[j[b : b + step]]).all(axis=1) & ~again
            yield "more", a + i[b : b + step][right], j[b : b + step][right]


def _near_in(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among the rows of one group, in both directions."""
    out = []
    for (size, last), group in rows.groupby(["size", "last"]):
        length = group["word"].str.len()
        short, long = group[length == size], group[length > size]
        if not len(short):
            continue
        for kind, i, j in near_pairs(_letters(short["word"], size), _letters(long["word"], size + 1), last):
            one, two = (short if kind == "same" else long).iloc[i], short.iloc[j]
            out.append(pd.DataFrame({"word": one["word"].values, "near": two["word"].values, "near_n": two["n"].values}))
            if kind == "more":
                out.append(pd.DataFrame({"word": two["word"].values, "near": one["word"].values, "near_n": one["n"].values}))
    return pd.concat(out) if out else pd.DataFrame({"word": [], "near": [], "near_n": []})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``words(word, n)`` that are one edit apart.

    The words must differ from one another and have two letters or more. An edit
    is one inserted, deleted or replaced letter.
    """
    groups = max(1, math.ceil(4 * words.count() / GROUP))
    length = F.char_length("word")
    # A word meets those of its own length and longer ones, and then shorter ones.
    sizes = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    halves = [F.struct(F.lit(last).alias("last"), part(F.col("word"), half).alias("half")) for last, part in ((False, F.left), (True, F.right))]
    dealt = sizes.select("word", "n", "size", F.inline(F.array(*halves)))
    group = F.pmod(F.xxhash64("size", "last", "half"), F.lit(groups))
    return dealt.withColumn("group", group).drop("half").groupBy("group").applyInPandas(_near_in, "word string, near string, near_n long")


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words(word, n)``.

    ``form`` is the most frequent of the ``n_near`` words one edit away, the first in
    code-point order if several are, provided that it occurs at least ``ratio``
    times as often; else it is null. ``root`` is where the forms lead from word
    to word. No words give no rows.
    """
    words = save(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = save(
        words.join(found, "word", "left").select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    forms = formed.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    # Counts grow by the ratio with every step, which limits the number of steps.
    most = words.agg(F.max("n")).first()[0] or 1
    rooted = formed.withColumn("root", F.coalesce("form", "word"))
    reach = ratio
    while ratio > 1 and reach * ratio <= most:
        rooted = rooted.join(forms, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
        reach *= ratio
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
