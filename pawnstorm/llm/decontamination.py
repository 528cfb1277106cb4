"""Benchmark passages in documents, found by templates so that changed numbers or names do not hide them.

Numbers, names and units become typed placeholders. Windows of five template
tokens are joined with the benchmark's by hash. Where windows of one item line
up in a document, each value of the item must always stand for the same value in
the document. Different values of the item may become the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save
from pawnstorm.llm.textbytes import blocks, byte_codes, fold_case

WINDOW = 5

# Fewest words of a window that are not placeholders.
LEAST_WORDS = 2

# Share of an item's windows that a document must hold.
SHARE = 0.8

# Size of the filter that keeps most windows out of the join, fixed for any benchmark.
FILTER_BITS = 22

UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "ms", "min", "h", "hours", "minutes", "seconds", "days", "years", "miles", "feet", "inches", "pounds", "dollars", "euros", "percent", "usd", "eur", "hz", "khz", "mhz", "ghz", "kb", "mb", "gb", "tb", "w", "kw", "v", "a", "mph", "kmh")

_CODES = byte_codes(11)
_POWERS = np.full(1 << 10, 0x9E3779B97F4A7C15, np.uint64)
_POWERS[0] = 1
_POWERS = np.cumprod(_POWERS)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93))
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[48:58] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[*b".!?:;\n\""]] = True


def _word_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word; only its first thousand bytes tell a word apart by place."""
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(folded)) - np.repeat(np.append(0, starts), np.diff([0, *starts, len(folded)]))
    mixed = _CODES[folded] * _POWERS[np.minimum(place, len(_POWERS) - 1)]
    total = np.append(np.uint64(0), np.cumsum(mixed))
    out = total[ends] - total[starts]
    return out ^ (out >> np.uint64(29))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    return np.sort(_word_hashes(data, np.append(0, ends[:-1] + 1), ends))


def template_windows(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: the text, first token and hash of each window, and its fillings.

    ``fillings`` has one column per token, 0 where the token is no placeholder.
    A name is any capitalised word. At the start of a sentence that may be another
    word, but then it stands for itself in every copy. A unit follows a number.
    """
    units = _unit_hashes()
    for first, data, text_starts in blocks(texts, 1):
        word = _IS_WORD[data]
        # A dot or comma between digits belongs to the number.
        inner = (data[1:-1] == 46) | (data[1:-1] == 44)
        word[1:-1] |= inner & _IS_DIGIT[data[:-2]] & _IS_DIGIT[data[2:]]
        edges = np.flatnonzero(word[1:] != word[:-1]) + 1  # every block begins and ends with a space
        starts, ends = edges[::2], edges[1::2]
        if len(starts) < WINDOW:
            continue
        value = _word_hashes(fold_case(data), starts, ends)
        text = np.searchsorted(text_starts, starts, side="right") - 1
        digits = np.append(0, np.cumsum(~_IS_DIGIT[data] & (data != 46) & (data != 44)))
        number = digits[ends] == digits[starts]
        stops = np.append(0, np.cumsum(_ENDS_SENTENCE[data]))
        inside = np.append(False, (text[1:] == text[:-1]) & (stops[starts[1:]] == stops[ends[:-1]]))
        at = data[starts]
        capital = ((at >= 65) & (at <= 90)) | ((at == 0xC3) & (data[starts + 1] <= 0x9E))
        unit = np.append(False, number[:-1]) & inside & (units[np.minimum(np.searchsorted(units, value), len(units) - 1)] == value)
        name = capital & ~number & ~unit
        slot = number | unit | name
        token = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, value)))
        n = len(token) - WINDOW + 1
        hashed, words = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        for j in range(WINDOW):
            hashed = (hashed ^ token[j : j + n]) * np.uint64(0xFF51AFD7ED558CCD)
            hashed ^= hashed >> np.uint64(32)
            words += ~slot[j : j + n]
        fits = np.flatnonzero((text[:n] == text[WINDOW - 1 :]) & (words >= LEAST_WORDS))
        filled = np.where(slot, value | np.uint64(1), np.uint64(0))
        first_token = np.searchsorted(starts, text_starts)
        yield first + text[fits], fits - first_token[text[fits]], hashed[fits], (filled, fits)


_SCHEMA = "key long, at int, window long, fillings array<long>"


def _windows(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of ``rows(key, text)``, only those in the filter ``wanted`` if it is given."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys = b["key"].to_numpy()
            for text, at, hashed, (filled, fits) in template_windows(b["text"]):
                if wanted is not None:
                    bit = (hashed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    hit = np.flatnonzero(wanted[bit >> 3] >> (bit & 7) & 1)
                    text, at, hashed, fits = text[hit], at[hit], hashed[hit], fits[hit]
                if len(text):
                    values = filled[fits[:, None] + np.arange(WINDOW)].view(np.int64)
                    yield pd.DataFrame({"key": keys[text], "at": at.astype(np.int32), "window": hashed.view(np.int64), "fillings": list(values)})

    return rows.mapInPandas(found, _SCHEMA)


def _filter_of(windows: DataFrame) -> np.ndarray:
    """Bits of the hashes in ``windows``, at most ``2 ** FILTER_BITS`` whatever their number."""
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    packed = windows.groupBy(F.shiftright(bit, 3).alias("byte")).agg(F.expr(f"bit_or(shiftleft(1, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 7 as int)))").alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    out[packed["byte"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.uint8)
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``(key, item_id, share)`` for each text of ``docs(key, text)`` that holds an item.

    ``benchmark`` has ``(item_id, text)``. A document holds an item if it has at
    least ``share`` of the item's distinct windows, counting only stretches whose
    placeholders are filled consistently. Items with fewer than five tokens
    have no window and match nothing, as do null texts. Rows that share a key are
    taken as copies of one text.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("key"), "text").distinct()
    known = save(_windows(items).select(F.col("key").alias("item_id"), F.col("at").alias("item_at"), "window", F.col("fillings").alias("asked")), "benchmark-windows")
    totals = known.groupBy("item_id").agg(F.countDistinct("window").alias("total"))
    hits = _windows(docs.select("key", "text"), _filter_of(known)).join(known, "window")

    # Windows of one passage keep their distance to the item's, until a word is added or lost.
    pairs = F.filter(F.arrays_zip("asked", "fillings"), lambda p: p["asked"] != 0)
    lined = hits.withColumn("shift", F.col("at") - F.col("item_at")).groupBy("key", "item_id", "shift").agg(F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    one_way = F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"]))) == F.size("pairs")
    held = lined.where(one_way).groupBy("key", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_set("windows")))).alias("held"))
    return held.join(totals, "item_id").select("key", "item_id", (F.col("held") / F.col("total")).alias("share")).where(F.col("share") >= share)


def text_key() -> Column:
    """Key by which equal texts share a verdict."""
    return F.xxhash64("text", F.octet_length("text"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` without those that hold a benchmark item; null and empty texts stay."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text_key().alias("key"))
    found = contaminated(docs.select(text_key().alias("key"), "text"), benchmark, share).select("key").distinct()
    return keyed.join(found, "key", "left_anti").select("doc.*")
