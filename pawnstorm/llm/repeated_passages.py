"""Removal of passages that an earlier document already has, byte for byte.

Every string of ``LENGTH`` bytes holds a landmark: the piece of it, of a given
size, with the smallest hash. Equal strings have equal landmarks, so strings
whose landmark no other document has never leave their document. The others are
sent in segments of a few landmarks. All but the first holder of a segment lose
it whole. The segments' first copies are cut into slices of one landmark each.
Strings with a longer landmark that no other segment has stay where they are.
All slices of a landmark meet in one task, and a suffix array of them, made by
induced sorting, brings equal strings side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save
from pawnstorm.llm.suffixes import common_prefixes, suffix_array
from pawnstorm.llm.textbytes import blocks, byte_codes
from pawnstorm.scratch import Scratch

LENGTH = 50

# Bytes of a landmark: long ones tell copied text from common phrases, short ones
# are fewer and keep longer slices together. Texts are told apart by RARE, the
# much fewer segments by STRICT, and slices are cut by WIDE.
RARE, STRICT, WIDE = 32, 40, 20

# Landmarks are counted in this many parts. Each part of the table that marks the shared
# ones has at least FILTER_BITS bits for each of them, up to 2^MOST_BITS of them, and sets one
# per factor. A string let through by mistake costs time and room, but changes no result.
PARTS = 256
FILTER_BITS, MOST_BITS = 8, 23
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

# Landmarks sent together: the more, the smaller the steps between sorted ones.
SENT_MARKS = 1 << 22

# Bytes hashed at once, short of one longer text, and bytes of slices sorted at once,
# short of one landmark with more. Both keep NumPy's arrays within a core's cache.
HASHED_BYTES = 1 << 17
SORTED_BYTES = 1 << 18

# Landmarks per segment, on average.
SEGMENT_RUNS = 10

_CODES = byte_codes(3)
_BASE = 0x9E3779B97F4A7C15


def _landmarks(data: np.ndarray, piece: int) -> np.ndarray:
    """For each string of :data:`LENGTH` bytes, the hash of its landmark of ``piece`` bytes."""
    total, size = _CODES[data], 1
    hashed = np.zeros(len(data) - piece + 1, np.uint64)
    at = 0
    for bit in (1, 2, 4, 8, 16, 32):  # the piece is the sum of some of these
        if piece & bit:
            hashed += total[at : at + len(hashed)] * np.uint64(pow(_BASE, at, 1 << 64))
            at += bit
        if bit * 2 > piece:
            break
        total = total[:-size] + total[size:] * np.uint64(pow(_BASE, size, 1 << 64))
        size *= 2
    hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    hashed ^= hashed >> np.uint64(29)
    width, left = 1, LENGTH - piece
    while left:
        step = min(width, left)
        hashed = np.minimum(hashed[:-step], hashed[step:])
        width, left = width + step, left - step
    # The smallest of many hashes is small: spread them again.
    hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ (hashed >> np.uint64(32))


def _runs(texts: pd.Series, piece: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: its first text, bytes and text starts, and each run's first string, count and landmark."""
    for first, data, starts in blocks(texts, LENGTH, HASHED_BYTES):
        marks = _landmarks(data, piece)
        ends = np.append(starts[1:] - LENGTH, len(data) - LENGTH)
        text = np.repeat(np.arange(len(starts)), np.maximum(ends - starts - LENGTH + 1, 0))
        if not len(text):
            continue
        skipped = np.cumsum(np.append(0, np.bincount(text, minlength=len(starts))[:-1]))
        at = np.arange(len(text)) - skipped[text] + starts[text]
        marks = marks[at]
        new = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])))
        yield first, data, starts, at[new], np.diff(np.append(new, len(at))), marks[new], text[new]


def _at_most_twice(marks: np.ndarray) -> np.ndarray:
    """Sorted ``marks`` without the third and later copies of one."""
    return marks[np.append([True] * min(2, len(marks)), marks[2:] != marks[:-2])]


def _packed(marks: np.ndarray) -> bytes:
    """Sorted 32-bit ``marks`` as the steps between them, high bytes first, which are mostly zero."""
    steps = np.diff(marks, prepend=np.uint32(0)).astype(">u4")
    return zlib.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view(">u4")
    return np.cumsum(steps.reshape(-1), dtype=np.uint32)


def _shared_landmarks(texts: DataFrame, piece: int, scratch: Scratch) -> np.ndarray:
    """Bit table of the landmarks that more than one of ``texts(text)`` has, a row per part, sized by their number.

    Rows of packed hashes are shuffled by part. A hash that stands twice in a part
    is shared, as each block of texts sends those of one text once, of more twice.
    """

    def parted(held: list[np.ndarray]) -> pd.DataFrame:
        marks = _at_most_twice(np.sort(np.concatenate(held)))
        cuts = np.searchsorted(marks, np.arange(1, PARTS, dtype=np.uint64) << np.uint64(56))
        low = (marks >> np.uint64(24)).astype(np.uint32)
        return pd.DataFrame({"part": np.arange(PARTS, dtype=np.int32), "marks": [_packed(low[a:z]) for a, z in zip([0, *cuts], [*cuts, len(marks)])]})

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for b in batches:
            for _, _, starts, _, _, marks, text in _runs(b["text"], piece):
                order = np.argsort(marks, kind="stable")  # texts stay in order
                marks, text = marks[order], text[order]
                once = np.append(True, (marks[1:] != marks[:-1]) | (text[1:] != text[:-1]))
                held.append(_at_most_twice(marks[once]))
                size += len(held[-1])
                if size >= SENT_MARKS:
                    yield parted(held)
                    held, size = [], 0
        if held:
            yield parted(held)

    def twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[np.ndarray]] = {}
        for b in batches:
            for part, marks in zip(b["part"], b["marks"]):
                held.setdefault(part, []).append(_unpacked(marks))
        for part, some in held.items():
            marks = np.sort(np.concatenate(some))
            shared = np.unique(marks[1:][marks[1:] == marks[:-1]])
            yield pd.DataFrame({"part": [part], "size": [len(shared)], "marks": [_packed(shared)]})

    parts = texts.mapInPandas(sent, "part int, marks binary").repartition("part").mapInPandas(twice, "part int, size long, marks binary")
    parts = scratch.save(parts, "shared-landmarks")
    width = _table_width(parts.agg(F.max("size")).first()[0] or 0)

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part, marks in zip(b["part"], b["marks"]):
                yield pd.DataFrame({"part": [part], "bits": [zlib.compress(_marked(_unpacked(marks), width).tobytes(), 1)]})

    out = np.zeros((PARTS, 1 << (width - 3)), np.uint8)
    for row in scratch.save(parts.mapInPandas(marked, "part int, bits binary"), "landmark-table").toLocalIterator():
        out[row["part"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return out


def _table_width(most: int) -> int:
    """Bits of each part of a table, as a power of two, if a part has at most ``most`` landmarks."""
    return min(max((FILTER_BITS * most).bit_length(), 10), MOST_BITS)


def _marked(low: np.ndarray, width: int) -> np.ndarray:
    """A part's packed bits, with those of its landmarks' 32-bit hashes ``low`` set."""
    bits = np.zeros(1 << width, bool)
    for factor in FACTORS:
        bits[(low * np.uint32(factor)) >> np.uint32(32 - width)] = True
    return np.packbits(bits)


def _in_table(marks: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places of the landmarks that the bit ``table`` has."""
    width = (8 * table.shape[1]).bit_length() - 1
    part, low = (marks >> np.uint64(56)).astype(np.int64), (marks >> np.uint64(24)).astype(np.uint32)
    left, table = np.arange(len(marks)), table.reshape(-1)
    for factor in FACTORS:
        bit = (part[left] << width) + ((low[left] * np.uint32(factor)) >> np.uint32(32 - width))
        left = left[(table[bit >> 3] >> (7 - (bit & 7)) & 1) == 1]
    return left


def _strings(at: np.ndarray, count: np.ndarray, runs: np.ndarray, size: int) -> np.ndarray:
    """Whether a string of one of ``runs`` starts at each of ``size`` places."""
    at, count = at[runs], count[runs]
    return np.cumsum(np.bincount(at, minlength=size + 1) - np.bincount(at + count, minlength=size + 1))[:size] > 0


def _segments(docs: DataFrame, shared: np.ndarray) -> DataFrame:
    """Stretches of strings whose landmarks are in ``shared``, cut where a landmark says so.

    Copied text is thus cut alike in every document. ``segment`` has the bytes of
    the stretch, only once for equal ones of a batch.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, texts, sent = b["doc_id"].to_numpy(), b["text"], set()
            for first, data, starts, at, count, marks, text in _runs(texts, RARE):
                hit = _in_table(marks, shared)
                if not len(hit):
                    continue
                at, count, marks, text = at[hit], count[hit], marks[hit], text[hit]
                joined = (at[1:] == at[:-1] + count[:-1]) & (text[1:] == text[:-1]) & (marks[1:] % np.uint64(SEGMENT_RUNS) != 0)
                new = np.flatnonzero(np.append(True, ~joined))
                at, text = at[new], text[new]
                strings = np.add.reduceat(count, new)
                name, piece = _named(data.tobytes(), at, strings, sent)
                crc = np.array([zlib.crc32((texts.iloc[first + i] or "").encode("utf-8", "surrogatepass")) for i in range(len(starts))], np.int64)
                yield pd.DataFrame({"name": name, "doc_id": ids[first + text], "crc": crc[text], "at": at - starts[text], "strings": strings, "segment": piece})

    return docs.select("doc_id", "text").mapInPandas(cut, "name long, doc_id long, crc long, at long, strings long, segment binary")


def _named(raw: bytes, at: np.ndarray, strings: np.ndarray, sent: set[int]) -> tuple[np.ndarray, list[bytes | None]]:
    """Hash of the bytes of each stretch, and the bytes where the hash is not yet in ``sent``."""
    name, piece = [], []
    for a, z in zip(at.tolist(), (at + strings + LENGTH - 1).tolist()):
        part = raw[a:z]
        key = xxhash.xxh64_intdigest(part)
        name.append(key)
        piece.append(None if key in sent else part)
        sent.add(key)
    return np.array(name, np.uint64).view(np.int64), piece


def _slices(segments: DataFrame, shared: np.ndarray) -> DataFrame:
    """A row for each landmark's strings in ``segments(name, segment, first)``.

    Strings whose longer landmark is not in ``shared`` are left out.
    ``slice`` has their bytes, only once for equal ones of a batch.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            names, firsts, sent = b["name"].to_numpy(), b["first"].to_numpy(), set()
            strict = (_strings(at, count, _in_table(marks, shared), len(data)) for _, data, _, at, count, marks, _ in _runs(b["segment"], STRICT))
            for kept, (first, data, starts, at, count, marks, text) in zip(strict, _runs(b["segment"], WIDE)):
                run = np.repeat(np.arange(len(at)), count)
                place = np.arange(len(run)) + np.repeat(at - np.cumsum(count) + count, count)
                run, place = run[kept[place]], place[kept[place]]
                if not len(run):
                    continue
                new = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (place[1:] != place[:-1] + 1)))
                at, count, marks, text = place[new], np.diff(np.append(new, len(run))), marks[run[new]], text[run[new]]
                part, piece = _named(data.tobytes(), at, count, sent)
                row = first + text
                yield pd.DataFrame({"mark": (marks >> np.uint64(40)).astype(np.int32), "part": part, "name": names[row], "first": firsts[row], "at": at - starts[text], "slice": piece})

    return segments.mapInPandas(cut, "mark int, part long, name long, first long, at long, slice binary")


def _first_holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each slice, runs of its strings with the smallest ID of a document that has them.

    ``batches`` are sorted by landmark and have ``mark, part, slice, first, last``:
    the smallest and largest ID of the slice's segments. Runs that no segment of
    the slice repeats from an earlier document are left out.
    """
    held: list[pd.DataFrame] = []
    size = 0
    for b in batches:
        size += int(b["slice"].str.len().sum())
        held.append(b)
        if size > SORTED_BYTES:
            rows = pd.concat(held, ignore_index=True)
            marks = rows["mark"].to_numpy()
            whole = int(np.searchsorted(marks, marks[-1]))  # the last landmark may go on
            yield from _sorted_holders(rows.iloc[:whole])
            held = [rows.iloc[whole:]]
            size = int(held[0]["slice"].str.len().sum())
    if held:
        yield from _sorted_holders(pd.concat(held, ignore_index=True))


def _sorted_holders(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    lengths = rows["slice"].str.len().to_numpy(np.int64)
    marks = rows["mark"].to_numpy()
    at = 0
    while at < len(rows):
        end = at + max(1, int(np.searchsorted(np.cumsum(lengths[at:]), SORTED_BYTES)))
        end = int(np.searchsorted(marks, marks[end - 1], side="right"))
        part = rows.iloc[at:end]
        at = end
        n = lengths[end - len(part) : end]
        data = np.frombuffer(b"".join(part["slice"]), np.uint8)
        owner = np.repeat(np.arange(len(part)), n)
        place = np.arange(len(data)) - np.repeat(np.cumsum(n) - n, n)
        # Every start is sorted, those that run into the next slice stay out of the groups.
        order = suffix_array(data, LENGTH)
        inside = place <= n[owner] - LENGTH
        same = common_prefixes(data, order, LENGTH)
        cuts = np.flatnonzero(~same[order])
        first = np.where(inside, part["first"].to_numpy()[owner], np.iinfo(np.int64).max)
        lowest = np.minimum.reduceat(first[order], cuts)
        holder = np.empty(len(data), np.int64)
        holder[order] = np.repeat(lowest, np.diff(np.append(cuts, len(order))))
        start = np.flatnonzero(inside & ((place == 0) | (np.append(-1, holder[:-1]) != holder)))
        stop = np.append(start[1:], len(data))
        stop = np.minimum(stop, (np.cumsum(n) - LENGTH + 1)[owner[start]])
        repeats = holder[start] < part["last"].to_numpy()[owner[start]]
        start, stop = start[repeats], stop[repeats]
        yield pd.DataFrame({"part": part["part"].to_numpy()[owner[start]], "from": place[start], "to": place[start] + stop - start, "holder": holder[start]})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, crc, spans)``: where texts repeat those of a smaller ``doc_id``.

    ``spans`` lists ``(from, to)`` byte offsets, which may touch or overlap. ``crc``
    is the text's checksum, which tells rows with one ID apart. Documents without
    repeats or without an ID have no row.
    """
    with Scratch(docs.sparkSession) as scratch:
        known = docs.where("doc_id is not null")
        segments = scratch.save(_segments(known, _shared_landmarks(known.select("text"), RARE, scratch)), "segments")
        firsts = scratch.save(segments.groupBy("name").agg(F.min("doc_id").alias("first"), F.max("segment").alias("segment")), "first-segments")

        # A segment's first holder may still repeat parts of other segments.
        slices = _slices(firsts, _shared_landmarks(firsts.select(F.col("segment").alias("text")), STRICT, scratch))
        # Dealt by landmark before the grouping, so that the bytes are shuffled once.
        dealt = slices.select("mark", "part", "first", "slice").repartition("mark")
        by_mark = dealt.groupBy("mark", "part").agg(F.min("first").alias("first"), F.max("first").alias("last"), F.max("slice").alias("slice")).sortWithinPartitions("mark")
        holders = by_mark.mapInPandas(_first_holders, "part long, `from` long, `to` long, holder long")
        earlier = slices.drop("mark", "slice").join(holders, "part").where("holder < first")
        ends = F.struct((F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to") + LENGTH - 1).alias("to"))
        inner = earlier.groupBy("name").agg(F.collect_list(ends).alias("inner"))

        found = segments.drop("segment").join(firsts.select("name", "first").join(inner, "name", "left"), "name").where("doc_id > first or inner is not null")
        whole = F.array(F.struct(F.col("at").alias("from"), (F.col("at") + F.col("strings") + LENGTH - 1).alias("to")))
        parts = F.transform("inner", lambda s: F.struct((F.col("at") + s["from"]).alias("from"), (F.col("at") + s["to"]).alias("to")))
        spans = found.select("doc_id", "crc", F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(parts)).alias("span"))
        return save(spans.groupBy("doc_id", "crc").agg(F.collect_list("span").alias("spans")), "repeated-spans")


def _remainder(raw: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of ``raw``, and the number of bytes and of runs that go."""
    change = np.bincount(spans[:, 0], minlength=len(raw) + 1) - np.bincount(spans[:, 1], minlength=len(raw) + 1)
    gone = np.cumsum(change)[:-1] > 0
    left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    return left, int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs(doc_id, text)``.

    ``kept`` has the bytes left. A byte goes if some string of 50 bytes that covers
    it also stands in a document with a smaller ID, judged on the input. Null
    texts are empty. Rows without an ID keep everything and remove nothing.
    """
    spans = repeated_spans(docs)
    keyed = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, starts, ends in zip(b["text"], b["starts"], b["ends"]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                left, gone, runs = (raw, 0, 0) if starts is None else _remainder(raw, np.column_stack([starts, ends]))
                rows.append((left, len(raw), gone, runs))
            yield pd.concat([b[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])], axis=1)

    joined = keyed.join(spans, ["doc_id", "crc"], "left").select("doc_id", "text", F.col("spans.from").alias("starts"), F.col("spans.to").alias("ends"))
    return joined.mapInPandas(removed, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
