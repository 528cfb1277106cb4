"""Best-fit packing of documents into sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192)

# What a sequence costs to train on beside its length, both in units of length: a fixed
# part, and attention, which doubles the cost of a sequence of ATTENTION_LENGTH.
SEQUENCE_COST = 64
ATTENTION_LENGTH = 32_768

# Pieces packed together. More fill sequences a little better and take more memory.
PIECES_PER_GROUP = 200_000

# Classes of piece sizes that costs are learned for, and how often a group is packed.
SIZE_CLASSES, TRIALS = 64, 8


def sequence_cost(capacity: int) -> float:
    """Cost of training on one sequence of ``capacity``, filled or not."""
    return SEQUENCE_COST + capacity * (1 + capacity / ATTENTION_LENGTH)


def _filled(sizes: Sequence[int], caps: list[int], unit_cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each size, and the opened capacity and contents of each sequence.

    A piece goes to the open sequence with the least room that still holds it. If
    none does, a new one opens with the capacity of the least ``unit_cost`` for it.
    """
    by_room: list[list[int]] = [[] for _ in range(caps[-1] + 1)]
    rooms = 0  # bit r is set while an open sequence has room r
    used, opened = [], []
    seq, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            prices = unit_cost[_size_class(size, caps)]
            room = min((price, c) for price, c in zip(prices, caps) if c >= size)[1]
            b = len(used)
            used.append(0)
            opened.append(room)
        seq[i], offset[i] = b, used[b]
        used[b] += size
        if rest := room - size:
            by_room[rest].append(b)
            rooms |= 1 << rest
    return seq, offset, np.array(opened, np.int64), np.array(used, np.int64)


def _size_class(size: int | np.ndarray, caps: list[int]) -> int | np.ndarray:
    return (size - 1) * SIZE_CLASSES // caps[-1]


def pack(sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number, offset, capacity and first opened capacity of each size, given largest first.

    At the end each sequence shrinks to the smallest permitted capacity that holds
    its contents. What a capacity costs in the end depends on how well later pieces
    fill it. This is learned by packing several times: first as if all sequences got
    full, then by what those opened for pieces of about this size came to per
    unit of contents. The cheapest packing counts.
    """
    caps = sorted(capacities)
    if not len(sizes):
        return (np.empty(0, np.int64),) * 4
    prices = np.array([cost(c) for c in caps])
    unit_cost = np.tile(prices / caps, (SIZE_CLASSES, 1))
    best = None
    for _ in range(TRIALS):
        seq, offset, opened, used = _filled(sizes, caps, unit_cost)
        fitted = np.searchsorted(caps, used)
        total = prices[fitted].sum()
        if best is None or total < best[0]:
            best = total, seq, offset, np.array(caps)[fitted][seq], opened[seq]
        # A sequence's first piece has offset 0, and sequences are numbered as they open.
        kind = _size_class(np.asarray(sizes)[offset == 0], caps), np.searchsorted(caps, opened)
        spent, held = np.zeros_like(unit_cost), np.zeros_like(unit_cost)
        np.add.at(spent, kind, prices[fitted])
        np.add.at(held, kind, used)
        unit_cost = np.where(held > 0, spent / np.maximum(held, 1), unit_cost)
    return best[1:]


def pack_documents(docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = CAPACITIES, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Where every document goes: ``(doc_id, start, length, sequence_id, offset, capacity)``.

    ``length`` is a document's length in the units of ``capacities``, by default
    its characters. Each document takes one unit more for its end mark, so an
    empty or null text takes exactly one. A document longer than the largest
    capacity is cut into pieces that fill whole sequences and a rest. The pieces
    are dealt evenly over groups of about ``pieces_per_group``, each packed alone;
    only the last sequences of a group can be poorly filled. Repeated rows are
    packed as often as they occur. An empty table gives an empty result.
    """
    most = max(capacities)
    full = (F.coalesce(length if length is not None else F.char_length("text"), F.lit(0)) + 1).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1, F.lit(most).cast("long")))
    pieces = docs.select("doc_id", full.alias("full")).select("doc_id", "full", starts.alias("start"))
    pieces = pieces.select("doc_id", "start", F.least(F.lit(most), F.col("full") - F.col("start")).cast("int").alias("length"))
    groups = pieces.count() // pieces_per_group + 1

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        got = [b for b in batches if len(b)]
        if not got:
            return
        rows = pd.concat(got).sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        seq, offset, capacity, _ = pack(rows["length"].tolist(), capacities)
        yield rows.assign(sequence=seq, offset=offset, capacity=capacity)

    schema = "doc_id long, start long, length int, sequence long, offset int, capacity int"
    out = pieces.repartition(groups).mapInPandas(packed, schema)
    # The group is the partition; a sequence's number is unique within it.
    sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence")
    return out.select("doc_id", "start", "length", sequence_id.alias("sequence_id"), "offset", "capacity")
