"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

A record's hash names one of a few thousand slots for good. Which shard holds
a slot is written down in a small table. Rebalancing edits only that table and
adds a new version of it, so records move only with the slots that moved.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save

SLOTS = 4096

# A slot's rows are numbered in this many independent pieces.
PIECES = 16


def balance(loads: dict[int, int], shard_of: dict[int, int], shards: int) -> dict[int, int]:
    """An edit of ``shard_of`` (slot to shard) that evens out the bytes per shard.

    Moves one slot at a time from the fullest shard to the emptiest, always
    the largest that still narrows the gap between them, until none does.
    Slots without bytes stay where they are.
    """
    members: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in shard_of.items():
        if loads.get(slot):
            members[shard].append((loads[slot], slot))
    total = [sum(size for size, _ in m) for m in members]
    edited = dict(shard_of)
    full = set(range(shards))
    while len(full) > 1:
        top = max(full, key=lambda s: total[s])
        low = min(range(shards), key=lambda s: total[s])
        fits = [x for x in members[top] if x[0] < total[top] - total[low]]
        if not fits:
            full.discard(top)
            continue
        gap = total[top] - total[low]
        best = min(fits, key=lambda x: (abs(gap - 2 * x[0]), x[1]))
        members[top].remove(best)
        members[low].append(best)
        total[top] -= best[0]
        total[low] += best[0]
        edited[best[1]] = low
    return edited


def first_map(loads: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A new map: the largest slots first, each to the shard with the fewest bytes."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        held, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (held + loads.get(slot, 0), shard))
    return placed


def slot_map(loads: DataFrame, shards: int, slots: int = SLOTS, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the map as ``(version, virtual_slot, shard, bytes)``.

    ``loads`` has ``(virtual_slot, bytes)``, at most ``slots`` rows, which is
    what bounds the work done here outside Spark. Without ``previous`` version 1
    is made from nothing; with it, its newest version is edited as little as
    balance needs. Shard numbers at or above ``shards`` are emptied first.
    """
    spark = loads.sparkSession
    held = {r["virtual_slot"]: int(r["bytes"]) for r in loads.collect()}
    if previous is None:
        version, placed = 1, first_map(held, shards, slots)
    else:
        newest = previous.where(F.col("version") == previous.agg(F.max("version")).first()[0]).collect()
        version = newest[0]["version"] + 1
        placed = {r["virtual_slot"]: r["shard"] if r["shard"] < shards else r["virtual_slot"] % shards for r in newest}
    placed = balance(held, placed, shards)
    rows = [(version, slot, shard, held.get(slot, 0)) for slot, shard in sorted(placed.items())]
    return spark.createDataFrame(rows, "version int, virtual_slot int, shard int, bytes long")


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = SLOTS, previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every document's shard, and the stored map that was used.

    Returns ``(doc_id, size, text_crc32, virtual_slot, shard, place)`` and the
    map. ``size`` is the text's UTF-8 bytes plus one; a null text has none.
    ``place`` numbers a shard's rows from 0 without gaps. The slot comes from
    the ID and the text's checksum, so rows without an ID spread too, and equal
    rows share a slot. An empty table gives an empty result and a full map.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    slot = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")
    piece = F.pmod(F.monotonically_increasing_id(), F.lit(PIECES)).cast("int")
    sized = save(sized.select("*", slot.alias("virtual_slot"), piece.alias("piece")), "sized")

    placed = save(slot_map(sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), shards, slots, previous), "slot-map")
    # At most slots * PIECES rows, whatever the number of documents.
    cells = sized.groupBy("virtual_slot", "piece").count().join(F.broadcast(placed.select("virtual_slot", "shard")), "virtual_slot")
    ahead = Window.partitionBy("shard").orderBy("virtual_slot", "piece").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("virtual_slot", "piece", "shard", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot", "piece").orderBy("doc_id", "text_crc32"))
    numbered = sized.withColumn("inside", inside - 1).join(F.broadcast(cells), ["virtual_slot", "piece"])
    out = numbered.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("ahead") + F.col("inside")).alias("place"))
    return out, placed
