"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints at most ``radius`` bits apart are linked. To find them all without
comparing everything, each bit position gets a code of ``radius + 1`` bits, and
each non-zero code word makes a mask of the positions whose code has odd overlap
with it. Any ``radius`` differing positions are missed by at least one mask, so
every such pair agrees under some mask and meets in that table's bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pawnstorm.llm.storage import save
from pawnstorm.operators.components import connected_components

BITS = 64
HASH_SEED = 42

# Fingerprints of one bucket that are compared in one go; more are split into blocks.
BLOCK = 20_000


def simhash(text: str | None, words: int = 4) -> int:
    """64-bit fingerprint of a text's word shingles, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = (ends - [len(t) + 1 for t in tokens]).tolist()
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text, words: int = 4):
    """Column with the :func:`simhash` of each text."""

    @pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return prints(text)


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any two words within ``radius`` bits agree under one."""
    codes = [i % ((1 << (radius + 1)) - 1) + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect what all such links connect, one fewer than members."""
    found, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            if near.any():
                hits = rest[near]
                rest = rest[~near]
                queue.extend(hits)
                found += [(int(at), int(h)) for h in hits]
    return found


def _links_in_buckets(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Spanning links of each run of equal ``bucket, low, high`` in sorted rows."""
    held = None
    for batch in _with_end(batches):
        rows = batch if held is None else held if batch is None else pd.concat([held, batch])
        held = None
        if rows is None or not len(rows):
            continue
        keys = rows[["bucket", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        if batch is not None:  # the last run may go on in the next batch
            last = cuts[-1] if len(cuts) else 0
            held, rows, cuts = rows.iloc[last:], rows.iloc[:last], cuts[:-1]
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        found = [x for run in np.split(prints, cuts) for x in spanning_links(run, radius)]
        if found:
            yield pd.DataFrame(np.array(found, dtype=np.uint64).view(np.int64), columns=["u", "v"])


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def fingerprint_classes(prints: DataFrame, radius: int = 4, block: int = BLOCK) -> DataFrame:
    """``(fingerprint, class)`` for each distinct ``fingerprint`` with a link to a different one.

    The class is the smallest fingerprint (as a signed number) reachable by links
    of at most ``radius`` bits. A bucket of more than ``block`` fingerprints is
    split, and every two of its parts are compared in a task of their own.
    """
    tables = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(covering_masks(radius))])
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.explode(tables).alias("bucket"))
    sizes = rows.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / F.lit(block)).cast("int")
    # There is a row per fingerprint and table, far more than Spark expects: neither side may be broadcast.
    rows = rows.join(sizes.hint("merge"), "bucket").select("bucket", "fingerprint", parts.alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    rows = rows.select("bucket", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    rows = rows.select("bucket", "fingerprint", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    rows = rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    links = rows.mapInPandas(lambda batches: _links_in_buckets(batches, radius), "u long, v long")
    return connected_components(save(links.distinct(), "simhash-links"), save).toDF("fingerprint", "class")


def near_duplicate_components(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the document
    itself included. Rows are the units: two rows with one ID are placed each by
    its own text. Null IDs are never a component's ID unless it has no other.
    Null and empty texts share fingerprint 0.
    """
    prints = save(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    return prints.join(_named(prints, radius), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _named(prints: DataFrame, radius: int) -> DataFrame:
    """``(fingerprint, component_id)`` for each distinct fingerprint."""
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    classed = first.join(fingerprint_classes(first, radius), "fingerprint", "left").withColumn("class", F.coalesce("class", "fingerprint"))
    lowest = classed.groupBy("class").agg(F.min("first").alias("component_id"))
    return classed.join(lowest, "class").select("fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each component left, that with the smallest ID.

    Among rows with the same ID any one stays. All columns are kept.
    """
    columns = docs.columns
    rows = save(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), fingerprint(F.col("text"), words).alias("fingerprint"), F.monotonically_increasing_id().alias("row")), "fingerprinted")
    prints = rows.select(F.col("doc.doc_id").alias("doc_id"), "fingerprint", "row")
    best = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best"))
    classed = best.join(fingerprint_classes(best, radius), "fingerprint", "left")
    stay = classed.groupBy(F.coalesce("class", "fingerprint").alias("class")).agg(F.min("best").alias("best"))
    return rows.join(stay.select(F.col("best.row").alias("row")), "row", "left_semi").select("doc.*")
