"""Approximate nearest neighbours by an adaptive scan of dimensions within probed lists.

Vectors are dealt to the lists of their closest centres. A query probes the lists
closest to it. There, vectors are rotated at random, so that any few columns say
something about the whole distance, and compared one block of columns at a time. A
test on the partial distance abandons those that are almost surely too far away. How
many lists to probe follows from the true neighbours of some queries, and the same
queries measure the recall of the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save

# Lists grow with the square root of the number of vectors, up to this size of all
# centres in memory. Beyond that lists get longer. Longer ones are searched in parts.
CENTRE_BYTES = 1 << 26

# Vectors per centre that the centres are fitted on, on average.
SAMPLE = 32

# Vectors and queries that are compared at a time.
PART, BATCH = 4096, 2048

# Columns per block, and how sure the test must be: the higher, the fewer wrong rejections.
BLOCK, CERTAINTY = 16, 2.1

# Queries whose true neighbours are looked up, and the shares of these to be in probed lists and to be found.
AUDITED, IN_LISTS, FOUND = 200, 0.97, 0.9


def _rows(embedding: pd.Series, width: int) -> np.ndarray:
    return np.stack(embedding.to_numpy()).astype(np.float64) if len(embedding) else np.zeros((0, width))


def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that have a length and only finite components."""
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").where("embedding is not null").where(~wrong & F.exists("embedding", lambda x: x != 0))


def _once(vectors: DataFrame, copies: int) -> DataFrame:
    """``(embedding, ids)``: equal vectors once, with the smallest ``copies`` of their IDs.

    No more of them can be among the nearest. Tasks rank their own rows before the
    shuffle, so a very common vector is not gathered.
    """
    by_id = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("place", by_id).where(F.col("place") <= copies)
    return few.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))


def _centres(nodes: DataFrame, width: int) -> np.ndarray:
    """Centres of k-means on a sample of :data:`SAMPLE` vectors per centre; a single one for very few vectors."""
    n = nodes.count()
    if n <= SAMPLE:
        return np.zeros((1, width))
    k = min(math.ceil(math.sqrt(n)), max(CENTRE_BYTES // (8 * width), 1))
    share = math.ceil(1_000_000 * min(SAMPLE * k / n, 1))
    some = nodes.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < share)
    points = some.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    return np.array(KMeans(k=k, initMode="random", maxIter=10, seed=3).fit(points).clusterCenters())


def _to_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """What orders the centres by their distance from every row of ``x``."""
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


def _pieces(rows: pd.DataFrame, centres: np.ndarray) -> Iterator[pd.DataFrame]:
    size = max(1, (1 << 22) // len(centres))
    return (rows.iloc[a : a + size] for a in range(0, len(rows), size))


def likely_near(x: np.ndarray, queries: np.ndarray, k: int, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, row of x)`` that hold the ``k`` nearest rows of each query almost surely.

    The rows that are nearest by the first block bound the distance. A row is
    abandoned once its partial distance, scaled up to all columns, is further out
    than chance explains.
    """
    m, n, width = len(queries), len(x), x.shape[1]
    if n <= k:
        return np.repeat(np.arange(m), n), np.tile(np.arange(n), m)
    turned, asked = x @ rotation, queries @ rotation
    a, b = asked[:, :BLOCK], turned[:, :BLOCK]
    partial = np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)
    first = np.argpartition(partial, k - 1, axis=1)[:, :k]
    bound = ((turned[first] - asked[:, None]) ** 2).sum(axis=2).max(axis=1)
    query, row, reached = *np.nonzero(partial <= _allowed(bound, min(BLOCK, width), width)[:, None]), None
    reached = partial[query, row]
    for start in range(BLOCK, width, BLOCK):
        end = min(start + BLOCK, width)
        reached = reached + ((turned[row, start:end] - asked[query, start:end]) ** 2).sum(axis=1)
        stay = reached <= _allowed(bound, end, width)[query]
        query, row, reached = query[stay], row[stay], reached[stay]
    pairs = np.unique(np.concatenate([query * n + row, (np.arange(m)[:, None] * n + first).ravel()]))
    return np.divmod(pairs, n)


def _allowed(bound: np.ndarray, seen: int, width: int) -> np.ndarray:
    """Largest squared distance over ``seen`` columns of a vector that may be within ``bound``."""
    return bound * (1 + CERTAINTY / math.sqrt(seen)) ** 2 * seen / width


def _nearest_in(rows: pd.DataFrame, asked: pd.DataFrame, k: int, rotation: np.ndarray | None) -> pd.DataFrame:
    """``(query_id, vec_id, score)``: the ``k`` nearest vectors among ``rows``; all are measured if there is no ``rotation``."""
    width = len(asked["embedding"].iloc[0]) if len(asked) else 0
    x, queries = _rows(rows["embedding"], width), _rows(asked["embedding"], width)
    if not len(x) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if rotation is None:
        distance = np.stack([((x - q) ** 2).sum(axis=1) for q in queries])
        row = np.argsort(distance, axis=1, kind="stable")[:, : k + 1]
        query, row = np.repeat(np.arange(len(queries)), row.shape[1]), row.ravel()
    else:
        query, row = likely_near(x, queries, k + 1, rotation)
    ids = rows["ids"].to_numpy()
    score = np.concatenate([np.sqrt(((x[row[a : a + PART]] - queries[query[a : a + PART]]) ** 2).sum(axis=1)) for a in range(0, len(row), PART)])
    lowest = np.array([i[0] for i in ids])[row]
    order = np.lexsort((lowest, score, query))
    # A query's own vector and k others are enough.
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    order = order[place <= k]
    found = pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[query[order]], "vec_id": ids[row[order]], "score": score[order]}).explode("vec_id")
    found = found[found["query_id"] != found["vec_id"]].astype({"vec_id": np.int64}).sort_values(["query_id", "score", "vec_id"])
    return found.groupby("query_id").head(k)


_FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every query with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def true_neighbours(nodes: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of a few ``queries``, by comparing them with all ``nodes``."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield _nearest_in(b, queries, k, None)

    return _ranked(nodes.select("embedding", "ids").mapInPandas(compared, _FOUND), k)


def _search(nodes: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """Neighbours of ``queries`` among ``nodes``, whose vectors all have ``width`` components."""
    centres, rotation = _centres(nodes, width), _rotation(width)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for rows in _pieces(b, centres):
                yield rows.assign(list=_to_centres(_rows(rows["embedding"], width), centres).argmin(axis=1))

    dealt = save(nodes.mapInPandas(deal, "embedding array<double>, ids array<long>, list int"), "vector-lists")
    counts = dealt.groupBy("list").agg(F.count("*").alias("n")).toPandas()  # at most a row for each centre
    sizes = np.zeros(len(centres), np.int64)
    sizes[counts["list"]] = counts["n"]
    parts = -(-sizes // PART)

    audited = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).toPandas()
    truth = save(true_neighbours(nodes, audited, k), "true-neighbours")
    homes = dealt.select("list", F.explode("ids").alias("vec_id"))
    lists = truth.join(homes, "vec_id").select("query_id", "list").toPandas()
    near = np.argsort(np.argsort(_to_centres(_rows(audited["embedding"], width), centres), axis=1), axis=1)
    at = pd.Series(np.arange(len(audited)), index=audited["vec_id"])
    places = near[at[lists["query_id"]].to_numpy(), lists["list"].to_numpy()]
    probes = int(np.quantile(places, IN_LISTS, method="higher")) + 1 if len(places) else 1

    while True:
        found = save(_probed(dealt, queries, centres, sizes, parts, probes, k, rotation), "neighbours")
        known = truth.count()
        recall = truth.join(found, ["query_id", "vec_id"], "left_semi").count() / known if known else 1.0
        if recall >= FOUND or probes >= len(centres):
            return found
        probes *= 2


def _probed(dealt: DataFrame, queries: DataFrame, centres: np.ndarray, sizes: np.ndarray, parts: np.ndarray, probes: int, k: int, rotation: np.ndarray) -> DataFrame:
    """The ``k`` nearest vectors of every query in its ``probes`` closest lists.

    Lists are cut into parts and their queries into batches, so that a task never
    holds a whole one. Queries go on until their lists have enough vectors.
    """

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for rows in _pieces(b, centres):
                order = np.argsort(_to_centres(_rows(rows["embedding"], centres.shape[1]), centres), axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                query, place = np.nonzero((np.arange(len(centres)) < probes) | (before <= k))
                yield rows.iloc[query].assign(list=order[query, place])

    asked = save(queries.mapInPandas(probe, "vec_id long, embedding array<double>, list int"), "probes")
    batches = asked.groupBy("list").agg(F.ceil(F.count("*") / F.lit(BATCH)).cast("int").alias("batches"))
    split = F.create_map(*[F.lit(int(v)) for at in np.flatnonzero(parts > 1) for v in (at, parts[at])]) if (parts > 1).any() else None
    size = F.lit(1) if split is None else F.coalesce(F.try_element_at(split, F.col("list")), F.lit(1))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    key = ["list", "part", "batch"]
    cut = lambda column, n: F.pmod(F.xxhash64(column), n).cast("int")
    sought = asked.join(batches, "list").withColumn("batch", cut("vec_id", F.col("batches"))).withColumn("part", every(size))
    held = dealt.join(batches, "list").withColumn("part", cut("embedding", size)).withColumn("batch", every(F.col("batches")))

    def compared(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return _nearest_in(rows, asking, k, rotation)

    pairs = held.select(*key, "embedding", "ids").groupBy(*key).cogroup(sought.select(*key, "vec_id", "embedding").groupBy(*key))
    return _ranked(pairs.applyInPandas(compared, _FOUND), k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have a ``vec_id`` and an ``embedding``; a query never finds its own ID.
    ``score`` is the Euclidean distance in double precision, and equal ones are
    ordered by ID. Vectors that are null, zero or hold null or non-finite components
    take no part, and only vectors of equal length are compared. Repeated rows
    count once. A query with fewer than ``k`` others gets all of them.
    """
    nodes = save(_once(usable(vectors), k + 1), "distinct-vectors")
    asked = save(usable(queries).dropDuplicates(["vec_id"]), "queries")
    found = vectors.sparkSession.createDataFrame([], _FOUND + ", rank int")
    width = F.size("embedding")
    for n in sorted(r[0] for r in asked.select(width).distinct().collect()):
        own = nodes.where(width == n)
        if own.limit(1).count():
            found = found.union(_search(own, asked.where(width == n), k, n))
    return found.select("query_id", "rank", "vec_id", "score")
