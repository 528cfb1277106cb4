"""Near-duplicate embeddings through a robust-pruned neighbour graph.

Vectors of one label are dealt to overlapping clusters of bounded size. Each
cluster part gets its own pruned graph, the neighbour lists of a vector from all
of them are united, and every vector then searches its home cluster from the
medoid and from the dense groups closest to it, widening the search while it
finds vectors in range. Cosines of what is found are checked in double precision.
A sample of vectors is then compared with all others. If too many of its links
are missing, everything is searched again with more overlap and wider beams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save
from pawnstorm.operators.components import connected_components
from pawnstorm.scratch import Scratch

# Vectors per cluster that are aimed at, and the most that one graph holds.
CLUSTER = 600
PART = 1500

# Centres used at most, whatever the number of vectors; larger clusters have more parts.
CENTRES = 4000

# A vector joins every cluster whose centre is nearly as close as its closest one.
OVERLAP = 0.15

CANDIDATES, DEGREE, PRUNING = 48, 20, 1.2
BEAM = 32

# Neighbours kept for vectors well outside a dense group, so that a search can leave it.
OUTSIDE = 5

# Vectors in range from which a group counts as dense, and dense groups a search starts from.
CROWD, STARTS = 8, 8

# Share of the true links to be found, and vectors compared with all others to measure it.
RECALL, AUDITED = 0.9, 2000


def _units(embedding: pd.Series) -> np.ndarray:
    rows = np.stack(embedding.to_numpy()).astype(np.float64)
    # Scaling first keeps very large and very small components finite.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``(node, label, embedding, copies, first)``: usable vectors, equal ones of a label once.

    Left out are vectors without a label, null or empty ones, zero vectors and
    those with a null or non-finite component.
    """
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where("label is not null and embedding is not null").where(~wrong & F.exists("embedding", lambda x: x != 0))
    once = usable.groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    return save(once.select(F.monotonically_increasing_id().alias("node"), "label", "embedding", "copies", "first"), "distinct-vectors")


def _centres(nodes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Centres per label and vector length: vectors drawn by hash, without near copies of one another."""
    share = min(1 / CLUSTER, CENTRES / max(nodes.count(), 1) / 2)
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * share) + 1).orderBy(F.xxhash64("node")).limit(CENTRES).select("label", "embedding").toPandas()
    out = {}
    for key, rows in drawn.groupby([drawn["label"], drawn["embedding"].str.len()]):
        units, kept = _units(rows["embedding"]), []
        for i, u in enumerate(units):
            if not kept or (units[kept] @ u).max() < 0.8:
                kept.append(i)
        out[key] = units[kept]
    return out


def _assigned(nodes: DataFrame, overlap: float) -> DataFrame:
    """A row for each cluster whose centre is within ``overlap`` of a node's closest one, its ``home``."""
    centres = _centres(nodes)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, rows in b.groupby([b["label"], b["embedding"].str.len()]):
                near = _units(rows["embedding"]) @ centres.get(key, np.zeros((1, key[1]))).T
                home = near.argmax(axis=1)
                row, cluster = np.nonzero(near >= near.max(axis=1, keepdims=True) - overlap)
                out = rows.iloc[row][["node", "label", "embedding", "copies"]]
                yield out.assign(width=key[1], cluster=cluster, home=home[row] == cluster)

    schema = "node long, label long, embedding array<float>, copies long, width int, cluster int, home boolean"
    return nodes.select("node", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"), "copies").mapInPandas(assign, schema)


def _pruned(near: np.ndarray, allowed: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` of the closest ``allowed`` vectors of each row, -1 where there are fewer.

    A row keeps the nearest, drops those much closer to that one than to itself,
    and goes on with the rest.
    """
    n = len(near)
    k, every = min(CANDIDATES, n - 1), np.arange(n)
    ranked = np.where(allowed, near, -2)
    some = np.argpartition(-ranked, k - 1, axis=1)[:, :k]
    own = np.take_along_axis(ranked, some, axis=1)
    by = np.argsort(-own, axis=1, kind="stable")
    some, own = np.take_along_axis(some, by, axis=1), np.take_along_axis(own, by, axis=1)
    alive, out = own > -2, np.full((n, degree), -1)
    for j in range(degree):
        left = alive.any(axis=1)
        if not left.any():
            break
        best = alive.argmax(axis=1)
        chosen = some[every, best]
        out[left, j] = chosen[left]
        alive[every, best] = False
        # Squared distances of unit vectors are 2 - 2 cos.
        alive &= PRUNING**2 * (1 - near[chosen[:, None], some]) > 1 - own
    return out


def pruned_graph(units: np.ndarray) -> np.ndarray:
    """Neighbour table of ``units``, -1 where a row has fewer than ``DEGREE``.

    Where the closest vectors all lie in one dense group, ``OUTSIDE`` places are
    for vectors at least twice as far away as those.
    """
    n = len(units)
    near = (units @ units.T).astype(np.float32)
    np.fill_diagonal(near, -2)
    if n < 2:
        return np.full((n, 1), -1)
    out = _pruned(near, near > -2, DEGREE)
    k = min(CANDIDATES, n - 1)
    edge = np.partition(near, n - k, axis=1)[:, n - k]
    far = (near > -2) & (1 - near >= 4 * np.maximum(1 - edge, 1e-6)[:, None])
    beyond = _pruned(near, far, OUTSIDE)
    # Only a full row gives up places.
    given = (beyond >= 0) & (out[:, -OUTSIDE:] >= 0).all(axis=1)[:, None]
    free = out[:, -OUTSIDE:] < 0
    out[:, -OUTSIDE:] = np.where(given | free, beyond, out[:, -OUTSIDE:])
    return out


def dense_starts(units: np.ndarray, radius: float) -> np.ndarray:
    """Members that have every vector with ``CROWD`` others in range in their own range.

    The neighbours of such vectors can all be of their own group, so that no
    path leads there from elsewhere.
    """
    single = units.astype(np.float32)
    close = single @ single.T >= radius
    crowd = close.sum(axis=1)
    open_ = crowd > CROWD
    out = []
    for i in np.argsort(-crowd, kind="stable"):
        if open_[i]:
            out.append(i)
            open_ &= ~close[i]
    return np.array(out, np.int64)


def search(units: np.ndarray, graph: np.ndarray, queries: np.ndarray, radius: float, known: np.ndarray, effort: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, member)`` with a cosine of at least ``radius``.

    A beam of the best members moves from the medoid and the closest
    :func:`dense_starts` through ``graph`` until it has nothing new to look at. A
    query that is itself member ``known`` (else -1) starts from there as well. From
    there on, the neighbours of everything in range are looked at too, as long as
    that brings more. ``effort`` widens the beam and adds starts.
    """
    single, asked = units.astype(np.float32), queries.astype(np.float32)
    n, q, rows = len(units), len(queries), np.arange(len(queries))
    seen = np.zeros((q, n), bool)
    start = int((units @ units.sum(axis=0)).argmax())
    seen[:, start] = True
    width = min(max(BEAM * effort, 2), n)
    beam, score = np.full((q, width), start), np.full((q, width), -2, np.float32)
    score[:, 0] = asked @ single[start]
    fresh = np.zeros((q, width), bool)
    fresh[:, 0] = True
    found = [(rows, np.full(q, start), score[:, 0].copy())]
    own = np.flatnonzero((known >= 0) & (known != start))
    if len(own):
        seen[own, known[own]] = True
        beam[own, 1], score[own, 1], fresh[own, 1] = known[own], 1, True
    slack = radius - 0.02
    dense = dense_starts(units, radius)
    if len(dense):
        close = asked @ single[dense].T
        top = np.argsort(-close, axis=1, kind="stable")[:, : min(STARTS * effort, width - 2)]
        for j in range(top.shape[1]):
            at = dense[top[:, j]]
            new = np.flatnonzero(~seen[rows, at])
            at, value = at[new], close[new, top[new, j]]
            seen[new, at] = True
            beam[new, 2 + j], score[new, 2 + j], fresh[new, 2 + j] = at, value, True
            found.append((new, at, value))
    while True:
        active = np.flatnonzero(fresh.any(axis=1))
        if not len(active):
            break
        best = np.where(fresh[active], score[active], -3).argmax(axis=1)
        at = beam[active, best]
        fresh[active, best] = False
        near = graph[at]
        new = (near >= 0) & ~seen[active[:, None], near]
        close = np.where(new, np.einsum("qrd,qd->qr", single[near], asked[active]), -2).astype(np.float32)
        r, c = np.nonzero(new)
        seen[active[r], near[r, c]] = True
        good = close[r, c] >= slack
        found.append((active[r[good]], near[r, c][good], close[r, c][good]))
        ids = np.concatenate([beam[active], near], axis=1)
        values = np.concatenate([score[active], close], axis=1)
        open_ = np.concatenate([fresh[active], new], axis=1)
        top = np.argpartition(-values, width - 1, axis=1)[:, :width]
        beam[active], score[active], fresh[active] = (np.take_along_axis(x, top, axis=1) for x in (ids, values, open_))
    query, member = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    inside = np.concatenate([f[2] for f in found]) >= slack
    query, member = query[inside], member[inside]
    done = [(query, member)]
    while len(query):
        wider = []
        for a in range(0, len(query), 1 << 14):
            near = graph[member[a : a + (1 << 14)]]
            who = np.repeat(query[a : a + (1 << 14)], near.shape[1])
            pair = np.unique(who[near.ravel() >= 0] * n + near.ravel()[near.ravel() >= 0])
            who, near = np.divmod(pair, n)
            new = ~seen[who, near]
            who, near = who[new], near[new]
            seen[who, near] = True
            good = np.einsum("pd,pd->p", single[near], asked[who]) >= slack
            wider.append((who[good], near[good]))
        query, member = (np.concatenate([w[i] for w in wider]) for i in (0, 1))
        done.append((query, member))
    query, member = (np.concatenate([d[i] for d in done]) for i in (0, 1))
    exact = np.zeros(len(query), bool)
    for a in range(0, len(query), 1 << 16):
        part = slice(a, a + (1 << 16))
        exact[part] = np.einsum("pd,pd->p", units[member[part]], queries[query[part]]) >= radius
    return query[exact], member[exact]


def _lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` numbers, the smallest that links ``a - b`` lead to."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _found_in(rows: pd.DataFrame, radius: float, effort: int) -> pd.DataFrame:
    """Links of the queries of one task: their number, and what connects the vectors."""
    members, asked = rows[~rows["asks"]].reset_index(drop=True), rows[rows["asks"]].reset_index(drop=True)
    if not len(members) or not len(asked):
        return pd.DataFrame({"node": [], "links": [], "other": []})
    units, queries = _units(members["embedding"]), _units(asked["embedding"])
    nodes = members["node"].to_numpy()
    by = np.argsort(nodes)
    size = max(map(len, members["near"]))
    graph = np.full((len(members), max(size, 1)), -1)
    for i, near in enumerate(members["near"]):
        at = by[np.minimum(np.searchsorted(nodes, near, sorter=by), len(nodes) - 1)]
        at = at[nodes[at] == near]  # neighbours in other clusters only
        graph[i, : len(at)] = at
    own = asked["node"].to_numpy()
    known = by[np.minimum(np.searchsorted(nodes, own, sorter=by), len(nodes) - 1)]
    query, member = search(units, graph, queries, radius, np.where(nodes[known] == own, known, -1), effort)
    other = own[query] != nodes[member]
    query, member = query[other], member[other]
    links = np.bincount(query, members["copies"].to_numpy()[member], len(asked)).astype(np.int64)
    every, place = np.unique(np.concatenate([own, nodes]), return_inverse=True)
    low = every[_lowest_reachable(len(every), place[: len(own)][query], place[len(own) :][member])]
    count = pd.Series(links, index=own).reindex(every, fill_value=0).to_numpy()
    out = pd.DataFrame({"node": every, "links": count, "other": low})
    return out[(out["links"] > 0) | (out["node"] != out["other"])]


def linked_nodes(nodes: DataFrame, radius: float, scratch: Scratch, effort: int = 1) -> DataFrame:
    """``(node, links, other)`` rows: links to add up per node, and pairs that connect nodes."""
    assigned = scratch.save(_assigned(nodes, OVERLAP * effort), "vector-clusters")
    key = ["label", "width", "cluster"]
    parts = assigned.groupBy(*key).agg(F.ceil(F.count("*") / F.lit(PART)).cast("int").alias("parts"))
    placed = assigned.join(parts, key).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))

    def lists(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["node"].to_numpy()
        graph = pruned_graph(_units(rows["embedding"]))
        # Edges are also followed backward, but not those in the places for leaving a
        # group: whole groups share such a neighbour, and its list would hold them all.
        a, j = np.nonzero(graph >= 0)
        b, back = graph[a, j], j < DEGREE - OUTSIDE
        pairs = np.unique(np.concatenate([a * len(ids) + b, b[back] * len(ids) + a[back]]))
        a, b = np.divmod(pairs, len(ids))
        return pd.DataFrame({"node": ids, "near": np.split(ids[b], np.searchsorted(a, np.arange(1, len(ids))))})

    local = placed.groupBy(*key, "part").applyInPandas(lists, "node long, near array<long>")
    graph = local.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    # Every part of a cluster meets every part of its home vectors.
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    columns = [*key, "node", "embedding", "copies"]
    members = placed.join(graph, "node").select(*columns, "near", F.col("part").alias("held"), F.explode(all_parts).alias("asking"), F.lit(False).alias("asks"))
    asked = placed.where("home").select(*columns, F.lit(None).cast("array<long>").alias("near"), F.explode(all_parts).alias("held"), F.col("part").alias("asking"), F.lit(True).alias("asks"))
    return members.union(asked.select(members.columns)).groupBy(*key, "held", "asking").applyInPandas(lambda rows: _found_in(rows, radius, effort), "node long, links long, other long")


def _all_links(nodes: DataFrame, asked: pd.DataFrame, radius: float) -> int:
    """Number of vectors in range of those of ``asked(label, embedding)``, themselves and copies included."""
    wanted = {key: _units(rows["embedding"]) for key, rows in asked.groupby([asked["label"], asked["embedding"].str.len()])}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for b in batches:
            for key, rows in b.groupby([b["label"], b["embedding"].str.len()]):
                if key in wanted:
                    total += int((_units(rows["embedding"]) @ wanted[key].T >= radius).sum(axis=1) @ rows["copies"].to_numpy())
        yield pd.DataFrame({"links": [total]})

    return nodes.select("label", "embedding", "copies").mapInPandas(counted, "links long").agg(F.sum("links")).first()[0] or 0


def _recall(nodes: DataFrame, counts: DataFrame, radius: float) -> float:
    """Share of the true links between different vectors that ``counts(node, links)`` has, for a sample of all nodes."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(AUDITED)
    asked = sample.join(counts, "node", "left").select("label", "embedding", "copies", F.coalesce("links", F.lit(0)).alias("links")).toPandas()
    true = _all_links(nodes, asked, radius) - int(asked["copies"].sum()) if len(asked) else 0
    return float(asked["links"].sum() / true) if true else 1.0


def _audited_links(nodes: DataFrame, radius: float, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """:func:`linked_nodes` and the links per node, searched again with more effort while recall is too low.

    At the last effort every vector is in all clusters of its label.
    """
    effort = 1
    while True:
        found = scratch.save(linked_nodes(nodes, radius, scratch, effort), "vector-links")
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        if OVERLAP * effort > 2 or _recall(nodes, counts, radius) >= RECALL:
            return found, counts
        effort *= 4


def near_duplicate_vectors(vectors: DataFrame, radius: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors(vec_id, embedding, label)``.

    Only vectors of one label link. ``component_id`` is the smallest ID reachable.
    Vectors that cannot be compared link with nothing and stand alone.
    """
    nodes = distinct_vectors(vectors)
    with Scratch(vectors.sparkSession) as scratch:
        found, counts = _audited_links(nodes, radius, scratch)
        roots = connected_components(found.select(F.col("node").alias("u"), F.col("other").alias("v")), scratch.save)
        rooted = nodes.drop("label", "embedding").join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
        lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
        links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        linked = save(rooted.join(lowest, "root").select("node", links, "component_id"), "linked-vectors")
    named = nodes.select("node", "label", "embedding").join(linked, "node").drop("node")
    return vectors.join(named, ["label", "embedding"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def audited_recall(vectors: DataFrame, found: DataFrame, radius: float = 0.93, queries: int = 200) -> float:
    """Share of the true links of up to ``queries`` linked vectors that ``found`` has, by comparing with all."""
    asked = vectors.join(found.where("n_links > 0").orderBy(F.xxhash64("vec_id")).limit(queries), "vec_id").select("vec_id", "label", "embedding", "n_links").toPandas()
    true = _all_links(distinct_vectors(vectors), asked, radius) - len(asked) if len(asked) else 0
    return float(asked["n_links"].sum() / true) if true else 1.0
