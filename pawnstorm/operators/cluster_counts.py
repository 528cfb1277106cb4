"""K-means for several numbers of clusters at once, to choose one of them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points that the first centres come from at most, and tries of which the best counts.
SAMPLE, TRIES = 20_000, 5


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre and squared distance to it, for every row of ``x``."""
    distance = ((x[:, None] - centres) ** 2).sum(axis=2)
    near = distance.argmin(axis=1)
    return near, distance[np.arange(len(x)), near]


def _sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre: its points, their summed squared distance and their summed coordinates."""
    near, cost = _nearest(x, centres)
    weights = [np.ones(len(x)), cost, *x.T]
    return np.stack([np.bincount(near, w, len(centres)) for w in weights], axis=1)


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Centres at the mean of their points; one without points stays."""
    return np.where(sums[:, :1] > 0, sums[:, 2:] / np.maximum(sums[:, :1], 1), centres)


def first_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """The best of some k-means fits on ``sample``, each begun with points far from one another."""
    best = None
    for _ in range(TRIES):
        centres = sample[[rng.integers(len(sample))]]
        while len(centres) < k:
            far = _nearest(sample, centres)[1]
            far = far / far.sum() if far.sum() else None
            centres = np.vstack([centres, sample[rng.choice(len(sample), p=far)]])
        for _ in range(15):
            sums = _sums(sample, centres)
            centres = _moved(centres, sums)
        cost = _nearest(sample, centres)[1].sum()
        if best is None or cost < best[0]:
            best = cost, centres
    return best[1]


def compare_cluster_counts(points: DataFrame, counts: Sequence[int], passes: int = 20, seed: int = 1) -> DataFrame:
    """``k``, ``cluster``, the centre under the names of the columns of ``points``, ``points`` and ``cost``.

    First centres come from a bounded sample. Then every pass over all points serves
    all ``counts`` together: tasks return only the sums of each centre's points. The
    passes end when no fit improves by a thousandth. Rows with a NULL are left out.
    """
    names = points.columns
    known = points.dropna()
    schema = "k int, cluster int, " + ", ".join(f"`{n}` double" for n in names) + ", points long, cost double"
    total = known.count()
    if not total:
        return points.sparkSession.createDataFrame([], schema)
    sample = known.sample(min(1.0, SAMPLE / total), seed).limit(2 * SAMPLE).toPandas().to_numpy(float)
    if not len(sample):
        sample = known.limit(SAMPLE).toPandas().to_numpy(float)
    rng = np.random.default_rng(seed)
    centres = {k: first_centres(sample, k, rng) for k in counts}
    fields = ["n", "cost", *[f"x{i}" for i in range(len(names))]]

    def measured(centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {k: np.zeros((k, len(fields))) for k in centres}
            for b in batches:
                x = b.to_numpy(float)
                for k, c in centres.items():
                    sums[k] += _sums(x, c)
            for k, s in sums.items():
                yield pd.DataFrame(s, columns=fields).assign(k=k, cluster=np.arange(k))

        each = known.mapInPandas(summed, ", ".join(f"{f} double" for f in fields) + ", k int, cluster int")
        rows = each.groupBy("k", "cluster").agg(*[F.sum(f).alias(f) for f in fields]).toPandas()
        return {k: rows[rows["k"] == k].sort_values("cluster")[fields].to_numpy() for k in centres}

    sums = measured(centres)
    for _ in range(passes):
        moved = {k: _moved(centres[k], sums[k]) for k in counts}
        after = measured(moved)
        better = max(1 - after[k][:, 1].sum() / max(sums[k][:, 1].sum(), 1e-300) for k in counts)
        centres, sums = moved, after
        if better < 0.001:
            break
    rows = [(k, i, *map(float, centres[k][i]), int(round(sums[k][i, 0])), float(sums[k][i, 1])) for k in counts for i in range(k)]
    return points.sparkSession.createDataFrame(rows, schema)
