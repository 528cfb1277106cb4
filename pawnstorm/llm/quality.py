"""Text quality from the document and from the site it came from.

A logistic regression on surface measures gives each document's own evidence.
Sites and their sections get a posterior share of good documents, pulled toward
the share above them the harder the fewer documents they have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save

# Labelled documents per class that a fit uses at most, those with the lowest hashed IDs.
TRAINING_ROWS = 10_000

# A document's own evidence is cut here, so that a site can still weigh in.
CERTAIN = 1e-4


def _byte_classes() -> np.ndarray:
    """One column per class: capitals, small letters, digits, white space, sentence marks, other ASCII, UTF-8 lead bytes."""
    out = np.zeros((256, 7))
    groups = [range(65, 91), range(97, 123), range(48, 58), (9, 10, 13, 32), b".,;:?'\"-()", range(33, 127), range(192, 256)]
    for k, group in enumerate(groups):
        for b in group:
            if not out[b].any():
                out[b, k] = 1
    return out


_CLASSES = _byte_classes()
FEATURES = ("capitals", "small", "digits", "space", "marks", "symbols", "accented", "word_length", "distinct_words", "log_words", "empty")


def surface_measures(text: str | None) -> list[float]:
    """The :data:`FEATURES` of one whole text; a null text is an empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / len(raw)
    longest = min(sum(map(len, words)) / len(words), 50.0)
    # Distinct words fall as texts grow, so they are compared with the square root.
    distinct = min(len(set(words)) / len(words) ** 0.75, 2.0)
    return [*shares, longest, distinct, float(np.log(len(words))), 0.0]


def _measured(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``text`` replaced by an array ``measures``."""
    kept = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", measures array<double>"

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.drop(columns="text").assign(measures=[surface_measures(t) for t in b["text"]])

    return rows.mapInPandas(measured, schema)


def document_evidence(measured: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> DataFrame:
    """``measured`` with ``evidence``, the probability of quality 1 from the document alone.

    Fitted on the rows that ``labels(doc_id, quality)`` marks with 0 or 1, at most
    ``rows_per_class`` of each. If one class is missing, every document gets the
    smoothed share of label 1.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where("doc_id is not null")
    some = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    sample = save(measured.join(F.broadcast(some[0].union(some[1])), "doc_id").select("label", "measures"), "quality-sample")
    seen = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(seen) < 2:
        return measured.withColumn("evidence", F.lit((seen.get(1.0, 0) + 1) / (sum(seen.values()) + 2)))
    model = LogisticRegression(featuresCol="features", regParam=1e-3, maxIter=50).fit(sample.withColumn("features", array_to_vector("measures")))
    scored = model.transform(measured.withColumn("features", array_to_vector("measures")))
    return scored.withColumn("evidence", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def _pull(sites: DataFrame) -> float:
    """Documents' worth of weight that the level above has: how much documents vary within a site, against how much sites differ.

    ``sites`` has the number, sum and sum of squares of each site's evidence and the
    share ``above`` it. Sites that differ no more than their documents make them
    get a very strong prior.
    """
    mean = F.col("good") / F.col("n")
    spread = F.col("squares") - F.col("good") * mean
    got = sites.where("n > 1").agg(F.sum(spread).alias("within"), F.sum(F.col("n") - 1).alias("free"), F.avg(F.pow(mean - F.col("above"), 2)).alias("apart"), F.avg(1 / F.col("n")).alias("share")).first()
    if not got["free"]:
        return 1.0
    within = max(got["within"] / got["free"], 1e-9)
    between = max(got["apart"] - within * got["share"], 1e-9)
    return float(min(max(within / between, 0.01), 1e4))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def combine_with_sites(scored: DataFrame) -> DataFrame:
    """``scored(evidence, host, path, ...)`` with ``site_share`` and ``score``.

    The site's share leaves out the document itself. A missing host or path is a
    site of its own kind. ``score`` is the probability of quality 1 from both.
    """
    rows = scored.withColumn("evidence", F.greatest(F.lit(CERTAIN), F.least(F.lit(1 - CERTAIN), F.col("evidence")))).withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in ("host", "path")})
    paths = save(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"), F.sum(F.pow("evidence", F.lit(2))).alias("squares")), "quality-sites")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares"))
    total = paths.agg(F.sum("good"), F.sum("n")).first()
    prior = (total[0] or 0.0) / total[1] if total[1] else 0.5
    both = paths.join(hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "host")
    host_pull = _pull(hosts.withColumn("above", F.lit(prior)))
    # Only hosts with several paths tell how much these differ.
    path_pull = _pull(both.where("n < host_n").withColumn("above", F.col("host_good") / F.col("host_n")))
    joined = rows.join(both, ["host", "path"])
    host_share = (F.col("host_good") - F.col("evidence") + host_pull * prior) / (F.col("host_n") - 1 + host_pull)
    site_share = (F.col("good") - F.col("evidence") + path_pull * host_share) / (F.col("n") - 1 + path_pull)
    joined = joined.withColumn("site_share", F.greatest(F.lit(CERTAIN), F.least(F.lit(1 - CERTAIN), site_share)))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("site_share")) - _log_odds(F.lit(prior))
    return joined.withColumn("score", 1 / (1 + F.exp(-odds))).drop("n", "good", "squares", "host_n", "host_good")


def quality_scores(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, evidence, site_share, score)`` for each row of ``docs(doc_id, text, host, path)``."""
    measured = save(_measured(docs.select("doc_id", "text", "host", "path")), "quality-measures")
    return combine_with_sites(document_evidence(measured, labels, rows_per_class)).select("doc_id", "evidence", "site_share", "score")
