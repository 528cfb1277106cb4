"""The Merkle manifest against a plain computation. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pawnstorm.llm import merkle

SCHEMA = "doc_id long, text string, lang string, root string, n_chars long"
FIELDS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    values = [row[0], row[2], row[1]]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, for every node, the siblings on its way up."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for below in groups[i]:
                    paths[below] += [nodes[j] for j in run if j != i]
        groups = [[below for i in run for below in groups[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    langs = list(dict.fromkeys(r[2] for r in order))
    trees = {lang: tree([leaf(r) for r in order if r[2] == lang]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    out = []
    for lang, over in zip(langs, above):
        subroot, paths = trees[lang]
        out += [(r[0], leaf(r), subroot, root, "".join(path + over)) for r, path in zip([r for r in order if r[2] == lang], paths)]
    return out


def plain(found) -> list[tuple]:
    rows = found.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("path")))
    return sorted((tuple(r) for r in rows.collect()), key=str)


@pytest.mark.parametrize("n", [1, 8, 9, 65, 600])
def test_manifest_matches_a_plain_computation(spark, n):
    rng = random.Random(n)
    rows = [(i * 3, f"Text {i} é", rng.choice(["en", "en", "en", "fr", "Ω", "", None]), "no digest", i) for i in range(n)]
    if n > 9:
        rows += [(None, None, "en", None, None), (6, "again", rows[2][2], None, 1), rows[5], rows[5], (9000, "x" * 100_000, "de", None, 2)]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), FIELDS, "lang", "doc_id")
    assert plain(found) == sorted(expected(rows), key=str)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(i, f"Text {i}", "en" if i % 5 else "fr", None, i) for i in range(100)]
    changed = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") % 7 == 0, "other").otherwise(F.col("text")))
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", "doc_id", also={"changed": changed})
    fits = found.select("doc_id", (merkle.fold(F.col("changed"), F.col("path")) == F.col("root")).alias("fits"))
    assert {r.doc_id: r.fits for r in fits.collect()} == {i: i % 7 != 0 for i in range(100)}


def test_an_empty_table_has_no_manifest(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), FIELDS, "lang", "doc_id").count() == 0
