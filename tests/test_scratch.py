"""Intermediate tables: what a job leaves behind."""

from __future__ import annotations

from pawnstorm.scratch import FREE_SHUFFLES, Scratch
from pawnstorm.sinks import exists


def test_scratch_tables_last_as_long_as_the_job(spark):
    before = spark.conf.get(FREE_SHUFFLES)
    with Scratch(spark) as scratch:
        saved = scratch.save(spark.range(100).repartition(3, "id"))
        assert saved.count() == 100 and exists(spark, scratch.folder)
    assert not exists(spark, scratch.folder)
    assert spark.conf.get(FREE_SHUFFLES) == before
