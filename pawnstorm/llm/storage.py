"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pawnstorm.plans.workspace import output_dir
from pawnstorm.scratch import store


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then read the table instead of computing ``df`` again, also
    after executors were lost. Every call makes a folder of its own.
    """
    return store(df, output_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}"))
