"""Tables that a job needs only while it runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pawnstorm.plans.workspace import output_dir
from pawnstorm.sinks import _hadoop_path

# Spark's setting that frees the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table at ``path`` and read it back.

    The table takes the place of everything that led to it, so the shuffle files
    of the write are freed at once and not only when the job ends.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Saves intermediate tables in a new folder of the shared root and deletes it at the end.

    Steps that read a saved table do not compute it again, also after executors
    were lost. The job's result must be written elsewhere before the end::

        with Scratch(spark) as scratch:
            links = scratch.save(links)
            replace_table(job(links), out)
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = output_dir(spark, "scratch", uuid.uuid4().hex)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        folder, fs = _hadoop_path(self.spark, self.folder)
        fs.delete(folder, True)

    def save(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` to a new table of the folder and read it back."""
        return store(df, f"{self.folder}/{name}-{uuid.uuid4().hex}")
