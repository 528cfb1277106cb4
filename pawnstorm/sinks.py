"""Keyed upserts into plain Parquet tables.

A keyed table is stored hash-partitioned into ``bucket=<n>`` folders. An
upsert reads only the buckets its new rows touch (partition pruning), merges
them with the new rows into a staging folder next to the table, and rewrites
just those buckets with dynamic partition overwrite; every other bucket stays
untouched. A log of batch ids makes re-applying a batch a no-op.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BUCKET = "bucket"


def key_bucket(key: Sequence[str], n_buckets: int) -> Column:
    """Bucket number of a key: a hash of the key columns modulo ``n_buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(n_buckets)).cast("int")


def read_keyed(spark: SparkSession, path: str, schema: StructType,
               buckets: Sequence[int] | None = None) -> DataFrame:
    """Rows of a keyed table (without the bucket column); only ``buckets`` if given.

    A table that does not exist yet reads as empty.
    """
    full = StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    if buckets is not None:
        df = df.filter(F.col(BUCKET).isin(list(buckets)))
    return df.drop(BUCKET)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    target, fs = _hadoop_path(spark, path)
    return bool(fs.exists(target))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the session's file system."""
    target, fs = _hadoop_path(spark, path)
    return bool(fs.exists(target)) and fs.getFileStatus(target).isDirectory()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a metadata write, no Spark job)."""
    target, fs = _hadoop_path(spark, path)
    fs.create(target, True).close()


# Tables that this process wrote itself, whose replaced versions it may delete.
_WRITTEN: set[str] = set()


def replace_table(df: DataFrame, path: str, format: str = "parquet", **options) -> None:
    """Write ``df`` beside ``path`` and put it there only once it is complete.

    If the write or the move fails, the earlier table stays as it was. A version written by
    an earlier run is kept next to the new one, under a name with ``_replaced``.
    """
    spark = df.sparkSession
    mine = uuid.uuid4().hex
    fresh, fs = _hadoop_path(spark, f"{path}_new-{mine}")
    aside, _ = _hadoop_path(spark, f"{path}_replaced-{mine}")
    target, _ = _hadoop_path(spark, path)
    df.write.format(format).options(**options).save(fresh.toString())
    replaced = fs.exists(target)
    if replaced and not fs.rename(target, aside):
        raise OSError(f"cannot move the earlier table away from {path}")
    if not fs.rename(fresh, target):
        if replaced:
            fs.rename(aside, target)
        raise OSError(f"cannot move the new table to {path}")
    if replaced and path in _WRITTEN:
        fs.delete(aside, True)
    _WRITTEN.add(path)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _stored_buckets(spark: SparkSession, log_path: str, wanted: int) -> int:
    """The table's bucket count, fixed by its first batch; ``wanted`` for a new table."""
    target, fs = _hadoop_path(spark, log_path)
    names = [st.getPath().getName() for st in fs.listStatus(target)] if fs.exists(target) else []
    counts = [int(n.split("=")[1]) for n in names if n.startswith("buckets=")]
    if not counts:
        mark(spark, f"{log_path}/buckets={wanted}")
    return counts[0] if counts else wanted


def _batch_state(spark: SparkSession, log_path: str, batch_id: str) -> str | None:
    """'committed', 'prepared' or None for a batch of a table's log."""
    for state in ("committed", "prepared"):
        if exists(spark, f"{log_path}/{batch_id}.{state}"):
            return state
    return None


def _buckets_in(spark: SparkSession, path: str) -> list[int]:
    """Bucket numbers present in a bucket-partitioned folder, from its file listing."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as error:
        if not is_missing(error) and error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
    found = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith(BUCKET + "="):
                found.add(int(part.split("=", 1)[1]))
    return sorted(found)


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: Sequence[str],
           combine: Callable[[DataFrame], DataFrame], batch_id: str,
           n_buckets: int = 16) -> bool:
    """Merge ``updates`` into the keyed table at ``path``, exactly once per ``batch_id``.

    ``combine`` receives the stored rows of the touched buckets together with
    the new rows (same columns) and returns one row per key; it decides how a
    stored row and a new row merge (newest wins, sums add, ...).

    The merge is two-phase. The new rows and then the merged buckets are
    written to a staging folder of the batch and the batch is logged as
    prepared; the staged buckets then replace the table's buckets with
    dynamic partition overwrite and the batch is logged as committed. The log
    is a folder of empty marker files next to the table. A rerun
    of a committed batch does nothing; a rerun after a failure in between
    re-applies the same staged buckets, so sums are never added twice.
    ``n_buckets`` counts only for a table's first batch, which fixes it. The
    staging folder goes once the batch is committed. Returns whether the table
    was written.
    """
    log_path = path.rstrip("/") + "_batches"
    staging = f"{path.rstrip('/')}_staging/{batch_id}"
    state = _batch_state(spark, log_path, batch_id)
    if state == "committed":
        return False
    schema = updates.schema
    n_buckets = _stored_buckets(spark, log_path, n_buckets)
    if state != "prepared":
        (
            updates.withColumn(BUCKET, key_bucket(key, n_buckets))
            .write.mode("overwrite").partitionBy(BUCKET).parquet(staging + "/updates")
        )
        touched = _buckets_in(spark, staging + "/updates")
        new_rows = read_keyed(spark, staging + "/updates", schema)
        stored = read_keyed(spark, path, schema, touched)
        merged = combine(stored.unionByName(new_rows)).withColumn(BUCKET, key_bucket(key, n_buckets))
        # A bucket goes to one task, a large one to several.
        merged.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(staging + "/merged")
        mark(spark, f"{log_path}/{batch_id}.prepared")
    if _buckets_in(spark, staging + "/merged"):
        staged = spark.read.schema(StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])).parquet(
            staging + "/merged"
        )
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(path)
        )
    mark(spark, f"{log_path}/{batch_id}.committed")
    if state != "prepared":  # else an earlier run made it
        folder, fs = _hadoop_path(spark, staging)
        fs.delete(folder, True)
    return True
