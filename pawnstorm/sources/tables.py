"""Headed CSV tables and result folders.

Known tables are always read with their declared schema: inference costs an
extra pass and silently changes types (an all-digit code becomes an integer,
a float widens to double).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pawnstorm import schemas
from pawnstorm.sinks import replace_table

# File names a result folder's data files match; markers and checksums do not.
PART_FILE_GLOB = "*part*.csv"

# Spark writes an empty string as "" and NULL as an empty field. Reading with a
# null marker that never occurs in the data (the NUL character) keeps the two
# apart, so '' reads back as '' and NULL as NULL.
NULL_MARKER = "\u0000"

# A string's line ends would cut its row in two. They are written as two characters,
# and so is the character that these begin with.
ESCAPES = (("\u001b", "\u001be"), ("\n", "\u001bn"), ("\r", "\u001br"))


def _with_strings(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """``df`` with each pair's first text replaced by its second in all string columns."""
    pairs = list(pairs)
    replaced = lambda name: reduce(lambda c, p: F.replace(c, F.lit(p[0]), F.lit(p[1])), pairs, F.col(f"`{name}`")).alias(name)
    return df.select(*[replaced(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def _restored(df: DataFrame) -> DataFrame:
    return _with_strings(df, [(written, text) for text, written in reversed(ESCAPES)])


def _typed_reader(spark: SparkSession, schema: StructType):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("nullValue", NULL_MARKER)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a headed CSV table, with ``schema`` or, if none is given, inferred types."""
    if schema is None:
        return _restored(spark.read.option("header", True).option("inferSchema", True).csv(path))
    return _restored(_typed_reader(spark, schema).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing earlier output at ``path``.

    Strings keep their outer white space. Line ends within strings are written as an
    escape character and a letter, which the readers of this module undo.
    """
    replace_table(_with_strings(df, ESCAPES), path, "csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_result_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a written result folder as one table.

    Only files whose name contains 'part' and ends in '.csv' are read; success
    markers, checksums and other files are skipped, and an empty part adds no
    rows. A folder without part files gives an empty table with ``schema``.
    """
    return _restored(_typed_reader(spark, schema).option("pathGlobFilter", PART_FILE_GLOB).csv(path))


def read_moves(spark: SparkSession, path: str) -> DataFrame:
    """Scan the per-move table (Parquet) with its declared schema."""
    return spark.read.schema(schemas.MOVES).parquet(path)


def read_moves_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a per-move table written as headed CSV, with its declared schema."""
    return read_csv(spark, path, schemas.MOVES)
