"""Whole-table jobs over a folder of corpus tables, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm import decontamination, nearest, packing, quality, repeated_passages, secret_scan, sharding, simhash, toxicity, vectors
from pawnstorm.plans.workspace import input_key, output_dir, table_path
from pawnstorm.sinks import exists


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def slot_map_path(spark: SparkSession, folder: str) -> str:
    """Where all versions of the folder's slot map are kept."""
    return output_dir(spark, "slot_maps", input_key(folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes.

    ``slot`` numbers the rows of a shard from 0. ``virtual_slot`` is the fixed
    slot that the shard map places. The map may move slots when sizes change,
    so growing by a shard is not decided by the key alone: ``grown_shard`` is null.
    A later run finds the stored map, moves as few slots as balance needs and adds
    the result as a new version.
    """
    store = slot_map_path(spark, folder)
    previous = spark.read.parquet(store) if exists(spark, store) else None
    placed, slots = sharding.shard_documents(_read(spark, folder, "documents"), shards=16, previous=previous)
    slots.write.mode("append").parquet(store)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document, for 4-word shingles and 4 bits."""
    found = simhash.near_duplicate_components(_read(spark, folder, "documents"), words=4, radius=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in character sequences of 2048, 4096 or 8192."""
    return packing.pack_documents(_read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks the documents whose labels the fit never saw.
    """
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, _read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, word for word or with other numbers and names."""
    docs = _read(spark, folder, "documents")
    found = decontamination.contaminated(docs.select(F.col("doc_id").alias("key"), "text"), _read(spark, folder, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), "item_id", "share")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from its text and from its source and the source's language section."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    scored = quality.quality_scores(docs, _read(spark, folder, "labels"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every confirmed secret with its document and place."""
    docs = _read(spark, folder, "documents").select(F.col("doc_id").alias("key"), "text")
    return secret_scan.secrets(docs).withColumnRenamed("key", "doc_id")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are cut out."""
    left = repeated_passages.remove_repeats(_read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, for cosines of 0.93 and more within a label."""
    found = vectors.near_duplicate_vectors(_read(spark, folder, "embeddings"), radius=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all of them."""
    vectors = _read(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
