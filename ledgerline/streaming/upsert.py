"""A keyed latest-state table maintained by merging a change stream.

The table is stored as versions of hash buckets of the key:
``<table>/bucket=<b>/version=<v>/``.  A micro-batch merges its rows only
into the buckets it touches and writes them as a new version numbered by
the micro-batch id; untouched buckets are not rewritten.  The current table
is, per bucket, its highest version.  Old versions are never overwritten,
so a failure mid-write leaves the previous version intact, and a replayed
micro-batch rewrites only its own version.

A row replaces the stored one only when its (updated_at, then lower
_batch_id) is newer.  Deleted rows are kept with their stamp, so an older
row arriving late can never resurrect the key; readers drop them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _newest(df: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("updated_at").desc(), F.col("_batch_id").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_versions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The table's current rows: per bucket, the highest version (below ``before``)."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException:
        return None
    if before is not None:
        df = df.where(F.col("version") < before)
    current = df.groupBy("bucket").agg(F.max("version").alias("version"))
    return df.join(current, ["bucket", "version"], "left_semi")


def merge_batch(batch: DataFrame, table: str, key: str, version: int, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one micro-batch into the keyed table as version ``version``."""
    spark = batch.sparkSession
    incoming = _newest(batch.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets))), key)
    touched = incoming.select("bucket").distinct()
    current = read_versions(spark, table, before=version)
    if current is not None:
        current = current.join(touched, "bucket", "left_semi").drop("version")
        incoming = _newest(current.unionByName(incoming), key)
    (incoming.withColumn("version", F.lit(version))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "version").parquet(table))


def run_upsert_stream(spark: SparkSession, source_glob: str, schema, table: str, checkpoint: str, key: str,
                      max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS):
    """Merge every available file of the source into ``table``, then stop.

    Restarting with the same checkpoint continues after the last committed
    micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_glob)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: merge_batch(df, table, key, int(epoch), buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_table(spark: SparkSession, table: str) -> DataFrame:
    """Live rows of the keyed table (deleted keys left out)."""
    rows = read_versions(spark, table)
    return rows.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
