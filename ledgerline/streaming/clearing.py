"""Landing clearing files once each, as a batch or as a file stream.

Every output is partitioned by ``run`` (a micro-batch id for the stream) and
written with dynamic partition overwrite, so a replayed run replaces exactly
its own output.  A run is committed by a one-row marker written last;
readers and later runs only see committed runs.  Against earlier committed
runs a file is judged as the batch ingest judges it: a path already seen
is skipped, bytes seen before are ``duplicate_content``, and a declaration
(settlement date, sequence, revision) an earlier new file carried is
refused.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.tokens import token_key
from ledgerline.sources import clearing as clr
from ledgerline.sources.feeds import CLEARING_PREFIX

LANDED_RECORD_COLUMNS = (
    "path", "line_number", "settlement_date", "file_sequence", "revision", "transaction_reference",
    "transaction_date", "clearing_date", "network", "card_token", "merchant_category_code", "presentment",
    "settlement_currency", "settlement_amount",
)


def committed(spark: SparkSession, lake: str, name: str, exclude_run: str | None = None) -> DataFrame | None:
    """A landed clearing table as far as its runs are committed; None before the first."""
    try:
        df = spark.read.parquet(f"{lake}/{name}")
        commits = spark.read.parquet(f"{lake}/clearing_commits").select("run")
    except AnalysisException:
        return None
    df = df.join(commits, "run", "left_semi")
    return df if exclude_run is None else df.where(F.col("run") != exclude_run)


def _write(df: DataFrame, lake: str, name: str, run: str) -> None:
    (df.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(f"{lake}/{name}"))


#: Contract versions of clearing files.  From the second on, the order of the names in the column line is free.
STRICT_ORDER, FREE_ORDER = 1, 2


def land_clearing(spark: SparkSession, feed: DataFrame, lake: str, key: str, run: str, contract: int = STRICT_ORDER) -> DataFrame:
    """Land the clearing files of ``feed`` as run ``run``; returns this run's file outcomes.

    A delivery is known by its path and bytes together: new bytes under an old
    path are judged like any other file.
    """
    files = clr.clearing_files(feed.where(F.col("path").startswith(CLEARING_PREFIX)))
    earlier = committed(spark, lake, "clearing_sightings", exclude_run=run)
    if earlier is not None:
        files = files.join(earlier.select("path", "content_sha256").distinct(), ["path", "content_sha256"], "left_anti")
    return _land(spark, files, earlier, earlier, lake, key, run, contract)


def parked(sightings: DataFrame) -> DataFrame:
    """(content_sha256, first_path, first_reason, modified_at) of contents that were refused and never landed since."""
    first = F.struct("modified_at", "path", "reason")
    return sightings.where("outcome <> 'duplicate_content'").groupBy("content_sha256").agg(
        F.min_by(first, F.struct("contract_version", "modified_at", "path")).alias("first"), F.count_if(F.col("outcome") == "new").alias("_landed"),
    ).where("_landed = 0").select(
        "content_sha256", F.col("first.path").alias("first_path"), F.col("first.reason").alias("first_reason"), "first.modified_at")


def retry_parked(spark: SparkSession, feed: DataFrame, lake: str, key: str, run: str, contract: int) -> DataFrame | None:
    """Try each parked content once more under a newer contract, through the path it first came by.

    The sightings record the contract of every attempt, so a content is tried
    once per version, whatever becomes of it.  Returns this run's outcomes, or
    None when nothing is left to try.
    """
    earlier = committed(spark, lake, "clearing_sightings", exclude_run=run)
    if earlier is None:
        return None
    tried = earlier.where(F.col("contract_version") >= contract).select("content_sha256")
    due = parked(earlier).join(tried, "content_sha256", "left_anti").select(F.col("first_path").alias("path"), "content_sha256")
    files = clr.clearing_files(feed.where(F.col("path").startswith(CLEARING_PREFIX))).join(due, ["path", "content_sha256"], "left_semi")
    if files.isEmpty():
        return None
    return _land(spark, files, None, earlier, lake, key, run, contract)


def _land(spark: SparkSession, files: DataFrame, seen_before: DataFrame | None, earlier: DataFrame | None, lake: str,
          key: str, run: str, contract: int) -> DataFrame:
    v = clr.file_verdicts(files if contract < FREE_ORDER else clr.in_layout_order(files))
    if seen_before is not None:
        seen = seen_before.select("content_sha256").distinct().withColumn("_seen", F.lit(True))
        v = v.join(seen, "content_sha256", "left")
    else:
        v = v.withColumn("_seen", F.lit(False))
    if earlier is not None:
        declared_new = earlier.where(F.col("outcome") == "new").select(
            "settlement_date", "file_sequence", "revision").distinct().withColumn("_taken", F.lit(True))
        v = v.join(declared_new, ["settlement_date", "file_sequence", "revision"], "left")
        copy = F.coalesce(F.col("_seen"), F.lit(False))
        taken = F.coalesce(F.col("_taken"), F.lit(False)) & (F.col("outcome") == "new")
        v = v.withColumn("reason", F.when(copy, F.lit(None).cast("string")).when(taken, F.lit("declaration"))
                         .otherwise(F.col("reason"))).withColumn(
            "outcome", F.when(copy, F.lit("duplicate_content")).when(taken, F.lit("refused"))
            .otherwise(F.col("outcome"))).drop("_taken")
    v = v.drop("_seen")
    v = v.persist()
    details = clr.detail_lines(v).persist()
    _write(clr.landed_records(details, key).drop("line"), lake, "clearing_records", run)
    _write(clr.trailers(v), lake, "clearing_trailers", run)
    payloads = clr.tokenised_payloads(details, key)
    _write(details.select("path", "line_number", "columns").join(payloads, ["path", "line_number"]),
           lake, "clearing_payloads", run)
    refused = details.where(F.col("reason").isNotNull()).select("path", "line_number", "reason").join(
        payloads, ["path", "line_number"], "left").withColumnRenamed("payload", "raw_line")
    _write(refused, lake, "clearing_quarantine", run)
    counts = details.groupBy("path").agg(
        F.count("*").alias("records_read"),
        F.count_if(F.col("reason").isNull()).alias("records_landed"),
        F.count_if(F.col("reason").isNotNull()).alias("records_quarantined"),
    )
    zero = F.lit(0).cast("bigint")
    outcomes = v.join(counts, "path", "left").select(
        "path", "modified_at", "content_sha256", "outcome", "reason", "settlement_date", "file_sequence", "revision",
        *[F.when(F.col("outcome") == "new", F.coalesce(c, zero)).otherwise(zero).alias(c)
          for c in ("records_read", "records_landed", "records_quarantined")],
    ).withColumn("seen_at", F.current_timestamp()).withColumn("contract_version", F.lit(contract))
    _write(outcomes, lake, "clearing_sightings", run)
    _write(outcomes.where(F.col("outcome") == "new").select(
        "path", "content_sha256", F.to_date("modified_at").alias("ingest_date"),
        F.col("records_read").alias("rows_read"), F.col("records_landed").alias("rows_landed"),
        F.col("records_quarantined").alias("rows_quarantined"),
    ), lake, "clearing_ledger", run)
    _write(spark.range(1).select(F.current_timestamp().alias("committed_at")), lake, "clearing_commits", run)
    details.unpersist()
    v.unpersist()
    return committed(spark, lake, "clearing_sightings").where(F.col("run") == run)


def landed_records_table(spark: SparkSession, lake: str) -> DataFrame:
    """Detail records of every committed run."""
    df = committed(spark, lake, "clearing_records")
    if df is None:
        raise FileNotFoundError(f"no committed clearing runs under {lake}")
    return df


def run_clearing_stream(spark: SparkSession, source_glob: str, schema, lake: str, checkpoint: str,
                        key: str | None = None, max_files_per_trigger: int | None = None):
    """Land every available feed file through the stream, then stop.

    Restarting with the same checkpoint lands only files not yet committed.
    """
    k = token_key(spark, key)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_glob)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: land_clearing(spark, df, lake, k, f"epoch-{int(epoch):012d}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_in_parts(spark: SparkSession, feed: DataFrame, folder: str, lake: str, parts: int, key: str | None = None) -> None:
    """Land a listing through the stream as if it arrived in ``parts``, oldest files first.

    The stream is stopped after each part and restarted from its checkpoint for
    the next.  Files of one moment arrive together.
    """
    moment = F.unix_micros("modified_at")
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    ends = feed.agg(F.percentile_approx(moment, shares, F.lit(10_000))).first()[0] if parts > 1 else None
    edges = [None, *sorted(set(ends or [])), None]
    for number, (after, until) in enumerate(zip(edges, edges[1:])):
        later = F.lit(True) if after is None else moment > after
        sooner = F.lit(True) if until is None else moment <= until
        undated = F.col("modified_at").isNull() if after is None else F.lit(False)
        feed.where(undated | (later & sooner)).write.parquet(f"{folder}/arrivals/part={number}")
        run_clearing_stream(spark, f"{folder}/arrivals/part=*", feed.schema, lake, f"{folder}/checkpoint", key)
