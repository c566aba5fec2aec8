"""Extract batches delivered one by one, each judged by the schema of its own files.

The source may change between two batches.  A column that its contract does not
know is left out; a declared column that is missing or has another type fails
the batch it is missing from, and no other.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.extracts import AUDIT_COLUMNS, EXTRACTS, Extract, batch_date, declared_type
from ledgerline.sources.lake import LEDGER_SCHEMA, ingest_extracts, read_ledger, read_or_empty

DRIFT_LOG = "entity string, batch_id string, change string, column_name string, seen_at timestamp"
BREAKING = ("removed", "type_changed")


def differences(schema: StructType, extract: Extract) -> list[tuple[str, str]]:
    """(change, column) for each difference from the contract: ``additive``, ``removed`` or ``type_changed``, in order."""
    stored = {field.name: field.dataType.simpleString() for field in schema.fields}
    declared = {name: declared_type(name) for name in (*extract.columns, *AUDIT_COLUMNS)}
    return sorted(
        [("additive", name) for name in stored.keys() - declared.keys()]
        + [("removed", name) for name in declared.keys() - stored.keys()]
        + [("type_changed", name) for name in stored.keys() & declared.keys() if stored[name] != declared[name]]
    )


def stored_schemas(spark: SparkSession, folders: Mapping[str, str], at_once: int = 16) -> dict[str, StructType]:
    """Schema of every batch, read from the footers of its files."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return dict(zip(folders, pool.map(lambda folder: spark.read.parquet(folder).schema, folders.values())))


def ingest_deliveries(spark: SparkSession, deliveries: Mapping[str, Mapping[str, str]], lake: str, token_key: str) -> None:
    """Land the batches of each extract: {table: {batch id: folder}}.

    Every difference is logged with its batch, whether the batch lands or not.
    Batches that the ledger holds are not read again; a failed one may be
    delivered anew.
    """
    committed = {r["batch_id"] for r in read_ledger(spark, lake).where("status = 'registered'").select("batch_id").collect()}
    logged, failed, sound = [], [], {}
    for table, folders in deliveries.items():
        extract, alike = EXTRACTS[table], defaultdict(list)
        for batch, schema in stored_schemas(spark, {b: f for b, f in folders.items() if b not in committed}).items():
            found = differences(schema, extract)
            entity = batch.split("-")[0]
            logged += [(entity, batch, change, column) for change, column in found]
            broken = [f"{change}:{column}" for change, column in found if change in BREAKING]
            if broken:
                failed.append((batch, entity, "; ".join(broken)))
            else:
                alike[schema.json()].append(folders[batch])
        # Batches of one schema are read together; the contract's columns are all there, so they unite.
        parts = [
            spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*paths).select(*extract.columns, *AUDIT_COLUMNS)
            for schema, paths in alike.items()
        ]
        if parts:
            sound[table] = reduce(DataFrame.unionByName, parts)
    if logged:
        spark.createDataFrame(logged, "entity string, batch_id string, change string, column_name string").withColumn(
            "seen_at", F.current_timestamp()).write.mode("append").parquet(f"{lake}/schema_drift")
    if failed:
        rows = spark.createDataFrame(failed, "batch_id string, entity string, failure_reason string").withColumns({
            "ingest_date": batch_date("batch_id"), "status": F.lit("failed"), "registered_at": F.current_timestamp()})
        known = set(rows.columns)
        rows.select(*[
            (F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType)).alias(f.name) for f in LEDGER_SCHEMA.fields
        ]).write.mode("append").parquet(f"{lake}/ledger")
    if sound:
        ingest_extracts(spark, sound, lake, token_key)


def batch_outcomes(spark: SparkSession, lake: str) -> DataFrame:
    """Every batch with its differences, whether it landed, and its rows."""
    drift = read_or_empty(spark, f"{lake}/schema_drift", spark.createDataFrame([], DRIFT_LOG).schema).groupBy("batch_id").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", "change", "column_name"))).alias("drift"))
    zero = F.lit(0).cast("bigint")
    return read_ledger(spark, lake).join(drift, "batch_id", "left").select(
        "entity", "batch_id", F.coalesce("drift", F.array().cast("array<string>")).alias("drift"),
        F.when(F.col("status") == "registered", "landed").otherwise("failed").alias("outcome"),
        F.coalesce("rows_landed", zero).alias("rows_landed"), F.coalesce("rows_quarantined", zero).alias("rows_quarantined"))
