"""Sanctions lists that arrive again and again: each content lands once, each version has one content.

Layout under a lake folder::

    list_deliveries/                 every delivery with its outcome
    list_entities/landing=<id>/      entities of the new lists of one run

Entities are written first and count only once the deliveries name their
landing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.feeds import ENTITY_SCHEMA
from ledgerline.sources.lake import read_or_empty
from ledgerline.sources.sanctions import lines_of, parse_entities

DELIVERIES = (
    "delivery_number int, publisher_version string, content_sha256 string, outcome string, entities_landed bigint, landing string"
)


def read_deliveries(spark: SparkSession, lake: str) -> DataFrame:
    return read_or_empty(spark, f"{lake}/list_deliveries", spark.createDataFrame([], DELIVERIES).schema)


def read_listed_entities(spark: SparkSession, lake: str) -> DataFrame:
    """Entities of every version that landed, as they first arrived."""
    stored = read_or_empty(spark, f"{lake}/list_entities", spark.createDataFrame([], f"{ENTITY_SCHEMA}, landing string").schema)
    return stored.join(read_deliveries(spark, lake).select("landing").distinct(), "landing", "left_semi").drop("landing")


def land_lists(lists: DataFrame, lake: str) -> None:
    """Land one run's deliveries: (position, path, modified_at, publisher_version, published_at, content).

    In order of position (from 1), a delivery is a ``duplicate_content`` if a
    list with the same bytes landed before, ``refused`` if another content
    landed under its version, and ``new`` otherwise.  Whether one is new
    depends on all before it, so versions and hashes are judged one after
    another; there is one of each per published list.  The contents stay with
    the executors.
    """
    spark = lists.sparkSession
    known = read_deliveries(spark, lake)
    delivered = known.agg(F.coalesce(F.max("delivery_number"), F.lit(0))).first()[0]
    landed = known.where("outcome = 'new'").select("publisher_version", "content_sha256").collect()
    versions, contents = {r["publisher_version"] for r in landed}, {r["content_sha256"] for r in landed}
    judged = []
    for position, version, digest in lists.select("position", "publisher_version", F.sha2("content", 256)).orderBy("position").collect():
        outcome = "duplicate_content" if digest in contents else "refused" if version in versions else "new"
        if outcome == "new":
            versions.add(version)
            contents.add(digest)
        judged.append((position, version, digest, outcome))
    if not judged:
        return
    landing = uuid.uuid4().hex
    outcomes = spark.createDataFrame(judged, "position int, publisher_version string, content_sha256 string, outcome string")
    new = lists.join(outcomes.where("outcome = 'new'").select("position"), "position", "left_semi")
    folder = f"{lake}/list_entities/landing={landing}"
    entities = parse_entities(lines_of(new))
    entities.write.parquet(folder)
    counts = spark.read.schema(entities.schema).parquet(folder).groupBy("publisher_version").agg(F.count("*").alias("entities"))
    same_version = outcomes["publisher_version"].eqNullSafe(counts["publisher_version"]) & (outcomes["outcome"] == "new")
    # One file, so that the deliveries of a run appear as a whole.
    outcomes.join(counts, same_version, "left").select(
        (F.col("position") + delivered).alias("delivery_number"), outcomes["publisher_version"], "content_sha256", "outcome",
        F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities_landed"), F.lit(landing).alias("landing"),
    ).coalesce(1).write.mode("append").parquet(f"{lake}/list_deliveries")
