"""Tables whose contract changed while batches kept landing.

Layout under a lake folder::

    versions/<entity>/contract_version=<n>/batch_id=<b>/part-*.parquet

Each batch is stored as its own contract version declares it and is never
rewritten.  Reading unites the versions: every column that any of them has, in
the type that the latest version with that column declares.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, _parse_datatype_string

from ledgerline.sources.lake import read_ledger, read_or_empty


class ContractBroken(ValueError):
    """Rows do not have the columns and types of the contract version they come under."""


@dataclass(frozen=True)
class ContractVersion:
    """One version of a table's contract: its number and the type of each column."""

    number: int
    columns: Mapping[str, str]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, _parse_datatype_string(kind)) for name, kind in self.columns.items()])


def folder(lake: str, entity: str, version: ContractVersion) -> str:
    return f"{lake}/versions/{entity}/contract_version={version.number}"


def land_version(df: DataFrame, lake: str, entity: str, version: ContractVersion) -> None:
    """Store batches (column ``_batch_id``) under the version they were delivered for; a repeated batch is replaced.

    They stay invisible until the ledger registers them.
    """
    delivered = dict(df.dtypes)
    wrong = [
        f"{name} is {delivered.get(name, 'absent')}, declared {kind}"
        for name, kind in {**dict.fromkeys(delivered, "absent"), **version.columns}.items() if delivered.get(name) != kind
    ]
    if wrong:
        raise ContractBroken(f"{entity}, version {version.number}: {'; '.join(wrong)}")
    (df.select(*version.columns, F.col("_batch_id").alias("batch_id")).hint("rebalance", "batch_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder(lake, entity, version)))


def read_evolved(spark: SparkSession, lake: str, entity: str, versions: Sequence[ContractVersion]) -> DataFrame:
    """All rows of registered batches, with ``contract_version``.

    Each version is read with its own schema.  A column that a version lacks is
    null in its rows; a value that the latest type cannot hold stops the read
    rather than turning into null.  A table without a registered batch is empty
    and has the same columns.
    """
    ordered = sorted(versions, key=lambda v: v.number)
    latest = {name: kind for version in ordered for name, kind in version.columns.items()}
    registered = read_ledger(spark, lake).where((F.col("entity") == entity) & (F.col("status") == "registered")).select("batch_id")

    def united(version: ContractVersion) -> DataFrame:
        stored = StructType([*version.schema.fields, StructField("batch_id", StringType())])
        rows = read_or_empty(spark, folder(lake, entity, version), stored).join(registered, "batch_id", "left_semi")
        return rows.select(*[
            (F.col(name) if name in version.columns else F.lit(None)).cast(kind).alias(name) for name, kind in latest.items()
        ], F.lit(version.number).alias("contract_version"))

    return reduce(DataFrame.unionByName, map(united, ordered))
