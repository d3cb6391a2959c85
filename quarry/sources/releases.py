"""Outputs of a job that become visible together.

A job that writes several tables gives each a new folder inside its release and
publishes the release once all are complete. Publishing appends one row that
names the outputs, so readers see all of them or none, and a run that fails
leaves the release before it in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_if_exists

_SCHEMA = "release string, published_at timestamp, outputs map<string, string>"


class Release:
    """One run's outputs below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.name = uuid.uuid4().hex[:12]
        self.outputs: dict[str, str] = {}

    def path(self, output: str) -> str:
        """The folder to write ``output`` to; it does not exist yet."""
        self.outputs[output] = f"{self.root}/{self.name}/{output}"
        return self.outputs[output]

    def publish(self) -> dict[str, str]:
        """Make all outputs visible, and return their folders by name."""
        row = (self.name, dt.datetime.now(dt.timezone.utc), self.outputs)
        self.spark.createDataFrame([row], _SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
        return self.outputs


def published(spark: SparkSession, root: str) -> dict[str, str] | None:
    """Folders of the newest release below ``root`` by output name, or None before the first."""
    rows = read_if_exists(spark, f"{root.rstrip('/')}/releases", _SCHEMA)
    newest = rows.orderBy(F.desc("published_at"), "release").limit(1).collect()
    return dict(newest[0].outputs) if newest else None


def store_judged(rows: DataFrame, path: str, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Store ``rows`` once, accepted and rejected ones in folders of their own, and read both back.

    Rows with a null ``reason`` are accepted and returned without it.
    """
    rows.withColumn("rejected", F.col(reason).isNotNull()).write.mode("errorifexists").partitionBy("rejected").parquet(path)
    # The schema is given because a table without rows has no files to take it from.
    stored = rows.sparkSession.read.schema(rows.limit(0).withColumn("rejected", F.lit(False)).schema).parquet(path)
    return stored.where(~F.col("rejected")).drop(reason, "rejected"), stored.where("rejected").drop("rejected")
