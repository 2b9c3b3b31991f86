"""Moves old findings and evidence out of the two largest tables into a monthly archive.

Kept and archived rows of both tables make up one version of the stored history.  Every row is written
to one place only, and the version that names these places appears when all are complete, so
a stop neither loses nor doubles rows and a rerun begins again from what was there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.functions.time import DEFAULT_AS_OF, as_of_literal
from scanlytics.operators import findings as FI
from scanlytics.plans import sql_snippets as Q
from scanlytics.session import run_folder
from scanlytics.sources.tables import WAREHOUSE_SCHEMAS, Warehouse
from scanlytics.sources.versions import Versions, subfolders

FINDINGS = "fact_asset_scan_vulnerability_finding"
INSTANCES = "fact_asset_scan_vulnerability_instance"
KEEP_DAYS = 75

# Folder name that Spark gives to rows without a month, which are those that stay.
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


class ScanHistory:
    """The stored findings and evidence under one folder: current tables and a monthly archive."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def _places(self) -> list[tuple[str, str, str]]:
        """Table, month (or ``_NO_MONTH``) and folder of all stored rows."""
        return [tuple(line.split(" ")) for line in self.versions.lines(self.versions.newest())]

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[table])
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(*[f"{self.versions.path}/{folder}" for folder in folders])

    def kept(self, table: str) -> DataFrame:
        """The rows that reports are made from."""
        return self._read(table, [folder for name, month, folder in self._places() if name == table and month == _NO_MONTH])

    def archived(self, table: str, month: str | None = None) -> DataFrame:
        """Rows archived so far, or those of one month, given by its first day."""
        wanted = [folder for name, own, folder in self._places() if name == table and own != _NO_MONTH and month in (None, own)]
        return self._read(table, wanted)

    def archive(self, wh: Warehouse, as_of=None, keep_days: float = KEEP_DAYS) -> None:
        """Archives rows of scans that started over ``keep_days`` before ``as_of``.

        The last two scans of an asset stay, whatever their age, as reports compare them; so do rows whose scan is
        not known.  The first run takes both tables from the warehouse, later ones go on from the stored ones.
        """
        version, places = self.versions.newest(), self._places()
        tables = {name: self.kept(name) if version else wh.table(name) for name in (FINDINGS, INSTANCES)}
        old = _old_visits(wh, tables, as_of, keep_days)
        if version and old.isEmpty():
            return
        run = f"rows-{uuid.uuid4().hex}"
        places = [place for place in places if place[1] != _NO_MONTH]
        for name, rows in tables.items():
            moved = rows.join(old, ["asset_id", "scan_id"], "left").select(*rows.columns, "month")
            moved.write.partitionBy("month").parquet(f"{self.versions.path}/{run}/{name}")
            for folder in subfolders(self.spark, f"{self.versions.path}/{run}/{name}"):
                places.append((name, folder.removeprefix("month="), f"{run}/{name}/{folder}"))
        self.versions.publish(version + 1, [" ".join(place) for place in places])

    def contents(self, scans: DataFrame) -> DataFrame:
        """``table_name, month, rows_kept, rows_archived`` by the month in which the rows' scans started, null if not known.

        Rows are counted per scan before they meet the scans' times.
        """
        month = F.trunc(F.to_date("started"), "month").alias("month")
        months = scans.select("scan_id", month)
        parts = [
            rows.groupBy("scan_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(months, "scan_id", "left")
            .select(F.lit(name).alias("table_name"), "month", F.lit(is_kept).alias("is_kept"), "rows")
            for name in (FINDINGS, INSTANCES)
            for is_kept, rows in ((True, self.kept(name)), (False, self.archived(name)))
        ]
        counted = [F.sum(F.when(condition, F.col("rows")).otherwise(0)) for condition in (F.col("is_kept"), ~F.col("is_kept"))]
        return (
            reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "month")
            .agg(counted[0].alias("rows_kept"), counted[1].alias("rows_archived"))
        )


def _old_visits(wh: Warehouse, tables: dict[str, DataFrame], as_of, keep_days: float) -> DataFrame:
    """``asset_id, scan_id, month`` of the scans whose rows are to be archived."""
    as_of = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of or DEFAULT_AS_OF
    old = wh.scans.where(F.col("started") < as_of_literal(as_of - dt.timedelta(days=keep_days)))
    month = F.trunc(F.to_date("started"), "month").cast("string").alias("month")
    findings, instances = (rows.select("asset_id", "scan_id") for rows in tables.values())
    return (
        findings.unionByName(instances)
        .distinct()
        .join(old.select("scan_id", month), "scan_id")
        .join(FI.compared_scans(wh.asset_facts, findings), ["asset_id", "scan_id"], "left_anti")
    )


def archive_scan_history(spark: SparkSession, source: str, as_of=None, keep_days: float = KEEP_DAYS) -> DataFrame:
    """Archives old scans of a warehouse under the shared checkpoint folder and counts what stayed and what moved."""
    history, wh = ScanHistory(spark, run_folder(spark, "scan_history")), Warehouse(spark, source)
    history.archive(wh, as_of, keep_days)
    return history.contents(wh.scans)


# ---------------------------------------------------------------- result SQL
# DuckDB statement of what the job returns, over the tables as views.

ARCHIVE_SCAN_HISTORY_SQL = f"""
WITH previous AS (
  SELECT f.asset_id, max(f.scan_id) AS scan_id FROM {FINDINGS} f
  JOIN fact_asset a ON a.asset_id = f.asset_id AND f.scan_id < a.last_scan_id GROUP BY 1),
compared AS (SELECT * FROM previous UNION SELECT asset_id, last_scan_id FROM fact_asset WHERE last_scan_id IS NOT NULL),
every AS (
  SELECT '{FINDINGS}' AS table_name, asset_id, scan_id FROM {FINDINGS}
  UNION ALL SELECT '{INSTANCES}', asset_id, scan_id FROM {INSTANCES}),
flagged AS (
  SELECT e.table_name, CAST(date_trunc('month', s.started) AS DATE) AS month,
         coalesce(s.started < {Q.AS_OF} - INTERVAL {KEEP_DAYS} DAY, false) AND c.asset_id IS NULL AS is_archived
  FROM every e LEFT JOIN dim_scan s ON s.scan_id = e.scan_id
  LEFT JOIN compared c ON c.asset_id = e.asset_id AND c.scan_id = e.scan_id)
SELECT table_name, month, count_if(NOT is_archived) AS rows_kept, count_if(is_archived) AS rows_archived FROM flagged GROUP BY 1, 2
"""
