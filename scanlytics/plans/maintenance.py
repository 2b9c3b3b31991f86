"""Jobs that keep stored tables current: snapshots, the current-findings table, report refreshes, exports, loads.

Each writer is safe to stop and run again: outputs are replaced by key,
partition or folder, never appended, so a rerun gives the same tables.
The jobs taking only ``(spark, source)`` write into a new folder under the
shared checkpoint folder (``spark.checkpoint.dir``) on every run and return
what they stored; callers that keep tables across runs call the writers
with their own paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.functions.time import DEFAULT_AS_OF
from scanlytics.operators import findings as FI
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import reports as R
from scanlytics.plans import sql_snippets as Q
from scanlytics.session import run_folder
from scanlytics.sources.store import AssetKeyedStore
from scanlytics.sources.tables import TABLE_COLUMNS, WAREHOUSE_SCHEMAS, Warehouse

# ------------------------------------------------------------------ snapshots


def _as_of(as_of) -> dt.datetime:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of


def write_current_findings_snapshot(spark: SparkSession, source: str, target: str, as_of=None) -> DataFrame:
    """Writes today's current findings under ``snapshot_date`` = the date of ``as_of``.

    The table is partitioned by snapshot_date and written with dynamic
    partition overwrite: a rerun for a date replaces that date only.
    Returns the stored rows of that date.
    """
    day = _as_of(as_of).date()
    wh = Warehouse(spark, source)
    rows = FI.current_findings(wh.asset_facts, wh.findings).select(
        F.lit(day).alias("snapshot_date"), "asset_id", "vulnerability_id", "scan_id"
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(target)
    stored = spark.read.parquet(target).where(F.col("snapshot_date") == F.lit(day))
    return stored.select("snapshot_date", "asset_id", "vulnerability_id", "scan_id")


def snapshot_current_findings(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Dated snapshot of current findings, stored in the shared checkpoint folder."""
    target = run_folder(spark, "current_findings_snapshots")
    return write_current_findings_snapshot(spark, source, target, as_of)


# ------------------------------------------------------- current-findings table

CURRENT_SCHEMA_COLUMNS = ("asset_id", "vulnerability_id", "scan_id")


def merge_current_findings(spark: SparkSession, store: AssetKeyedStore, asset_facts: DataFrame, batch: DataFrame) -> None:
    """Applies a batch of finding rows to the stored findings.

    Affected assets are those in the batch and those with stored rows of a scan
    before their last one.  For them the table keeps the rows of the last scan
    and of later ones, once each: findings may arrive before ``fact_asset``
    names their scan, and wait in the table until it does.  Rows of superseded
    scans go.  Batches may arrive in any split and order, and applying one
    twice changes nothing.  ``stored_current_findings`` reads what is current.
    """
    last = FI.last_scans(asset_facts)
    stored = store.read()
    batch = batch.select(*CURRENT_SCHEMA_COLUMNS)
    stale = (
        stored.join(last, "asset_id", "left")
        .where(F.col("scan_id") < F.col("last_scan_id"))
        .select("asset_id")
    )
    affected = batch.select("asset_id").unionByName(stale).distinct()
    candidates = stored.join(affected, "asset_id", "left_semi").unionByName(batch)
    fresh = (
        candidates.join(last, "asset_id", "left")
        .where(F.col("last_scan_id").isNull() | (F.col("scan_id") >= F.col("last_scan_id")))
        .select(*CURRENT_SCHEMA_COLUMNS)
        .distinct()
    )
    store.replace(affected, fresh)


def stored_current_findings(store: AssetKeyedStore, asset_facts: DataFrame) -> DataFrame:
    """The stored findings of each asset's last scan."""
    return FI.current_findings(asset_facts, store.read())


def current_findings_store(spark: SparkSession, path: str) -> AssetKeyedStore:
    schema = spark.createDataFrame([], "asset_id BIGINT, vulnerability_id BIGINT, scan_id BIGINT")
    return AssetKeyedStore(spark, path, schema)


def upsert_current_findings(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merges the warehouse's finding rows into a persistent current-findings table and returns it."""
    target = target or run_folder(spark, "current_findings_table")
    wh = Warehouse(spark, source)
    store = current_findings_store(spark, target)
    merge_current_findings(spark, store, wh.asset_facts, wh.findings)
    return stored_current_findings(store, wh.asset_facts)


# ------------------------------------------------------------ report refreshes


class AssetSubset(Warehouse):
    """A warehouse whose asset-keyed tables hold only the given assets."""

    def __init__(self, base: Warehouse, assets: DataFrame):
        super().__init__(base.spark, base.source)
        self._assets = assets.select("asset_id").distinct()

    def table(self, name: str, *columns: str) -> DataFrame:
        df = super().table(name, *columns)
        if "asset_id" in TABLE_COLUMNS[name] and "asset_id" in df.columns:
            df = df.join(self._assets, "asset_id", "left_semi")
        return df


def _row_hash(*cols: Column) -> Column:
    """Hash of a row's values.  The hash function passes over nulls, so where they are is hashed too."""
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def _per_asset(df: DataFrame, name: str, *cols: str) -> DataFrame:
    """Order-independent fingerprint of an asset's rows: row count and sum of row hashes."""
    return df.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias(f"{name}_n"), F.sum(_row_hash(*[F.col(c) for c in cols]).cast("decimal(38,0)")).alias(f"{name}_h")
    )


VULNERABILITY_HASHED = ("vulnerability_id", "title", "severity", "riskscore", "cvss_score", "solution_id", "summary_text")


def asset_fingerprints(wh: Warehouse, as_of, with_evidence: bool) -> DataFrame:
    """One fingerprint per asset of every input row its report rows depend on.

    Catalogue and fix rows enter through a per-vulnerability hash carried by
    each current finding, so changing a vulnerability's text re-fingerprints
    exactly the assets that currently have it.
    """
    vuln_hash = (
        wh.vulnerabilities.join(V.solution_text(wh.solutions), "vulnerability_id", "left")
        .select("vulnerability_id", _row_hash(*[F.col(c) for c in VULNERABILITY_HASHED]).alias("_vh"))
    )
    facts = wh.asset_facts
    current = FI.current_findings(facts, wh.findings).join(vuln_hash, "vulnerability_id", "left")
    scan_finish = facts.select("asset_id", "last_scan_id").join(
        wh.table("dim_scan", "scan_id", "finished"), F.col("last_scan_id") == F.col("scan_id"), "left"
    )
    parts = [
        _per_asset(wh.assets, "a", *TABLE_COLUMNS["dim_asset"]),
        _per_asset(facts, "f", *TABLE_COLUMNS["fact_asset"]),
        _per_asset(wh.memberships.join(wh.groups, "asset_group_id", "left"), "m", "asset_group_id", "name"),
        _per_asset(current, "c", "vulnerability_id", "scan_id", "_vh"),
        _per_asset(wh.ages, "g", *TABLE_COLUMNS["fact_asset_vulnerability_age"]),
        _per_asset(scan_finish, "s", "last_scan_id", "finished"),
    ]
    if with_evidence:
        evidence = FI.current_evidence(wh.instances, FI.current_findings(facts, wh.findings))
        parts.append(_per_asset(evidence, "e", *TABLE_COLUMNS["fact_asset_scan_vulnerability_instance"]))
    ids = parts[0].select("asset_id")
    for p in parts[1:]:
        ids = ids.unionByName(p.select("asset_id"))
    out = ids.distinct()
    for p in parts:
        out = out.join(p, "asset_id", "left")
    stamp = str(_as_of(as_of))
    value_cols = [c for c in out.columns if c != "asset_id"]
    return out.select(
        "asset_id",
        F.sha2(F.concat_ws("|", F.lit(stamp), *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in value_cols]), 256)
        .alias("fingerprint"),
    )


def _refresh(spark, source, target, as_of, report_fn, with_evidence) -> DataFrame:
    """Recomputes the stored report for assets whose fingerprint changed, and returns the stored report.

    The fingerprints are stored last: if a run stops before that, the next
    run still sees the assets as changed and recomputes them.
    """
    wh = Warehouse(spark, source)
    new_prints = asset_fingerprints(wh, as_of, with_evidence).checkpoint()
    prints_path = f"{target.rstrip('/')}_fingerprints"
    prints = AssetKeyedStore(spark, prints_path, new_prints)
    old = prints.read().withColumnRenamed("fingerprint", "_old")
    changed = (
        new_prints.join(old, "asset_id", "full")
        .where(~F.col("fingerprint").eqNullSafe(F.col("_old")))
        .select("asset_id")
        .checkpoint()
    )
    rows = report_fn(AssetSubset(wh, changed), as_of)
    store = AssetKeyedStore(spark, target, rows)
    store.replace(changed, rows)
    prints.replace(changed, new_prints)
    return store.read()


def refresh_finding_details(spark: SparkSession, source: str, target: str, as_of=None) -> DataFrame:
    return _refresh(spark, source, target, as_of, R.finding_details_report, with_evidence=False)


def refresh_critical_categories(spark: SparkSession, source: str, target: str, as_of=None) -> DataFrame:
    return _refresh(spark, source, target, as_of, R.critical_category_report, with_evidence=True)


def incremental_finding_details_refresh(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Refreshes the stored finding-details report in the shared checkpoint folder and returns it."""
    target = run_folder(spark, "finding_details_store")
    return refresh_finding_details(spark, source, target, as_of)


def incremental_critical_category_refresh(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Refreshes the stored critical-categories report in the shared checkpoint folder and returns it."""
    target = run_folder(spark, "critical_category_store")
    return refresh_critical_categories(spark, source, target, as_of)


# ------------------------------------------------------------------ exports


def site_folder(site: Column) -> Column:
    """Folder name of a site: characters other than letters, digits, '-' and '_' become '_'; NULL is '_none'."""
    return F.coalesce(F.regexp_replace(site, r"[^A-Za-z0-9_-]", "_"), F.lit("_none"))


def export_finding_details_by_site(spark: SparkSession, source: str, target: str, as_of=None) -> DataFrame:
    """Writes the finding-details report as CSV, one folder per site, rows in report order.

    The rows are range-partitioned on (folder, report order) and sorted within
    partitions, so each file holds a sorted run and no single task sorts the
    whole report.  The whole export folder is replaced on every run.
    Returns the written rows read back, with their folder.
    """
    rows = R.finding_details_report(Warehouse(spark, source), as_of).withColumn("folder", site_folder(F.col("site")))
    order = [F.col("folder")] + [F.col(c).asc_nulls_last() for c in R.FINDING_DETAILS_ORDER]
    labelled = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "folder", *[F.col(c).alias(label) for c, label in R.FINDING_DETAILS_LABELS]
    )
    (
        labelled.write.mode("overwrite")
        .partitionBy("folder")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(target)
    )
    return read_site_exports(spark, target)


def read_site_exports(spark: SparkSession, target: str) -> DataFrame:
    """Reads an export back: the display-labelled rows with their folder."""
    schema = ", ".join(
        f"`{label}` {t}"
        for label, t in zip(
            [label for _, label in R.FINDING_DETAILS_LABELS],
            ["STRING"] * 7 + ["BIGINT", "DATE", "STRING", "BIGINT", "STRING", "STRING", "BIGINT", "STRING", "DOUBLE", "STRING", "BIGINT", "BIGINT", "BIGINT"],
        )
    )
    back = (
        spark.read.schema(schema + ", folder STRING")
        .option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(target)
    )
    return back.select(
        "folder",
        F.col("`IP Address`").alias("ip_address"),
        F.col("Site").alias("site"),
        F.col("AssetID").alias("asset_id"),
        F.col("ScanID").alias("scan_id"),
        F.col("VulnID").alias("vulnerability_id"),
        F.col("`Vuln Description`").alias("title"),
    )


def export_reports_by_site(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Exports the finding-details report per site into the shared checkpoint folder and reads it back."""
    return export_finding_details_by_site(spark, source, run_folder(spark, "site_exports"), as_of)


# ------------------------------------------------------------------- loading

# Columns that must hold a value; rows missing one are quarantined.
REQUIRED_COLUMNS = {
    "dim_asset": ("asset_id",),
    "fact_asset": ("asset_id",),
    "dim_asset_group": ("asset_group_id",),
    "dim_asset_group_asset": ("asset_group_id", "asset_id"),
    "dim_vulnerability": ("title", "vulnerability_id"),
    "dim_solution": ("solution_id", "vulnerability_id"),
    "dim_site": ("site_id",),
    "dim_scan": ("scan_id", "site_id", "started", "status_description", "status_id"),
    "dim_site_target": ("site_id", "target", "type"),
    "fact_asset_scan_vulnerability_finding": ("asset_id", "scan_id", "vulnerability_id"),
    "fact_asset_scan_vulnerability_instance": ("asset_id", "port", "scan_id", "vulnerability_id"),
    "fact_asset_vulnerability_age": ("age_in_days", "asset_id", "first_discovered", "vulnerability_id"),
}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def validated_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Reads one table and checks every declared column's presence and type before anything is written."""
    declared = spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]).schema
    df = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(f"{name}.{field.name}: {found[field.name].simpleString()} != {field.dataType.simpleString()}")
    return df.select(*declared.fieldNames())


def load_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Validates and writes the twelve tables; rejected rows go to each table's quarantine folder.

    Every table is checked before any is written.  Each output folder is
    overwritten, so a rerun after a stop replaces rather than doubles.
    Returns one summary row per table, counted from the written folders.
    """
    tables = {name: validated_table(spark, source, name) for name in WAREHOUSE_SCHEMAS}
    summaries = []
    for name, df in tables.items():
        missing = F.lit(False)
        for column in REQUIRED_COLUMNS[name]:
            missing = missing | F.col(column).isNull()
        flagged = df.withColumn("_rejected", missing)
        flagged.where(~F.col("_rejected")).drop("_rejected").write.mode("overwrite").parquet(f"{target}/tables/{name}")
        flagged.where(F.col("_rejected")).drop("_rejected").write.mode("overwrite").parquet(f"{target}/quarantine/{name}")
        written = spark.read.parquet(f"{target}/tables/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
        rejected = spark.read.parquet(f"{target}/quarantine/{name}").agg(F.count(F.lit(1)).alias("rows_rejected"))
        summaries.append(
            written.withColumn("table_name", F.lit(name))
            .join(rejected.withColumn("table_name", F.lit(name)), "table_name")
            .select(
                "table_name",
                (F.col("rows_written") + F.col("rows_rejected")).alias("rows_read"),
                "rows_rejected",
                "rows_written",
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def load_warehouse_tables(spark: SparkSession, source: str) -> DataFrame:
    """Loads the warehouse tables into the shared checkpoint folder and returns the load summary."""
    return load_tables(spark, source, run_folder(spark, "warehouse"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each stored table holds after a run, over the tables as views.

SNAPSHOT_CURRENT_FINDINGS_SQL = f"""
SELECT CAST({Q.AS_OF} AS DATE) AS snapshot_date, asset_id, vulnerability_id, scan_id FROM ({Q.CURRENT})
"""
UPSERT_CURRENT_FINDINGS_SQL = Q.CURRENT
INCREMENTAL_FINDING_DETAILS_REFRESH_SQL = R.FINDING_DETAILS_REPORT_SQL
INCREMENTAL_CRITICAL_CATEGORY_REFRESH_SQL = R.CRITICAL_CATEGORY_REPORT_SQL
EXPORT_REPORTS_BY_SITE_SQL = f"""
SELECT coalesce(regexp_replace(site, '[^A-Za-z0-9_-]', '_', 'g'), '_none') AS folder,
       ip_address, site, asset_id, scan_id, vulnerability_id, title
FROM ({R.FINDING_DETAILS_REPORT_SQL})
"""
LOAD_WAREHOUSE_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in cols)}) AS rows_rejected,
       count(*) FILTER (WHERE NOT ({" OR ".join(f"{c} IS NULL" for c in cols)})) AS rows_written
FROM {name}"""
    for name, cols in REQUIRED_COLUMNS.items()
)
