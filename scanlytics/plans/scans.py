"""Scan operations: durations, cadence, status mix, engine load and per-scan yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlytics.functions.time import as_of_literal, fractional_days, fractional_seconds
from scanlytics.operators import findings as FI
from scanlytics.operators import targets as T
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import sql_snippets as Q
from scanlytics.sources.tables import Warehouse

ANOMALY_MIN_SCANS = 5
ANOMALY_Z = 3.0


def finished_scan_durations(scans: DataFrame) -> DataFrame:
    return scans.where(F.col("started").isNotNull() & F.col("finished").isNotNull()).select(
        "scan_id", "site_id", fractional_seconds(F.col("started"), F.col("finished")).alias("duration_seconds")
    )


def lower_median_by(df: DataFrame, group: str, value: str, max_window_rows: int = T.MAX_WINDOW_ROWS) -> DataFrame:
    """Exact lower median of ``value`` per ``group``, without one task sorting a whole group.

    When the largest group holds at most ``max_window_rows`` rows, a plain
    rank within each group is used.  Otherwise the rows are range-partitioned on (group, value), so a group holding a
    third of all rows is spread over many ordered partitions.  Each row is
    ranked within its partition, partitions' counts per group give each
    partition's offset, and the row whose global rank is floor((n + 1) / 2)
    is the median.  Only the small (group, partition) count table is windowed
    per group.
    """
    if T.largest_group(df, [group]) <= max_window_rows:
        ranked = df.select(group, value).withColumn(
            "_rank", F.row_number().over(Window.partitionBy(group).orderBy(value))
        ).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(group)))
        return ranked.where(F.col("_rank") == F.floor((F.col("_n") + 1) / 2)).select(group, F.col(value).alias("median"))
    ordered = df.select(group, value).repartitionByRange(group, value).withColumn("_pid", F.spark_partition_id())
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(value)))
    counts = local.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(group)
    offsets = counts.select(
        group,
        "_pid",
        F.coalesce(F.sum("_c").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
        F.sum("_c").over(by_group).alias("_n"),
    )
    return (
        local.join(offsets, [group, "_pid"])
        .where(F.col("_off") + F.col("_local") == F.floor((F.col("_n") + 1) / 2))
        .select(group, F.col(value).alias("median"))
    )


def scan_duration_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per site: count, min, mean, lower median and max duration of finished scans.

    Count, min, mean and max are partial aggregates; the exact median comes
    from lower_median_by, which stays balanced when one site owns most scans.
    """
    wh = Warehouse(spark, source)
    durations = finished_scan_durations(wh.table("dim_scan", "scan_id", "site_id", "started", "finished"))
    stats = durations.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("scans"),
        F.min("duration_seconds").alias("min_seconds"),
        F.avg("duration_seconds").alias("avg_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )
    medians = lower_median_by(durations, "site_id", "duration_seconds")
    return stats.join(medians, "site_id").select(
        "site_id", "scans", "min_seconds", "avg_seconds", F.col("median").alias("median_seconds"), "max_seconds"
    )


def scan_status_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Per calendar month of start and status: scans and unfinished scans."""
    wh = Warehouse(spark, source)
    scans = wh.table("dim_scan", "started", "finished", "status_description")
    return scans.groupBy(F.to_date(F.date_trunc("month", "started")).alias("month"), "status_description").agg(
        F.count(F.lit(1)).alias("scans"), F.count_if(F.col("finished").isNull()).alias("unfinished")
    )


def site_scan_cadence(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Per site: scans, first and last start, mean gap between starts, days since the last start."""
    wh = Warehouse(spark, source)
    per_site = wh.table("dim_scan", "site_id", "started").groupBy("site_id").agg(
        F.count(F.lit(1)).alias("scans"), F.min("started").alias("first_start"), F.max("started").alias("last_start")
    )
    return per_site.select(
        "site_id",
        "scans",
        "first_start",
        "last_start",
        F.when(
            F.col("scans") > 1, fractional_days(F.col("first_start"), F.col("last_start")) / (F.col("scans") - 1)
        ).alias("mean_gap_days"),
        fractional_days(F.col("last_start"), as_of_literal(as_of)).alias("days_since_last_start"),
    )


def scan_finding_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per scan with findings: assets, findings and critical findings, with the scan's site and status."""
    wh = Warehouse(spark, source)
    critical = wh.by_catalogue(
        V.critical_vulnerabilities(wh.vulnerabilities).select("vulnerability_id", F.lit(True).alias("_crit"))
    )
    per_asset = (
        wh.findings.select(*FI.FINDING_KEYS)
        .distinct()
        .join(critical, "vulnerability_id", "left")
        .groupBy("scan_id", "asset_id")
        .agg(F.count(F.lit(1)).alias("_pairs"), F.count("_crit").alias("_critical"))
    )
    per_scan = per_asset.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("_pairs").cast("bigint").alias("findings"),
        F.sum("_critical").cast("bigint").alias("critical_findings"),
    )
    scans = wh.table("dim_scan", "scan_id", "site_id", "started", "status_description")
    return per_scan.join(scans, "scan_id", "left").select(
        "scan_id", "site_id", "started", "status_description", "assets", "findings", "critical_findings"
    )


def engine_workload(spark: SparkSession, source: str) -> DataFrame:
    """Per configured scan engine (NULL as its own row): sites, their scans and scanning hours."""
    wh = Warehouse(spark, source)
    sites = wh.table("dim_site", "site_id", "scan_engine_id", "scan_engine_name")
    per_engine = sites.groupBy("scan_engine_id").agg(
        F.max("scan_engine_name").alias("engine_name"), F.count(F.lit(1)).alias("sites")
    )
    scans = wh.table("dim_scan", "site_id", "started", "finished").join(
        sites.select("site_id", "scan_engine_id"), "site_id"
    )
    hours = F.when(
        F.col("started").isNotNull() & F.col("finished").isNotNull(),
        fractional_seconds(F.col("started"), F.col("finished")) / 3600.0,
    )
    scan_load = scans.groupBy("scan_engine_id").agg(
        F.count(F.lit(1)).alias("_scans"), F.sum(hours).alias("_hours")
    ).withColumnRenamed("scan_engine_id", "_engine")
    return per_engine.join(scan_load, per_engine["scan_engine_id"].eqNullSafe(scan_load["_engine"]), "left").select(
        "scan_engine_id",
        "engine_name",
        "sites",
        F.coalesce(F.col("_scans"), F.lit(0)).cast("bigint").alias("scans"),
        F.coalesce(F.col("_hours"), F.lit(0.0)).alias("scan_hours"),
    )


def site_scan_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Sites with targets but no scans ('never_scanned') and scanned sites without targets ('no_targets')."""
    wh = Warehouse(spark, source)
    targeted = wh.table("dim_site_target", "site_id").distinct().withColumn("_t", F.lit(True))
    scanned = wh.table("dim_scan", "site_id").distinct().withColumn("_s", F.lit(True))
    both = targeted.join(scanned, "site_id", "full")
    gap = F.when(F.col("_t") & F.col("_s").isNull(), "never_scanned").when(F.col("_s") & F.col("_t").isNull(), "no_targets")
    return (
        both.select("site_id", gap.alias("gap"))
        .where(F.col("gap").isNotNull())
        .join(wh.table("dim_site", "site_id", "name"), "site_id", "left")
        .select("site_id", "name", "gap")
    )


def scan_duration_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Finished scans whose duration lies more than three standard deviations from their site's mean."""
    wh = Warehouse(spark, source)
    durations = finished_scan_durations(wh.table("dim_scan", "scan_id", "site_id", "started", "finished"))
    stats = (
        durations.groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("duration_seconds").alias("site_mean_seconds"),
            F.stddev_pop("duration_seconds").alias("site_stddev_seconds"),
        )
        .where((F.col("_n") >= ANOMALY_MIN_SCANS) & (F.col("site_stddev_seconds") > 0))
    )
    z = (F.col("duration_seconds") - F.col("site_mean_seconds")) / F.col("site_stddev_seconds")
    return (
        durations.join(stats, "site_id")
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > ANOMALY_Z)
        .select("scan_id", "site_id", "duration_seconds", "site_mean_seconds", "site_stddev_seconds", "z")
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each job returns, over the tables as views.

_DURATIONS = """
SELECT scan_id, site_id, (epoch_us(finished) - epoch_us(started)) / 1000000.0 AS duration_seconds
FROM dim_scan WHERE started IS NOT NULL AND finished IS NOT NULL
"""
SCAN_DURATION_STATS_SQL = f"""
WITH d AS ({_DURATIONS}),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY duration_seconds) AS pos,
             count(*) OVER (PARTITION BY site_id) AS n FROM d)
SELECT site_id, count(*) AS scans, min(duration_seconds) AS min_seconds, avg(duration_seconds) AS avg_seconds,
       max(duration_seconds) FILTER (WHERE pos = (n + 1) // 2) AS median_seconds, max(duration_seconds) AS max_seconds
FROM r GROUP BY site_id
"""
SCAN_STATUS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', started) AS DATE) AS month, status_description, count(*) AS scans,
       count(*) FILTER (WHERE finished IS NULL) AS unfinished
FROM dim_scan GROUP BY 1, 2
"""
SITE_SCAN_CADENCE_SQL = f"""
SELECT site_id, count(*) AS scans, min(started) AS first_start, max(started) AS last_start,
       CASE WHEN count(*) > 1 THEN {Q.fractional_days("min(started)", "max(started)")} / (count(*) - 1) END AS mean_gap_days,
       {Q.fractional_days("max(started)", Q.AS_OF)} AS days_since_last_start
FROM dim_scan GROUP BY site_id
"""
SCAN_FINDING_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT asset_id, scan_id, vulnerability_id FROM fact_asset_scan_vulnerability_finding),
crit AS ({Q.CRITICAL})
SELECT d.scan_id, s.site_id, s.started, s.status_description, count(DISTINCT d.asset_id) AS assets,
       count(*) AS findings, count(k.vulnerability_id) AS critical_findings
FROM d LEFT JOIN crit k ON k.vulnerability_id = d.vulnerability_id LEFT JOIN dim_scan s ON s.scan_id = d.scan_id
GROUP BY 1, 2, 3, 4
"""
ENGINE_WORKLOAD_SQL = """
WITH e AS (SELECT scan_engine_id, max(scan_engine_name) AS engine_name, count(*) AS sites FROM dim_site GROUP BY 1),
l AS (SELECT st.scan_engine_id, count(*) AS scans,
             sum(CASE WHEN s.finished IS NOT NULL THEN (epoch_us(s.finished) - epoch_us(s.started)) / 3600000000.0 END) AS hours
      FROM dim_scan s JOIN dim_site st ON st.site_id = s.site_id GROUP BY 1)
SELECT e.scan_engine_id, e.engine_name, e.sites, CAST(coalesce(l.scans, 0) AS BIGINT) AS scans,
       CAST(coalesce(l.hours, 0) AS DOUBLE) AS scan_hours
FROM e LEFT JOIN l ON e.scan_engine_id IS NOT DISTINCT FROM l.scan_engine_id
"""
SITE_SCAN_GAPS_SQL = """
WITH t AS (SELECT DISTINCT site_id FROM dim_site_target), s AS (SELECT DISTINCT site_id FROM dim_scan),
g AS (SELECT site_id, 'never_scanned' AS gap FROM t WHERE site_id NOT IN (SELECT site_id FROM s)
      UNION ALL SELECT site_id, 'no_targets' FROM s WHERE site_id NOT IN (SELECT site_id FROM t))
SELECT g.site_id, d.name, g.gap FROM g LEFT JOIN dim_site d ON d.site_id = g.site_id
"""
SCAN_DURATION_ANOMALIES_SQL = f"""
WITH d AS ({_DURATIONS}),
st AS (SELECT site_id, avg(duration_seconds) AS m, stddev_pop(duration_seconds) AS sd FROM d GROUP BY site_id
       HAVING count(*) >= 5 AND stddev_pop(duration_seconds) > 0)
SELECT d.scan_id, d.site_id, d.duration_seconds, st.m AS site_mean_seconds, st.sd AS site_stddev_seconds,
       (d.duration_seconds - st.m) / st.sd AS z
FROM d JOIN st ON st.site_id = d.site_id WHERE abs((d.duration_seconds - st.m) / st.sd) > 3
"""
