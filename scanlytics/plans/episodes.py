"""Findings as episodes: when a vulnerability appeared on an asset, when it was fixed and whether it came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlytics.functions.time import floor_days
from scanlytics.operators import findings as FI
from scanlytics.plans.history import SEVERITY_NAMES
from scanlytics.sources.tables import Warehouse


def _episodes(wh: Warehouse) -> DataFrame:
    return FI.finding_episodes(wh.asset_facts, wh.findings, wh.scans)


def _by_severity(wh: Warehouse, episodes: DataFrame) -> DataFrame:
    """Adds the severity of the episode's vulnerability, 'other' for any unusual one."""
    severity = wh.by_catalogue(wh.table("dim_vulnerability", "vulnerability_id", "severity"))
    bucket = F.when(F.col("severity").isin(*SEVERITY_NAMES), F.col("severity")).otherwise("other")
    return episodes.join(severity, "vulnerability_id", "left").withColumn("severity", bucket)


def finding_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Every run of consecutive scans of an asset that found a vulnerability, and the scan that no longer did."""
    return _episodes(Warehouse(spark, source)).drop("last_seen")


def remediation_survival(spark: SparkSession, source: str) -> DataFrame:
    """Per severity, the share of findings still unfixed after each number of days.

    An open episode counts as long as it has been seen, so findings that nobody has fixed yet
    hold the share up instead of being left out (a product-limit estimate).  Episodes
    are first counted by length, so the running sums see one row per severity and day.
    """
    wh = Warehouse(spark, source)
    is_closed = F.col("status") == "closed"
    days = floor_days(F.col("opened"), F.when(is_closed, F.col("closed")).otherwise(F.col("last_seen")))
    lengths = (
        _by_severity(wh, _episodes(wh).select("vulnerability_id", days.alias("days"), is_closed.alias("is_closed")))
        .where("days >= 0")
        .groupBy("severity", "days")
        .agg(F.count(F.lit(1)).alias("episodes"), F.count_if("is_closed").alias("fixed"))
    )
    longer = Window.partitionBy("severity").orderBy(F.col("days").desc())
    shorter = Window.partitionBy("severity").orderBy("days")
    return (
        lengths.withColumn("at_risk", F.sum("episodes").over(longer))
        .where("fixed > 0")
        .withColumn("share_open", F.product(1 - F.col("fixed") / F.col("at_risk")).over(shorter))
        .select("severity", "days", "at_risk", "fixed", "share_open")
    )


def weekly_exposure_flow(spark: SparkSession, source: str) -> DataFrame:
    """Per week and severity: findings open at its start, opened, reopened and fixed in it, and open at its end.

    Weeks begin on Monday; weeks without a change have a row too.
    """
    wh = Warehouse(spark, source)
    counted = _episodes(wh).where("opened is not null and (status != 'closed' or closed is not null)")

    def week(time: str):
        return F.trunc(F.to_date(time), "week").alias("week")

    changes = F.array(
        F.struct(week("opened"), F.lit(1).alias("opened"), (F.col("episode") > 1).cast("int").alias("reopened"), F.lit(0).alias("closed")),
        F.struct(week("closed"), F.lit(0).alias("opened"), F.lit(0).alias("reopened"), F.lit(1).alias("closed")),
    )
    flows = (
        _by_severity(wh, counted)
        .select("severity", F.explode(changes).alias("change"))
        .select("severity", "change.*")
        .where("week is not null")
        .groupBy("severity", "week")
        .agg(*[F.sum(name).alias(name) for name in ("opened", "reopened", "closed")])
    )
    every_week = F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week")
    calendar = (
        flows.agg(F.min("week").alias("first"), F.max("week").alias("last"), F.collect_set("severity").alias("severities"))
        .select(F.explode("severities").alias("severity"), "first", "last")
        .select("severity", every_week)
    )
    so_far = Window.partitionBy("severity").orderBy("week")
    return (
        calendar.join(flows, ["severity", "week"], "left")
        .fillna(0, ["opened", "reopened", "closed"])
        .withColumn("open_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))
        .select(
            "week",
            "severity",
            (F.col("open_end") - F.col("opened") + F.col("closed")).alias("open_start"),
            "opened",
            "reopened",
            "closed",
            "open_end",
        )
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each job returns, over the tables as views.

_EPISODES = """
visits AS (
  SELECT asset_id, scan_id FROM fact_asset_scan_vulnerability_finding
  UNION SELECT asset_id, last_scan_id FROM fact_asset WHERE last_scan_id IS NOT NULL),
calendar AS (
  SELECT v.asset_id, v.scan_id, a.last_scan_id,
         count(*) OVER (PARTITION BY v.asset_id ORDER BY coalesce(v.scan_id = a.last_scan_id, false), v.scan_id) AS place
  FROM visits v LEFT JOIN fact_asset a ON a.asset_id = v.asset_id),
seen AS (
  SELECT DISTINCT f.asset_id, f.vulnerability_id, c.place
  FROM fact_asset_scan_vulnerability_finding f JOIN calendar c ON c.asset_id = f.asset_id AND c.scan_id = f.scan_id),
starts AS (
  SELECT s.* FROM seen s WHERE NOT EXISTS (
    SELECT 1 FROM seen p WHERE p.asset_id = s.asset_id AND p.vulnerability_id = s.vulnerability_id AND p.place = s.place - 1)),
ends AS (
  SELECT s.* FROM seen s WHERE NOT EXISTS (
    SELECT 1 FROM seen p WHERE p.asset_id = s.asset_id AND p.vulnerability_id = s.vulnerability_id AND p.place = s.place + 1)),
runs AS (
  SELECT s.asset_id, s.vulnerability_id, s.place AS first, min(e.place) AS last,
         row_number() OVER (PARTITION BY s.asset_id, s.vulnerability_id ORDER BY s.place) AS episode
  FROM starts s JOIN ends e ON e.asset_id = s.asset_id AND e.vulnerability_id = s.vulnerability_id AND e.place >= s.place
  GROUP BY 1, 2, 3),
episodes AS (
  SELECT r.asset_id, r.vulnerability_id, r.episode, f.scan_id AS from_scan_id, t.scan_id AS to_scan_id,
         r.last - r.first + 1 AS scans, n.scan_id AS closed_scan_id,
         fs.started AS opened, ns.started AS closed,
         CASE WHEN n.scan_id IS NOT NULL THEN 'closed' WHEN t.scan_id = t.last_scan_id THEN 'open' ELSE 'unknown' END AS status,
         ts.started AS last_seen
  FROM runs r
  JOIN calendar f ON f.asset_id = r.asset_id AND f.place = r.first
  JOIN calendar t ON t.asset_id = r.asset_id AND t.place = r.last
  LEFT JOIN calendar n ON n.asset_id = r.asset_id AND n.place = r.last + 1
  LEFT JOIN dim_scan fs ON fs.scan_id = f.scan_id
  LEFT JOIN dim_scan ts ON ts.scan_id = t.scan_id
  LEFT JOIN dim_scan ns ON ns.scan_id = n.scan_id),
bucketed AS (
  SELECT e.*, CASE WHEN v.severity IN ('Critical', 'Severe', 'Moderate') THEN v.severity ELSE 'other' END AS severity
  FROM episodes e LEFT JOIN dim_vulnerability v ON v.vulnerability_id = e.vulnerability_id)
"""

FINDING_EPISODES_SQL = f"WITH {_EPISODES} SELECT * EXCLUDE (last_seen) FROM episodes"

REMEDIATION_SURVIVAL_SQL = f"""
WITH {_EPISODES},
lengths AS (
  SELECT severity, status, floor((epoch_us(CASE WHEN status = 'closed' THEN closed ELSE last_seen END) - epoch_us(opened)) / 86400000000.0) AS days
  FROM bucketed),
points AS (
  SELECT c.severity, c.days, count(*) AS fixed,
         (SELECT count(*) FROM lengths l WHERE l.severity = c.severity AND l.days >= c.days) AS at_risk
  FROM lengths c WHERE c.status = 'closed' AND c.days >= 0 GROUP BY 1, 2)
SELECT severity, CAST(days AS BIGINT) AS days, at_risk, fixed,
       (SELECT product(1 - q.fixed / q.at_risk) FROM points q WHERE q.severity = p.severity AND q.days <= p.days) AS share_open
FROM points p
"""

WEEKLY_EXPOSURE_FLOW_SQL = f"""
WITH {_EPISODES},
counted AS (
  SELECT severity, episode, CAST(date_trunc('week', opened) AS DATE) AS o, CAST(date_trunc('week', closed) AS DATE) AS c
  FROM bucketed WHERE opened IS NOT NULL AND (status <> 'closed' OR closed IS NOT NULL)),
weeks AS (
  SELECT CAST(unnest(generate_series(least(min(o), min(c)), greatest(max(o), max(c)), INTERVAL 7 DAY)) AS DATE) AS week FROM counted)
SELECT week, severity, count_if(o < week) - count_if(coalesce(c < week, false)) AS open_start,
       count_if(o = week) AS opened, count_if(o = week AND episode > 1) AS reopened, count_if(coalesce(c = week, false)) AS closed,
       count_if(o <= week) - count_if(coalesce(c <= week, false)) AS open_end
FROM weeks, counted GROUP BY week, severity
"""
