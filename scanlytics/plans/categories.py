"""The critical-categories report over time, and the wordings that its text rules miss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlytics.functions.time import DEFAULT_AS_OF, as_of_literal
from scanlytics.operators import assets as A
from scanlytics.operators import findings as FI
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import sql_snippets as Q
from scanlytics.plans.reports import CATEGORY_LISTS, CATEGORY_TOTALS
from scanlytics.sources.tables import Warehouse

# Each category with the column that its list in the report shows.
CATEGORY_VALUES = tuple((category, value) for (_, category), (_, value) in zip(CATEGORY_TOTALS, CATEGORY_LISTS, strict=True))


def _category_issue(category: str, value: str) -> Column:
    """What is wrong with an evidence row in one category, null if nothing is."""
    counted = F.coalesce(F.col("category") == category, F.lit(False))
    read_by_list = F.col("proof" if category in V.PRODUCTS else "title")
    return F.when(
        counted != F.col(value).isNotNull(),
        F.struct(
            F.when(counted, "not_listed").otherwise("not_counted").alias("issue"),
            F.lit(category).alias("category"),
            F.when(counted, read_by_list).otherwise(F.col("title")).alias("wording"),
        ),
    )


def critical_category_blind_spots(spark: SparkSession, source: str) -> DataFrame:
    """Current critical evidence that the report counts but does not list, or lists but does not count, by wording.

    ``wording`` is the text that the failing rule read, its numbers written as '#', so that one row stands for all
    versions and paths of a message.  Rules are applied where evidence is read, so only the texts of failing rows are
    shuffled; rows are counted per asset first, so a wording shared by a third of all evidence stays spread.
    """
    wh = Warehouse(spark, source)
    critical = V.critical_vulnerabilities(wh.vulnerabilities)
    rules = V.vulnerability_categories(critical).join(critical.select("vulnerability_id", "title"), "vulnerability_id")
    issues = F.array_compact(F.array(*[_category_issue(category, value) for category, value in CATEGORY_VALUES]))
    failing = (
        wh.instances.join(wh.by_catalogue(rules), "vulnerability_id")
        .select(*FI.FINDING_KEYS, "title", "category", "ms_patch", "sun_patch", "proof", *V.version_columns(F.col("proof")))
        .select(*FI.FINDING_KEYS, F.explode(issues).alias("found"))
        .select(*FI.FINDING_KEYS, "found.issue", "found.category", F.regexp_replace("found.wording", "[0-9]+", "#").alias("wording"))
    )
    key = ["issue", "category", "wording"]
    return (
        FI.current_evidence(failing, FI.current_findings(wh.asset_facts, wh.findings))
        .groupBy(*key, "asset_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(*key)
        .agg(F.sum("rows").alias("evidence"), F.count(F.lit(1)).alias("assets"))
    )


def month_starts(after: dt.datetime, before: dt.datetime) -> list[dt.datetime]:
    """The starts of calendar months strictly between two times."""
    months = range(12 * after.year + after.month, 12 * before.year + before.month)
    starts = [dt.datetime(month // 12, month % 12 + 1, 1) for month in months]
    return [start for start in starts if start < before]


def critical_category_history(spark: SparkSession, source: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per month start, and at ``as_of``: each group's critical evidence by software family, from the scans known by then.

    An asset is represented by the last of its scans that had started.  A scan therefore stands for its asset from
    its start until a later one starts: its evidence is added at the first date after the one and taken off at
    the first date after the other, and a running sum over the dates gives the totals.  No asset's evidence is repeated
    for every month.  Groups and the vulnerability catalogue are those of today.
    """
    wh = Warehouse(spark, source)
    end = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of or DEFAULT_AS_OF
    earliest = wh.scans.agg(F.min("started")).first()[0]
    dates = [*(month_starts(earliest, end) if earliest else []), end]

    def first_date_after(time: str) -> Column:
        month = F.add_months(F.trunc(F.to_date(time), "month"), 1).cast("timestamp_ntz")
        return F.when(month < as_of_literal(end), month).when(F.col(time) < as_of_literal(end), as_of_literal(end))

    timed = FI.last_scans(wh.asset_facts).join(wh.scans.select(F.col("scan_id").alias("last_scan_id")), "last_scan_id", "left_semi")
    standing = (
        FI.scan_calendar(wh.asset_facts, wh.findings, wh.scans)
        .join(timed, "asset_id", "left_semi")
        .withColumn("replaced", F.min("started").over(FI.later_scans()))
        .select("asset_id", "scan_id", first_date_after("started").alias("since"), first_date_after("replaced").alias("until"))
        .where("since < until or (since is not null and until is null)")
    )
    families = V.vulnerability_categories(V.critical_vulnerabilities(wh.vulnerabilities)).select("vulnerability_id", "category")
    evidence = (
        FI.current_evidence(
            wh.instances.join(wh.by_catalogue(families.where("category is not null")), "vulnerability_id").select(*FI.FINDING_KEYS, "category"),
            wh.findings,
        )
        .groupBy("asset_id", "scan_id", "category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    change = F.array(
        F.struct(F.col("since").alias("report_date"), F.col("rows").alias("total"), F.lit(1).alias("assets")),
        F.struct(F.col("until").alias("report_date"), (-F.col("rows")).alias("total"), F.lit(-1).alias("assets")),
    )
    members = A.asset_memberships(wh.assets, wh.memberships, wh.groups).select("asset_id", "asset_group").distinct()
    changes = (
        evidence.join(standing, ["asset_id", "scan_id"])
        .join(members, "asset_id")
        .select("asset_group", "category", F.explode(change).alias("change"))
        .where("change.report_date is not null")
        .groupBy("asset_group", "category", "change.report_date")
        .agg(F.sum("change.total").alias("total"), F.sum("change.assets").alias("assets"))
    )
    # one row for each date, also where nothing changed
    by_date = F.map_from_entries(F.collect_list(F.struct("report_date", F.struct("total", "assets"))))
    every_date = F.explode(F.array(*[as_of_literal(date) for date in dates])).alias("report_date")
    so_far = Window.partitionBy("asset_group", "category").orderBy("report_date")
    return (
        changes.groupBy("asset_group", "category")
        .agg(by_date.alias("by_date"))
        .select("asset_group", "category", "by_date", every_date)
        .withColumn("change", F.col("by_date")[F.col("report_date")])
        .select(
            "report_date",
            "asset_group",
            "category",
            F.coalesce(F.sum("change.total").over(so_far), F.lit(0)).alias("total"),
            F.coalesce(F.sum("change.assets").over(so_far), F.lit(0)).alias("assets"),
        )
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each job returns, over the tables as views.


def _issues(category: str, value: str) -> str:
    text = "proof" if category in V.PRODUCTS else "title"
    return f"""
  SELECT 'not_listed' AS issue, '{category}' AS category, {text} AS wording, asset_id FROM ev WHERE category = '{category}' AND {value} IS NULL
  UNION ALL
  SELECT 'not_counted', '{category}', title, asset_id FROM ev WHERE category IS DISTINCT FROM '{category}' AND {value} IS NOT NULL"""


CRITICAL_CATEGORY_BLIND_SPOTS_SQL = f"""
WITH cur AS ({Q.CURRENT}), crit AS ({Q.CRITICAL}),
ev AS (
  SELECT i.asset_id, i.proof, crit.title, vc.category, vc.ms_patch, vc.sun_patch, {Q.VERSION_COLUMNS}
  FROM fact_asset_scan_vulnerability_instance i
  JOIN cur c ON c.asset_id = i.asset_id AND c.scan_id = i.scan_id AND c.vulnerability_id = i.vulnerability_id
  JOIN crit ON crit.vulnerability_id = i.vulnerability_id
  JOIN ({Q.VULNERABILITY_CATEGORIES}) vc ON vc.vulnerability_id = i.vulnerability_id),
found AS ({" UNION ALL ".join(_issues(category, value) for category, value in CATEGORY_VALUES)})
SELECT issue, category, regexp_replace(wording, '[0-9]+', '#', 'g') AS wording, count(*) AS evidence, count(DISTINCT asset_id) AS assets
FROM found GROUP BY 1, 2, 3
"""
CRITICAL_CATEGORY_HISTORY_SQL = f"""
WITH crit AS ({Q.CRITICAL}), vc AS ({Q.VULNERABILITY_CATEGORIES}),
dates AS (
  SELECT unnest(generate_series(date_trunc('month', min(started)), {Q.AS_OF}, INTERVAL 1 MONTH)) AS report_date FROM dim_scan
  UNION SELECT {Q.AS_OF}),
visits AS (
  SELECT asset_id, scan_id FROM fact_asset_scan_vulnerability_finding
  UNION SELECT asset_id, last_scan_id FROM fact_asset),
known AS (
  SELECT v.asset_id, v.scan_id, s.started, v.scan_id = a.last_scan_id AS is_last
  FROM visits v JOIN fact_asset a ON a.asset_id = v.asset_id JOIN dim_scan s ON s.scan_id = v.scan_id
  WHERE a.last_scan_id IN (SELECT scan_id FROM dim_scan)),
picked AS (
  SELECT d.report_date, k.asset_id, arg_max(k.scan_id, (k.is_last, k.scan_id)) AS scan_id
  FROM dates d JOIN known k ON k.started < d.report_date
  WHERE d.report_date > (SELECT min(started) FROM dim_scan) GROUP BY 1, 2),
ev AS (
  SELECT i.asset_id, i.scan_id, vc.category FROM fact_asset_scan_vulnerability_instance i
  JOIN crit ON crit.vulnerability_id = i.vulnerability_id JOIN vc ON vc.vulnerability_id = i.vulnerability_id
  WHERE vc.category IS NOT NULL AND (i.asset_id, i.scan_id, i.vulnerability_id) IN (
    SELECT (asset_id, scan_id, vulnerability_id) FROM fact_asset_scan_vulnerability_finding)),
mem AS (SELECT DISTINCT asset_group, asset_id FROM ({Q.ASSET_CONTEXT})),
found AS (
  SELECT p.report_date, m.asset_group, ev.category, count(*) AS total, count(DISTINCT ev.asset_id) AS assets
  FROM picked p JOIN ev ON ev.asset_id = p.asset_id AND ev.scan_id = p.scan_id JOIN mem m ON m.asset_id = p.asset_id GROUP BY 1, 2, 3)
SELECT d.report_date, g.asset_group, g.category, coalesce(f.total, 0) AS total, coalesce(f.assets, 0) AS assets
FROM (SELECT * FROM dates WHERE report_date > (SELECT min(started) FROM dim_scan)) d
CROSS JOIN (SELECT DISTINCT asset_group, category FROM found) g
LEFT JOIN found f ON f.report_date = d.report_date AND f.asset_group = g.asset_group AND f.category = g.category
"""
