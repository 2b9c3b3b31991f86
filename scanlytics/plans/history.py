"""Finding history across scans: changes, lifespans, trends and discovery counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlytics.functions.time import as_of_literal, floor_days, fractional_days
from scanlytics.operators import findings as FI
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import sql_snippets as Q
from scanlytics.sources.tables import Warehouse

SEVERITY_NAMES = ("Critical", "Severe", "Moderate")


def remediated_findings(spark: SparkSession, source: str) -> DataFrame:
    """Vulnerabilities of each asset's previous scan that its last scan no longer shows."""
    wh = Warehouse(spark, source)
    return FI.remediated_findings(wh.asset_facts, wh.findings)


def new_findings(spark: SparkSession, source: str) -> DataFrame:
    """Current findings that were not in the asset's previous scan."""
    wh = Warehouse(spark, source)
    return FI.new_findings(wh.asset_facts, wh.findings)


def finding_lifespans(spark: SparkSession, source: str) -> DataFrame:
    """For every asset and vulnerability ever found: first and last scan, their start times, scans seen."""
    wh = Warehouse(spark, source)
    per_scan = wh.findings.select(*FI.FINDING_KEYS).distinct()
    started = wh.table("dim_scan", "scan_id", "started")
    return (
        per_scan.join(started, "scan_id", "left")
        .groupBy("asset_id", "vulnerability_id")
        .agg(
            F.count(F.lit(1)).alias("scans_seen"),
            F.min("scan_id").alias("first_scan_id"),
            F.max("scan_id").alias("last_scan_id"),
            F.min("started").alias("first_seen"),
            F.max("started").alias("last_seen"),
        )
    )


def stale_assets(spark: SparkSession, source: str, as_of=None, max_days: int = 30) -> DataFrame:
    """Assets whose last scan finished more than ``max_days`` before ``as_of`` or never finished."""
    wh = Warehouse(spark, source)
    as_of_col = as_of_literal(as_of)
    cutoff = F.timestamp_add("DAY", F.lit(-max_days), as_of_col)
    facts = wh.table("fact_asset", "asset_id", "last_scan_id", "scan_finished").where(
        F.col("scan_finished").isNull() | (F.col("scan_finished") < cutoff)
    )
    return facts.join(wh.table("dim_asset", "asset_id", "ip_address", "host_name"), "asset_id", "left").select(
        "asset_id",
        "ip_address",
        "host_name",
        "last_scan_id",
        "scan_finished",
        floor_days(F.col("scan_finished"), as_of_col).alias("days_since_scan"),
    )


def findings_hidden_by_incomplete_scans(spark: SparkSession, source: str) -> DataFrame:
    """Findings that are not current only because the asset's last scan did not complete.

    Looks back to the asset's highest complete scan with findings, or through all its scans if there is none.
    """
    wh = Warehouse(spark, source)
    scans = wh.table("dim_scan", "scan_id", "status_id", "status_description").groupBy("scan_id").agg(
        F.bool_or(F.col("status_id") == "C").alias("complete"), F.max("status_description").alias("last_scan_status")
    )
    last = (
        FI.last_scans(wh.asset_facts)
        .join(scans.withColumnRenamed("scan_id", "last_scan_id"), "last_scan_id", "left")
        .where(~F.coalesce("complete", F.lit(False)))
        .drop("complete")
    )
    found = wh.findings.select(*FI.FINDING_KEYS).join(last, "asset_id").where("scan_id <= last_scan_id")
    earlier = found.where("scan_id < last_scan_id").select("asset_id", "scan_id").distinct()
    complete = earlier.join(scans.where("complete"), "scan_id", "left_semi").groupBy("asset_id").agg(F.max("scan_id").alias("complete_scan_id"))
    return (
        found.join(complete, "asset_id", "left")
        .where("complete_scan_id is null or scan_id >= complete_scan_id")
        .groupBy("asset_id", "vulnerability_id", "complete_scan_id", "last_scan_id", "last_scan_status")
        .agg(F.max("scan_id").alias("last_seen_scan_id"))
        .where("last_seen_scan_id < last_scan_id")
        .select("asset_id", "vulnerability_id", "last_seen_scan_id", "complete_scan_id", "last_scan_id", "last_scan_status")
    )


def asset_scan_history(spark: SparkSession, source: str) -> DataFrame:
    """Per asset and scan: vulnerabilities and critical vulnerabilities found."""
    wh = Warehouse(spark, source)
    critical = wh.by_catalogue(
        V.critical_vulnerabilities(wh.vulnerabilities).select("vulnerability_id", F.lit(True).alias("_crit"))
    )
    per_scan = (
        wh.findings.select(*FI.FINDING_KEYS)
        .distinct()
        .join(critical, "vulnerability_id", "left")
        .groupBy("asset_id", "scan_id")
        .agg(F.count(F.lit(1)).alias("findings"), F.count("_crit").alias("critical_findings"))
    )
    return per_scan.join(wh.table("dim_scan", "scan_id", "started"), "scan_id", "left").select(
        "asset_id", "scan_id", "started", "findings", "critical_findings"
    )


def site_finding_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per site and week (Monday): scans, assets and findings produced."""
    wh = Warehouse(spark, source)
    scans = wh.table("dim_scan", "scan_id", "site_id", "started").select(
        "scan_id", "site_id", F.to_date(F.date_trunc("week", "started")).alias("week")
    )
    per_scan_asset = (
        wh.findings.groupBy("scan_id", "asset_id").agg(F.count_distinct("vulnerability_id").alias("_pairs")).join(scans, "scan_id")
    )
    per_scan = per_scan_asset.groupBy("site_id", "week", "scan_id").agg(F.sum("_pairs").alias("_triples"))
    assets = per_scan_asset.select("site_id", "week", "asset_id").distinct().groupBy("site_id", "week").agg(
        F.count(F.lit(1)).alias("assets")
    )
    scans_agg = per_scan.groupBy("site_id", "week").agg(
        F.count(F.lit(1)).alias("scans"), F.sum("_triples").cast("bigint").alias("findings")
    )
    return scans_agg.join(assets, ["site_id", "week"]).select("site_id", "week", "scans", "assets", "findings")


def monthly_first_discoveries(spark: SparkSession, source: str) -> DataFrame:
    """Per calendar month: asset and vulnerability pairs first discovered then."""
    wh = Warehouse(spark, source)
    firsts = wh.table("fact_asset_vulnerability_age", "asset_id", "vulnerability_id", "first_discovered").groupBy(
        "asset_id", "vulnerability_id"
    ).agg(F.min("first_discovered").alias("first"))
    return firsts.groupBy(F.to_date(F.date_trunc("month", "first")).alias("month")).agg(
        F.count(F.lit(1)).alias("pairs")
    )


def daily_instance_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per calendar day: evidence rows, distinct findings and distinct assets seen."""
    wh = Warehouse(spark, source)
    rows = wh.table("fact_asset_scan_vulnerability_instance", "asset_id", "scan_id", "vulnerability_id", "date").where(
        F.col("date").isNotNull()
    )
    return daily_counts(rows)


def daily_counts(rows: DataFrame) -> DataFrame:
    """Evidence counts per day, reduced in two map-side-combined steps."""
    per_finding = rows.groupBy(F.to_date("date").alias("day"), "asset_id", "scan_id", "vulnerability_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_asset = per_finding.groupBy("day", "asset_id").agg(
        F.count(F.lit(1)).alias("_findings"), F.sum("_rows").alias("_rows")
    )
    return per_asset.groupBy("day").agg(
        F.sum("_rows").cast("bigint").alias("evidence_rows"),
        F.sum("_findings").cast("bigint").alias("findings"),
        F.count(F.lit(1)).alias("assets"),
    )


def remediation_days_by_severity(spark: SparkSession, source: str) -> DataFrame:
    """How long remediated vulnerabilities stayed open, by severity bucket."""
    wh = Warehouse(spark, source)
    started = wh.table("dim_scan", "scan_id", "started")
    remediated = FI.remediated_findings(wh.asset_facts, wh.findings)
    first_seen = (
        wh.findings.select(*FI.FINDING_KEYS)
        .join(remediated.select("asset_id", "vulnerability_id"), ["asset_id", "vulnerability_id"], "left_semi")
        .join(started, "scan_id")
        .groupBy("asset_id", "vulnerability_id")
        .agg(F.min("started").alias("_first"))
    )
    last_start = started.select(F.col("scan_id").alias("last_scan_id"), F.col("started").alias("_last"))
    severity = wh.by_catalogue(wh.table("dim_vulnerability", "vulnerability_id", "severity"))
    bucket = F.when(F.col("severity").isin(*SEVERITY_NAMES), F.col("severity")).otherwise("other")
    days = (
        remediated.join(first_seen, ["asset_id", "vulnerability_id"])
        .join(last_start, "last_scan_id")
        .join(severity, "vulnerability_id", "left")
        .select(bucket.alias("severity"), fractional_days(F.col("_first"), F.col("_last")).alias("d"))
    )
    return days.groupBy("severity").agg(
        F.count(F.lit(1)).alias("remediated"), F.avg("d").alias("avg_days"), F.max("d").alias("max_days")
    )


def site_exposure_delta(spark: SparkSession, source: str, before=None, after=None, days: int = 30) -> DataFrame:
    """Per site: findings in two dated snapshots, and how many were added and removed between them.

    An asset's snapshot at a date is the findings of its latest scan that
    finished by then (ties broken by the higher scan id); a scan that found
    nothing leaves no finding rows, so it cannot end a snapshot.  A finding
    counts toward the site of the scan it appears in: ``findings_before`` and
    ``removed`` at the earlier snapshot's site, ``findings_after`` and
    ``added`` at the later one's.  ``after`` defaults to the latest scan
    finish in the tables and ``before`` to ``days`` earlier.

    Each asset's two snapshot scans come from one map-side combined
    aggregate keyed on the asset, then the asset's finding rows are joined
    back on the same key, so no per-asset window sorts a busy asset's
    history in one task.
    """
    wh = Warehouse(spark, source)
    scans = wh.table("dim_scan", "scan_id", "site_id", "finished").where(F.col("finished").isNotNull())
    after_col = scans.agg(F.max("finished")).scalar() if after is None else as_of_literal(after)
    before_col = as_of_literal(before) if before is not None else F.timestamp_add("DAY", F.lit(-days), after_col)
    rows = wh.findings.select(*FI.FINDING_KEYS).distinct().join(scans, "scan_id")
    scan = F.struct("finished", "scan_id", "site_id")
    chosen = rows.groupBy("asset_id").agg(
        F.max(F.when(F.col("finished") <= before_col, scan)).alias("_b"),
        F.max(F.when(F.col("finished") <= after_col, scan)).alias("_a"),
    )
    pairs = (
        rows.select("asset_id", "scan_id", "vulnerability_id")
        .join(chosen.where(F.col("_a").isNotNull()), "asset_id")
        .where((F.col("scan_id") == F.col("_b.scan_id")) | (F.col("scan_id") == F.col("_a.scan_id")))
        .groupBy("asset_id", "vulnerability_id")
        .agg(
            F.coalesce(F.max(F.col("scan_id") == F.col("_b.scan_id")), F.lit(False)).alias("in_before"),
            F.max(F.col("scan_id") == F.col("_a.scan_id")).alias("in_after"),
            F.first(F.col("_b.site_id")).alias("before_site"),
            F.first(F.col("_a.site_id")).alias("after_site"),
        )
    )
    # Each pair feeds its earlier site and its later site from one row, so the
    # pairs are computed once rather than once per side.
    def part(present, site, b, a, n, r):
        counts = [x.cast("int") for x in (b, a, n, r)]
        return F.when(present, F.struct(F.col(site).alias("site_id"), *[c.alias(k) for c, k in zip(counts, "banr")]))

    yes, no = F.lit(True), F.lit(False)
    earlier = part(F.col("in_before"), "before_site", yes, no, no, ~F.col("in_after"))
    later = part(F.col("in_after"), "after_site", no, yes, ~F.col("in_before"), no)
    return (
        pairs.select(F.explode(F.array(earlier, later)).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy(F.col("p.site_id").alias("site_id"))
        .agg(
            F.sum("p.b").cast("bigint").alias("findings_before"),
            F.sum("p.a").cast("bigint").alias("findings_after"),
            F.sum("p.n").cast("bigint").alias("added"),
            F.sum("p.r").cast("bigint").alias("removed"),
        )
    )


def software_version_changes(spark: SparkSession, source: str) -> DataFrame:
    """Scans in which an asset's vulnerable versions of a product differ from those of its previous evidence.

    A scan without evidence of the product is passed over, as it does not prove that the
    product is gone.  Versions are mined where the evidence is read, so proofs are never shuffled.
    """
    wh = Warehouse(spark, source)
    products = [F.struct(F.lit(name).alias("product"), F.col(name).alias("version")) for name in V.PRODUCTS]
    found = (
        V.software_versions(wh.instances)
        .select("asset_id", "scan_id", F.explode(F.array(*products)).alias("found"))
        .select("asset_id", "scan_id", "found.*")
        .where("version is not null")
    )
    versions = F.array_join(F.sort_array(F.collect_set("version"), asc=False), ", ")
    before = Window.partitionBy("asset_id", "product").orderBy("scan_id")
    changed = (
        found.groupBy("asset_id", "product", "scan_id")
        .agg(versions.alias("versions"))
        .withColumn("previous_scan_id", F.lag("scan_id").over(before))
        .withColumn("previous_versions", F.lag("versions").over(before))
        .where("versions != previous_versions")
    )
    return changed.join(wh.table("dim_scan", "scan_id", "started"), "scan_id", "left").select(
        "asset_id", "product", "scan_id", "started", "versions", "previous_scan_id", "previous_versions"
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each job returns, over the tables as views.

_SEEN = """
WITH seen AS (
  SELECT DISTINCT f.asset_id, f.scan_id, f.vulnerability_id, a.last_scan_id
  FROM fact_asset_scan_vulnerability_finding f JOIN fact_asset a ON a.asset_id = f.asset_id
  WHERE a.last_scan_id IS NOT NULL),
prev AS (SELECT asset_id, max(scan_id) AS previous_scan_id FROM seen WHERE scan_id < last_scan_id GROUP BY asset_id)
"""
REMEDIATED_FINDINGS_SQL = _SEEN + """
SELECT DISTINCT s.asset_id, s.vulnerability_id, p.previous_scan_id, s.last_scan_id
FROM seen s JOIN prev p ON p.asset_id = s.asset_id AND s.scan_id = p.previous_scan_id
WHERE NOT EXISTS (SELECT 1 FROM seen c WHERE c.asset_id = s.asset_id AND c.vulnerability_id = s.vulnerability_id
                  AND c.scan_id = c.last_scan_id)
"""
NEW_FINDINGS_SQL = _SEEN + """
, cur AS (SELECT DISTINCT asset_id, vulnerability_id, scan_id FROM seen WHERE scan_id = last_scan_id)
SELECT c.asset_id, c.vulnerability_id, c.scan_id AS last_scan_id, p.previous_scan_id
FROM cur c LEFT JOIN prev p ON p.asset_id = c.asset_id
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.asset_id = c.asset_id AND s.vulnerability_id = c.vulnerability_id
                  AND s.scan_id = p.previous_scan_id)
"""
FINDING_LIFESPANS_SQL = """
WITH d AS (SELECT DISTINCT asset_id, scan_id, vulnerability_id FROM fact_asset_scan_vulnerability_finding)
SELECT d.asset_id, d.vulnerability_id, count(*) AS scans_seen, min(d.scan_id) AS first_scan_id,
       max(d.scan_id) AS last_scan_id, min(s.started) AS first_seen, max(s.started) AS last_seen
FROM d LEFT JOIN dim_scan s ON s.scan_id = d.scan_id GROUP BY 1, 2
"""
STALE_ASSETS_SQL = f"""
SELECT a.asset_id, d.ip_address, d.host_name, a.last_scan_id, a.scan_finished,
       CAST(floor({Q.fractional_days("a.scan_finished", Q.AS_OF)}) AS BIGINT) AS days_since_scan
FROM fact_asset a LEFT JOIN dim_asset d ON d.asset_id = a.asset_id
WHERE a.scan_finished IS NULL OR a.scan_finished < {Q.AS_OF} - INTERVAL 30 DAY
"""
FINDINGS_HIDDEN_BY_INCOMPLETE_SCANS_SQL = """
WITH done AS (SELECT DISTINCT scan_id FROM dim_scan WHERE status_id = 'C'),
f AS (SELECT DISTINCT asset_id, scan_id, vulnerability_id FROM fact_asset_scan_vulnerability_finding),
a AS (
  SELECT asset_id, last_scan_id,
         (SELECT max(scan_id) FROM f WHERE f.asset_id = x.asset_id AND f.scan_id < x.last_scan_id
            AND f.scan_id IN (SELECT scan_id FROM done)) AS complete_scan_id
  FROM fact_asset x WHERE last_scan_id IS NOT NULL AND last_scan_id NOT IN (SELECT scan_id FROM done WHERE scan_id IS NOT NULL))
SELECT f.asset_id, f.vulnerability_id, max(f.scan_id) AS last_seen_scan_id, a.complete_scan_id, a.last_scan_id,
       (SELECT max(status_description) FROM dim_scan s WHERE s.scan_id = a.last_scan_id) AS last_scan_status
FROM f JOIN a ON a.asset_id = f.asset_id AND f.scan_id < a.last_scan_id AND f.scan_id >= coalesce(a.complete_scan_id, f.scan_id)
WHERE NOT EXISTS (SELECT 1 FROM f c WHERE c.asset_id = f.asset_id AND c.scan_id = a.last_scan_id
                  AND c.vulnerability_id IS NOT DISTINCT FROM f.vulnerability_id)
GROUP BY f.asset_id, f.vulnerability_id, a.complete_scan_id, a.last_scan_id
"""
ASSET_SCAN_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT asset_id, scan_id, vulnerability_id FROM fact_asset_scan_vulnerability_finding),
crit AS ({Q.CRITICAL})
SELECT d.asset_id, d.scan_id, s.started, count(*) AS findings, count(k.vulnerability_id) AS critical_findings
FROM d LEFT JOIN crit k ON k.vulnerability_id = d.vulnerability_id LEFT JOIN dim_scan s ON s.scan_id = d.scan_id
GROUP BY 1, 2, 3
"""
SITE_FINDING_TREND_SQL = """
SELECT s.site_id, CAST(date_trunc('week', s.started) AS DATE) AS week, count(DISTINCT f.scan_id) AS scans,
       count(DISTINCT f.asset_id) AS assets, count(DISTINCT (f.asset_id, f.scan_id, f.vulnerability_id)) AS findings
FROM fact_asset_scan_vulnerability_finding f JOIN dim_scan s ON s.scan_id = f.scan_id GROUP BY 1, 2
"""
MONTHLY_FIRST_DISCOVERIES_SQL = """
SELECT CAST(date_trunc('month', f) AS DATE) AS month, count(*) AS pairs
FROM (SELECT asset_id, vulnerability_id, min(first_discovered) AS f FROM fact_asset_vulnerability_age GROUP BY 1, 2)
GROUP BY 1
"""
DAILY_INSTANCE_COUNTS_SQL = """
SELECT CAST(date AS DATE) AS day, count(*) AS evidence_rows,
       count(DISTINCT (asset_id, scan_id, vulnerability_id)) AS findings, count(DISTINCT asset_id) AS assets
FROM fact_asset_scan_vulnerability_instance WHERE date IS NOT NULL GROUP BY 1
"""
REMEDIATION_DAYS_BY_SEVERITY_SQL = f"""
WITH rem AS ({REMEDIATED_FINDINGS_SQL}),
first_seen AS (
  SELECT f.asset_id, f.vulnerability_id, min(s.started) AS t0
  FROM fact_asset_scan_vulnerability_finding f JOIN dim_scan s ON s.scan_id = f.scan_id GROUP BY 1, 2),
d AS (
  SELECT CASE WHEN v.severity IN ('Critical', 'Severe', 'Moderate') THEN v.severity ELSE 'other' END AS severity,
         {Q.fractional_days("fs.t0", "ls.started")} AS days
  FROM rem r
  JOIN first_seen fs ON fs.asset_id = r.asset_id AND fs.vulnerability_id = r.vulnerability_id
  JOIN dim_scan ls ON ls.scan_id = r.last_scan_id
  LEFT JOIN dim_vulnerability v ON v.vulnerability_id = r.vulnerability_id)
SELECT severity, count(*) AS remediated, avg(days) AS avg_days, max(days) AS max_days FROM d GROUP BY 1
"""
SITE_EXPOSURE_DELTA_SQL = """
WITH s AS (SELECT scan_id, site_id, finished FROM dim_scan WHERE finished IS NOT NULL),
cut AS (SELECT max(finished) AS a_at, max(finished) - INTERVAL 30 DAY AS b_at FROM s),
r AS (SELECT DISTINCT f.asset_id, f.scan_id, f.vulnerability_id, s.site_id, s.finished
      FROM fact_asset_scan_vulnerability_finding f JOIN s ON s.scan_id = f.scan_id),
scans AS (SELECT DISTINCT asset_id, scan_id, site_id, finished FROM r),
pick AS (SELECT asset_id,
                arg_max(scan_id, (finished, scan_id)) FILTER (WHERE finished <= (SELECT b_at FROM cut)) AS b_scan,
                arg_max(scan_id, (finished, scan_id)) FILTER (WHERE finished <= (SELECT a_at FROM cut)) AS a_scan
         FROM scans GROUP BY asset_id),
snap AS (SELECT r.asset_id, r.vulnerability_id, r.site_id, r.scan_id = p.b_scan AS is_b, r.scan_id = p.a_scan AS is_a
         FROM r JOIN pick p ON p.asset_id = r.asset_id
         WHERE p.a_scan IS NOT NULL AND (r.scan_id = p.b_scan OR r.scan_id = p.a_scan)),
b AS (SELECT DISTINCT asset_id, vulnerability_id, site_id FROM snap WHERE is_b),
a AS (SELECT DISTINCT asset_id, vulnerability_id, site_id FROM snap WHERE is_a),
rows AS (
  SELECT b.site_id, 1 AS fb, 0 AS fa, 0 AS n,
         CASE WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.asset_id = b.asset_id AND a.vulnerability_id = b.vulnerability_id)
              THEN 1 ELSE 0 END AS r
  FROM b
  UNION ALL
  SELECT a.site_id, 0, 1,
         CASE WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.asset_id = a.asset_id AND b.vulnerability_id = a.vulnerability_id)
              THEN 1 ELSE 0 END, 0
  FROM a)
SELECT site_id, CAST(sum(fb) AS BIGINT) AS findings_before, CAST(sum(fa) AS BIGINT) AS findings_after,
       CAST(sum(n) AS BIGINT) AS added, CAST(sum(r) AS BIGINT) AS removed
FROM rows GROUP BY site_id
"""
SOFTWARE_VERSION_CHANGES_SQL = f"""
WITH mined AS (SELECT asset_id, scan_id, {Q.VERSION_COLUMNS} FROM fact_asset_scan_vulnerability_instance),
found AS (UNPIVOT mined ON java, php, openssl, bind, apache INTO NAME product VALUE version),
listed AS (
  SELECT asset_id, product, scan_id, array_to_string(list_reverse_sort(list(DISTINCT version)), ', ') AS versions
  FROM found GROUP BY 1, 2, 3)
SELECT l.asset_id, l.product, l.scan_id, s.started, l.versions, p.scan_id AS previous_scan_id, p.versions AS previous_versions
FROM listed l
JOIN listed p ON p.asset_id = l.asset_id AND p.product = l.product AND p.scan_id = (
  SELECT max(scan_id) FROM listed x WHERE x.asset_id = l.asset_id AND x.product = l.product AND x.scan_id < l.scan_id)
LEFT JOIN dim_scan s ON s.scan_id = l.scan_id
WHERE l.versions <> p.versions
"""
