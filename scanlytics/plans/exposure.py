"""Exposure summaries over current findings.

Every job starts from the current findings (each asset's last scan) and
counts them along one dimension.  Counts of distinct assets or pairs are
computed by first reducing to distinct keys and then counting, which Spark
runs as map-side partial aggregations; a hot vulnerability or port is one
group among many, never collected into a single task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlytics.functions.addresses import address_value, subnet24_text
from scanlytics.functions.time import as_of_literal, floor_days
from scanlytics.operators import assets as A
from scanlytics.operators import findings as FI
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import sql_snippets as Q
from scanlytics.sources.tables import Warehouse


def _current(wh: Warehouse) -> DataFrame:
    return FI.current_findings(wh.asset_facts, wh.findings)


def current_findings(spark: SparkSession, source: str) -> DataFrame:
    """Each asset's findings from its last scan: the vulnerabilities it has now."""
    wh = Warehouse(spark, source)
    return _current(wh)


def _per_asset_findings(current: DataFrame) -> DataFrame:
    return current.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_findings"))


def credential_status_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per credential status: scanned assets, those with current findings, and their findings."""
    wh = Warehouse(spark, source)
    facts = wh.asset_facts.select("asset_id", F.col("aggregated_credential_status_description").alias("credential_status"))
    joined = facts.join(_per_asset_findings(_current(wh)), "asset_id", "left")
    return joined.groupBy("credential_status").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count("_findings").alias("affected_assets"),
        F.coalesce(F.sum("_findings"), F.lit(0)).cast("bigint").alias("findings"),
    )


def os_exposure_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per operating system text: assets, assets with current findings, and their findings."""
    wh = Warehouse(spark, source)
    assets = wh.assets.select("asset_id", F.col("system").alias("operating_system"))
    joined = assets.join(_per_asset_findings(_current(wh)), "asset_id", "left")
    return joined.groupBy("operating_system").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count("_findings").alias("affected_assets"),
        F.coalesce(F.sum("_findings"), F.lit(0)).cast("bigint").alias("findings"),
    )


def port_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Per port and protocol: assets, findings and evidence rows among current evidence."""
    wh = Warehouse(spark, source)
    evidence = FI.current_evidence(
        wh.table("fact_asset_scan_vulnerability_instance", "asset_id", "scan_id", "vulnerability_id", "port", "protocol"),
        _current(wh),
    )
    per_pair = evidence.groupBy("port", "protocol", "asset_id", "vulnerability_id").agg(F.count(F.lit(1)).alias("rows"))
    per_asset = per_pair.groupBy("port", "protocol", "asset_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("rows").alias("rows")
    )
    return per_asset.groupBy("port", "protocol").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("pairs").cast("bigint").alias("findings"),
        F.sum("rows").cast("bigint").alias("evidence_rows"),
    )


def software_version_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Per product and installed version text: assets and findings with that version now."""
    wh = Warehouse(spark, source)
    mined = V.software_versions(wh.instances.where(F.col("proof").contains(V.VERSION_MARK)))
    evidence = FI.current_evidence(mined, _current(wh))
    pairs = evidence.select(
        "asset_id",
        "vulnerability_id",
        F.explode(F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias("version")) for p in V.PRODUCTS])).alias("pv"),
    ).select("asset_id", "vulnerability_id", "pv.product", "pv.version")
    distinct_pairs = pairs.where(F.col("version").isNotNull()).distinct()
    per_asset = distinct_pairs.groupBy("product", "version", "asset_id").agg(F.count(F.lit(1)).alias("pairs"))
    return per_asset.groupBy("product", "version").agg(
        F.count(F.lit(1)).alias("assets"), F.sum("pairs").cast("bigint").alias("findings")
    )


def advisory_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Per CVE id and Microsoft bulletin: vulnerabilities and assets it covers among current findings."""
    wh = Warehouse(spark, source)
    ids = V.advisory_ids(wh.vulnerabilities)
    advisories = wh.by_catalogue(ids).select(
        "vulnerability_id",
        F.explode(
            F.array(
                F.struct(F.lit("cve").alias("kind"), F.col("cve_id").alias("advisory_id")),
                F.struct(F.lit("ms").alias("kind"), F.col("ms_patch").alias("advisory_id")),
            )
        ).alias("a"),
    ).select("vulnerability_id", "a.kind", "a.advisory_id").where(F.col("advisory_id").isNotNull())
    current = _current(wh).select("asset_id", "vulnerability_id")
    joined = current.join(advisories, "vulnerability_id")
    vulns = joined.select("kind", "advisory_id", "vulnerability_id").distinct().groupBy("kind", "advisory_id").agg(
        F.count(F.lit(1)).alias("vulnerabilities")
    )
    assets = joined.select("kind", "advisory_id", "asset_id").distinct().groupBy("kind", "advisory_id").agg(
        F.count(F.lit(1)).alias("assets")
    )
    return vulns.join(assets, ["kind", "advisory_id"]).select("kind", "advisory_id", "vulnerabilities", "assets")


def unsolved_current_findings(spark: SparkSession, source: str) -> DataFrame:
    """Current findings whose vulnerability has no solution row."""
    wh = Warehouse(spark, source)
    solved = wh.table("dim_solution", "vulnerability_id").distinct()
    return (
        _current(wh)
        .join(solved, "vulnerability_id", "left_anti")
        .join(wh.by_catalogue(wh.table("dim_vulnerability", "vulnerability_id", "title", "severity")), "vulnerability_id", "left")
        .select("asset_id", "vulnerability_id", "scan_id", "title", "severity")
    )


def vulnerability_prevalence_of(wh: Warehouse) -> DataFrame:
    counts = _current(wh).groupBy("vulnerability_id").agg(F.count(F.lit(1)).alias("affected_assets"))
    return counts.join(
        wh.table("dim_vulnerability", "vulnerability_id", "title", "severity"), "vulnerability_id", "left"
    ).select("vulnerability_id", "title", "severity", "affected_assets")


def vulnerability_prevalence(spark: SparkSession, source: str) -> DataFrame:
    """How many assets currently have each vulnerability."""
    return vulnerability_prevalence_of(Warehouse(spark, source))


def top_vulnerabilities_by_assets(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """The vulnerabilities present on the most assets now (a top-k report)."""
    prevalence = vulnerability_prevalence_of(Warehouse(spark, source))
    ranked = prevalence.orderBy(F.col("affected_assets").desc(), F.col("vulnerability_id").asc()).limit(top)
    order = Window.orderBy(F.col("affected_assets").desc(), F.col("vulnerability_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "vulnerability_id", "title", "affected_assets"
    )


def top_risky_assets(spark: SparkSession, source: str, top: int = 100) -> DataFrame:
    """The assets with the highest summed risk score over their current findings (a top-k report)."""
    wh = Warehouse(spark, source)
    scores = wh.by_catalogue(wh.table("dim_vulnerability", "vulnerability_id", "riskscore"))
    per_asset = (
        _current(wh)
        .join(scores, "vulnerability_id", "left")
        .groupBy("asset_id")
        .agg(
            F.count(F.lit(1)).alias("findings"),
            F.coalesce(F.sum("riskscore"), F.lit(0.0)).cast("double").alias("total_risk"),
        )
    )
    ranked = per_asset.orderBy(F.col("total_risk").desc(), F.col("asset_id").asc()).limit(top)
    order = Window.orderBy(F.col("total_risk").desc(), F.col("asset_id").asc())
    return ranked.join(wh.table("dim_asset", "asset_id", "ip_address", "host_name"), "asset_id", "left").select(
        F.row_number().over(order).cast("int").alias("rank"),
        "asset_id",
        "ip_address",
        "host_name",
        "findings",
        "total_risk",
    )


SEVERITY_BUCKETS = (("critical_findings", "Critical"), ("severe_findings", "Severe"), ("moderate_findings", "Moderate"))


def site_risk_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per site: assets it last scanned and their current findings by severity."""
    wh = Warehouse(spark, source)
    asset_site = (
        FI.last_scans(wh.asset_facts)
        .join(wh.table("dim_scan", "scan_id", "site_id"), F.col("last_scan_id") == F.col("scan_id"))
        .select("asset_id", "site_id")
    )
    severity = wh.by_catalogue(wh.table("dim_vulnerability", "vulnerability_id", "severity"))
    per_asset = (
        _current(wh)
        .join(severity, "vulnerability_id", "left")
        .groupBy("asset_id")
        .agg(
            *[F.count_if(F.col("severity") == s).alias(name) for name, s in SEVERITY_BUCKETS],
            F.count_if(~F.coalesce(F.col("severity").isin(*[s for _, s in SEVERITY_BUCKETS]), F.lit(False))).alias(
                "other_findings"
            ),
        )
    )
    counts = [name for name, _ in SEVERITY_BUCKETS] + ["other_findings"]
    return (
        asset_site.join(per_asset, "asset_id", "left")
        .groupBy("site_id")
        .agg(
            F.countDistinct("asset_id").alias("assets"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        )
    )


def _group_members(wh: Warehouse) -> DataFrame:
    """Distinct pairs of a cleaned asset group and a reportable asset in it."""
    return (
        A.asset_memberships(wh.assets, wh.memberships, wh.groups)
        .join(wh.table("fact_asset", "asset_id"), "asset_id", "left_semi")
        .select("asset_group", "asset_id")
        .distinct()
    )


def group_exposure_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per cleaned asset group: its reportable assets, their current and current critical findings."""
    wh = Warehouse(spark, source)
    critical = wh.by_catalogue(
        V.critical_vulnerabilities(wh.vulnerabilities).select("vulnerability_id", F.lit(True).alias("_crit"))
    )
    per_asset = (
        _current(wh)
        .join(critical, "vulnerability_id", "left")
        .groupBy("asset_id")
        .agg(F.count(F.lit(1)).alias("_cur"), F.count("_crit").alias("_critical"))
    )
    return (
        _group_members(wh)
        .join(per_asset, "asset_id", "left")
        .groupBy("asset_group")
        .agg(
            F.count(F.lit(1)).alias("assets"),
            F.coalesce(F.sum("_cur"), F.lit(0)).cast("bigint").alias("current_findings"),
            F.coalesce(F.sum("_critical"), F.lit(0)).cast("bigint").alias("critical_findings"),
        )
    )


def exposure_cube(spark: SparkSession, source: str) -> DataFrame:
    """Current findings for every combination of asset group, site, operating system and severity, with all subtotals.

    ``grouped_by`` names the properties that a row is about, so a subtotal differs from a missing value.
    An asset counts in full in each of its groups, but once where rows are not about groups.
    """
    wh = Warehouse(spark, source)
    sites = (
        FI.last_scans(wh.asset_facts)
        .join(wh.table("dim_scan", "scan_id", "site_id"), F.col("last_scan_id") == F.col("scan_id"))
        .select("asset_id", "site_id")
    )
    systems = wh.table("dim_asset", "asset_id", "system").withColumnRenamed("system", "operating_system")
    severity = wh.by_catalogue(wh.table("dim_vulnerability", "vulnerability_id", "severity"))
    rows = _current(wh).select("asset_id", "vulnerability_id").join(sites, "asset_id", "left").join(systems, "asset_id", "left")
    rows = rows.join(severity, "vulnerability_id", "left")
    inner = ["site_id", "operating_system", "severity"]

    def subtotals(rows: DataFrame, *always: str) -> DataFrame:
        about = [F.lit(name) for name in always] + [F.when(F.grouping(name) == 0, F.lit(name)) for name in inner]
        sets = [[*always, *(name for i, name in enumerate(inner) if chosen >> i & 1)] for chosen in range(8)]
        return rows.groupingSets([[F.col(name) for name in names] for names in sets], *always, *inner).agg(
            F.concat_ws(",", *about).alias("grouped_by"),
            F.count(F.lit(1)).alias("findings"),
            F.count_distinct("asset_id").alias("assets"),
            F.count_distinct("vulnerability_id").alias("vulnerabilities"),
        )

    groups = _group_members(wh).select("asset_id", "asset_group")
    by_group = subtotals(rows.join(groups, "asset_id", "left"), "asset_group")
    overall = subtotals(rows).withColumn("asset_group", F.lit(None).cast("string"))
    columns = ["grouped_by", "asset_group", *inner, "findings", "assets", "vulnerabilities"]
    return by_group.select(columns).unionByName(overall.select(columns)).where("findings > 0")


def subnet_asset_density(spark: SparkSession, source: str) -> DataFrame:
    """Per /24 of asset addresses: assets there, those with current findings, their critical findings."""
    wh = Warehouse(spark, source)
    located = (
        wh.table("dim_asset", "asset_id", "ip_address")
        .withColumn("ip_int", address_value(F.col("ip_address")))
        .where(F.col("ip_int").isNotNull())
        .select("asset_id", subnet24_text(F.col("ip_int")).alias("subnet"))
    )
    critical = wh.by_catalogue(
        V.critical_vulnerabilities(wh.vulnerabilities).select("vulnerability_id", F.lit(True).alias("_crit"))
    )
    per_asset = (
        _current(wh)
        .join(critical, "vulnerability_id", "left")
        .groupBy("asset_id")
        .agg(F.count("_crit").alias("_critical"))
    )
    return (
        located.join(per_asset, "asset_id", "left")
        .groupBy("subnet")
        .agg(
            F.count(F.lit(1)).alias("assets"),
            F.count("_critical").alias("affected_assets"),
            F.coalesce(F.sum("_critical"), F.lit(0)).cast("bigint").alias("critical_findings"),
        )
    )


# Age buckets of open findings, in days since first discovery: (label, lowest day, highest day).
AGE_BUCKETS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181+", 181, None))
SEVERITY_BUCKET_NAMES = tuple(s for _, s in SEVERITY_BUCKETS)


def current_finding_age_by_severity(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Per severity and age bucket: current findings and assets, aged from first discovery to ``as_of``.

    A current finding's first discovery is the earliest first_discovered of
    its age rows; findings without an age row fall in the bucket 'unknown'.
    Severity is exactly Critical, Severe or Moderate, else 'other'.
    """
    wh = Warehouse(spark, source)
    first = wh.table("fact_asset_vulnerability_age", "asset_id", "vulnerability_id", "first_discovered").groupBy(
        "asset_id", "vulnerability_id"
    ).agg(F.min("first_discovered").alias("first_discovered"))
    severity = wh.by_catalogue(wh.table("dim_vulnerability", "vulnerability_id", "severity"))
    days = floor_days(F.col("first_discovered"), as_of_literal(as_of))
    bucket = F.lit("unknown")
    for label, low, high in reversed(AGE_BUCKETS):
        test = days >= low if high is None else days.between(low, high)
        bucket = F.when(test, label).otherwise(bucket)
    rows = (
        _current(wh)
        .join(first, ["asset_id", "vulnerability_id"], "left")
        .join(severity, "vulnerability_id", "left")
        .select(
            "asset_id",
            F.when(F.col("severity").isin(*SEVERITY_BUCKET_NAMES), F.col("severity")).otherwise("other").alias("severity"),
            F.when(days < 0, "unknown").otherwise(bucket).alias("age_bucket"),
        )
    )
    per_asset = rows.groupBy("severity", "age_bucket", "asset_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_asset.groupBy("severity", "age_bucket").agg(
        F.sum("_n").cast("bigint").alias("findings"), F.count(F.lit(1)).alias("assets")
    )


def group_remediation_plan(spark: SparkSession, source: str) -> DataFrame:
    """Per asset group, the fixes to apply, ranked by the risk that each removes from its current findings.

    Vulnerabilities with the same fix text share a row.  Findings carry the number of their fix, not its
    text.  A group is ranked over its fixes, which the catalogue bounds, however many assets it has.
    """
    wh = Warehouse(spark, source)
    texts = V.solution_text(wh.solutions).select("vulnerability_id", F.col("summary_text").alias("fix"))
    fixes = texts.where("fix is not null").groupBy("fix").agg(F.min("vulnerability_id").alias("fix_id"))
    known = texts.join(fixes, "fix").select("vulnerability_id", "fix_id")
    catalogue = wh.table("dim_vulnerability", "vulnerability_id", "riskscore").join(known, "vulnerability_id", "full")
    totals = (
        _current(wh)
        .select("asset_id", "vulnerability_id")
        .join(wh.by_catalogue(catalogue), "vulnerability_id", "left")
        .join(_group_members(wh), "asset_id")
        .groupBy("asset_group", "fix_id")
        .agg(
            F.countDistinct("vulnerability_id").alias("vulnerabilities"),
            F.countDistinct("asset_id").alias("assets"),
            F.count(F.lit(1)).alias("findings"),
            F.round(F.coalesce(F.sum("riskscore"), F.lit(0.0)), 2).alias("risk_removed"),
        )
    )
    order = [F.col("risk_removed").desc(), F.col("findings").desc(), F.col("fix").asc_nulls_last()]
    in_order = Window.partitionBy("asset_group").orderBy(*order)
    so_far = F.sum("risk_removed").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("risk_removed").over(Window.partitionBy("asset_group"))
    return totals.join(fixes, "fix_id", "left").select(
        "asset_group",
        "fix",
        F.row_number().over(in_order).cast("bigint").alias("fix_rank"),
        "vulnerabilities",
        "assets",
        "findings",
        "risk_removed",
        F.when(total != 0, so_far / total).alias("share_removed"),
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each job returns, over the tables as views.

CURRENT_FINDINGS_SQL = Q.CURRENT

_PER_ASSET = f"WITH cur AS ({Q.CURRENT}), per AS (SELECT asset_id, count(*) AS n FROM cur GROUP BY asset_id)"

CREDENTIAL_STATUS_SUMMARY_SQL = f"""
{_PER_ASSET}
SELECT a.aggregated_credential_status_description AS credential_status, count(*) AS assets,
       count(p.n) AS affected_assets, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS findings
FROM fact_asset a LEFT JOIN per p ON p.asset_id = a.asset_id GROUP BY 1
"""
OS_EXPOSURE_SUMMARY_SQL = f"""
{_PER_ASSET}
SELECT d.system AS operating_system, count(*) AS assets,
       count(p.n) AS affected_assets, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS findings
FROM dim_asset d LEFT JOIN per p ON p.asset_id = d.asset_id GROUP BY 1
"""
PORT_EXPOSURE_SQL = f"""
WITH cur AS ({Q.CURRENT}),
ev AS (SELECT i.* FROM fact_asset_scan_vulnerability_instance i
       JOIN cur c ON c.asset_id = i.asset_id AND c.scan_id = i.scan_id AND c.vulnerability_id = i.vulnerability_id)
SELECT port, protocol, count(DISTINCT asset_id) AS assets,
       count(DISTINCT (asset_id, vulnerability_id)) AS findings, count(*) AS evidence_rows
FROM ev GROUP BY port, protocol
"""
SOFTWARE_VERSION_INVENTORY_SQL = f"""
WITH cur AS ({Q.CURRENT}),
ev AS (SELECT i.asset_id, i.vulnerability_id, {Q.VERSION_COLUMNS}
       FROM fact_asset_scan_vulnerability_instance i
       JOIN cur c ON c.asset_id = i.asset_id AND c.scan_id = i.scan_id AND c.vulnerability_id = i.vulnerability_id),
pv AS (
  SELECT 'java' AS product, java AS version, asset_id, vulnerability_id FROM ev
  UNION ALL SELECT 'php', php, asset_id, vulnerability_id FROM ev
  UNION ALL SELECT 'openssl', openssl, asset_id, vulnerability_id FROM ev
  UNION ALL SELECT 'bind', bind, asset_id, vulnerability_id FROM ev
  UNION ALL SELECT 'apache', apache, asset_id, vulnerability_id FROM ev)
SELECT product, version, count(DISTINCT asset_id) AS assets, count(DISTINCT (asset_id, vulnerability_id)) AS findings
FROM pv WHERE version IS NOT NULL GROUP BY product, version
"""
ADVISORY_EXPOSURE_SQL = f"""
WITH cur AS ({Q.CURRENT}), ids AS ({Q.ADVISORY_IDS}),
adv AS (SELECT vulnerability_id, 'cve' AS kind, cve_id AS advisory_id FROM ids WHERE cve_id IS NOT NULL
        UNION ALL SELECT vulnerability_id, 'ms', ms_patch FROM ids WHERE ms_patch IS NOT NULL)
SELECT kind, advisory_id, count(DISTINCT c.vulnerability_id) AS vulnerabilities, count(DISTINCT c.asset_id) AS assets
FROM cur c JOIN adv a ON a.vulnerability_id = c.vulnerability_id GROUP BY kind, advisory_id
"""
UNSOLVED_CURRENT_FINDINGS_SQL = f"""
WITH cur AS ({Q.CURRENT})
SELECT c.asset_id, c.vulnerability_id, c.scan_id, v.title, v.severity
FROM cur c LEFT JOIN dim_vulnerability v ON v.vulnerability_id = c.vulnerability_id
WHERE c.vulnerability_id NOT IN (SELECT vulnerability_id FROM dim_solution)
"""
VULNERABILITY_PREVALENCE_SQL = f"""
WITH cur AS ({Q.CURRENT})
SELECT c.vulnerability_id, v.title, v.severity, count(*) AS affected_assets
FROM cur c LEFT JOIN dim_vulnerability v ON v.vulnerability_id = c.vulnerability_id GROUP BY 1, 2, 3
"""
TOP_VULNERABILITIES_BY_ASSETS_SQL = f"""
WITH p AS ({VULNERABILITY_PREVALENCE_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY affected_assets DESC, vulnerability_id) AS rk FROM p)
SELECT CAST(rk AS INTEGER) AS rank, vulnerability_id, title, affected_assets FROM r WHERE rk <= 20
"""
TOP_RISKY_ASSETS_SQL = f"""
WITH cur AS ({Q.CURRENT}),
per AS (SELECT c.asset_id, count(*) AS findings, CAST(coalesce(sum(v.riskscore), 0) AS DOUBLE) AS total_risk
        FROM cur c LEFT JOIN dim_vulnerability v ON v.vulnerability_id = c.vulnerability_id GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total_risk DESC, asset_id) AS rk FROM per)
SELECT CAST(rk AS INTEGER) AS rank, r.asset_id, d.ip_address, d.host_name, findings, total_risk
FROM r LEFT JOIN dim_asset d ON d.asset_id = r.asset_id WHERE rk <= 100
"""
SITE_RISK_SUMMARY_SQL = f"""
WITH cur AS ({Q.CURRENT}),
asite AS (SELECT a.asset_id, s.site_id FROM fact_asset a JOIN dim_scan s ON s.scan_id = a.last_scan_id),
per AS (SELECT c.asset_id,
          count(*) FILTER (WHERE v.severity = 'Critical') AS cr,
          count(*) FILTER (WHERE v.severity = 'Severe') AS se,
          count(*) FILTER (WHERE v.severity = 'Moderate') AS mo,
          count(*) FILTER (WHERE v.severity IS NULL OR v.severity NOT IN ('Critical', 'Severe', 'Moderate')) AS ot
        FROM cur c LEFT JOIN dim_vulnerability v ON v.vulnerability_id = c.vulnerability_id GROUP BY 1)
SELECT site_id, count(DISTINCT asite.asset_id) AS assets,
       CAST(coalesce(sum(cr), 0) AS BIGINT) AS critical_findings, CAST(coalesce(sum(se), 0) AS BIGINT) AS severe_findings,
       CAST(coalesce(sum(mo), 0) AS BIGINT) AS moderate_findings, CAST(coalesce(sum(ot), 0) AS BIGINT) AS other_findings
FROM asite LEFT JOIN per ON per.asset_id = asite.asset_id GROUP BY site_id
"""
GROUP_EXPOSURE_SUMMARY_SQL = f"""
WITH cur AS ({Q.CURRENT}), crit AS ({Q.CRITICAL}),
mem AS (SELECT DISTINCT asset_group, asset_id FROM ({Q.ASSET_CONTEXT})),
per AS (SELECT c.asset_id, count(*) AS n, count(k.vulnerability_id) AS crit
        FROM cur c LEFT JOIN crit k ON k.vulnerability_id = c.vulnerability_id GROUP BY 1)
SELECT asset_group, count(*) AS assets, CAST(coalesce(sum(n), 0) AS BIGINT) AS current_findings,
       CAST(coalesce(sum(crit), 0) AS BIGINT) AS critical_findings
FROM mem LEFT JOIN per ON per.asset_id = mem.asset_id GROUP BY asset_group
"""
EXPOSURE_CUBE_SQL = f"""
WITH cur AS ({Q.CURRENT}), mem AS (SELECT DISTINCT asset_group, asset_id FROM ({Q.ASSET_CONTEXT})),
r AS (SELECT c.asset_id, c.vulnerability_id, m.asset_group, s.site_id, d.system AS operating_system, v.severity
      FROM cur c LEFT JOIN mem m ON m.asset_id = c.asset_id LEFT JOIN fact_asset a ON a.asset_id = c.asset_id
      LEFT JOIN dim_scan s ON s.scan_id = a.last_scan_id LEFT JOIN dim_asset d ON d.asset_id = c.asset_id
      LEFT JOIN dim_vulnerability v ON v.vulnerability_id = c.vulnerability_id)
SELECT concat_ws(',', CASE WHEN grouping(asset_group) = 0 THEN 'asset_group' END, CASE WHEN grouping(site_id) = 0 THEN 'site_id' END,
                 CASE WHEN grouping(operating_system) = 0 THEN 'operating_system' END,
                 CASE WHEN grouping(severity) = 0 THEN 'severity' END) AS grouped_by,
       asset_group, site_id, operating_system, severity, count(DISTINCT (asset_id, vulnerability_id)) AS findings,
       count(DISTINCT asset_id) AS assets, count(DISTINCT vulnerability_id) AS vulnerabilities
FROM r GROUP BY CUBE (asset_group, site_id, operating_system, severity) HAVING count(*) > 0
"""
SUBNET_ASSET_DENSITY_SQL = f"""
WITH cur AS ({Q.CURRENT}), crit AS ({Q.CRITICAL}),
loc AS (SELECT asset_id, {Q.ip_value("ip_address")} AS ip FROM dim_asset),
per AS (SELECT c.asset_id, count(k.vulnerability_id) AS crit
        FROM cur c LEFT JOIN crit k ON k.vulnerability_id = c.vulnerability_id GROUP BY 1)
SELECT CAST(ip >> 24 AS VARCHAR) || '.' || CAST((ip >> 16) & 255 AS VARCHAR) || '.' || CAST((ip >> 8) & 255 AS VARCHAR) || '.0' AS subnet,
       count(*) AS assets, count(per.crit) AS affected_assets, CAST(coalesce(sum(per.crit), 0) AS BIGINT) AS critical_findings
FROM loc LEFT JOIN per ON per.asset_id = loc.asset_id WHERE ip IS NOT NULL GROUP BY 1
"""

CURRENT_FINDING_AGE_BY_SEVERITY_SQL = f"""
WITH cur AS ({Q.CURRENT}),
first AS (SELECT asset_id, vulnerability_id, min(first_discovered) AS f FROM fact_asset_vulnerability_age GROUP BY 1, 2),
r AS (
  SELECT c.asset_id,
         CASE WHEN v.severity IN ('Critical', 'Severe', 'Moderate') THEN v.severity ELSE 'other' END AS severity,
         CAST(floor({Q.fractional_days("fi.f", Q.AS_OF)}) AS BIGINT) AS d
  FROM cur c
  LEFT JOIN first fi ON fi.asset_id = c.asset_id AND fi.vulnerability_id = c.vulnerability_id
  LEFT JOIN dim_vulnerability v ON v.vulnerability_id = c.vulnerability_id)
SELECT severity,
       CASE WHEN d IS NULL OR d < 0 THEN 'unknown' WHEN d <= 30 THEN '0-30' WHEN d <= 90 THEN '31-90'
            WHEN d <= 180 THEN '91-180' ELSE '181+' END AS age_bucket,
       count(*) AS findings, count(DISTINCT asset_id) AS assets
FROM r GROUP BY 1, 2
"""
GROUP_REMEDIATION_PLAN_SQL = f"""
WITH cur AS ({Q.CURRENT}), mem AS (SELECT DISTINCT asset_group, asset_id FROM ({Q.ASSET_CONTEXT})), fixes AS ({Q.SOLUTION_TEXT}),
totals AS (
  SELECT m.asset_group, x.summary_text AS fix, count(DISTINCT c.vulnerability_id) AS vulnerabilities, count(DISTINCT c.asset_id) AS assets,
         count(*) AS findings, round(coalesce(sum(v.riskscore), 0), 2) AS risk_removed
  FROM cur c JOIN mem m ON m.asset_id = c.asset_id LEFT JOIN dim_vulnerability v ON v.vulnerability_id = c.vulnerability_id
  LEFT JOIN fixes x ON x.vulnerability_id = c.vulnerability_id GROUP BY 1, 2)
SELECT asset_group, fix, row_number() OVER ranks AS fix_rank, vulnerabilities, assets, findings, risk_removed,
       sum(risk_removed) OVER ranks / nullif(sum(risk_removed) OVER (PARTITION BY asset_group), 0) AS share_removed
FROM totals WINDOW ranks AS (PARTITION BY asset_group ORDER BY risk_removed DESC, findings DESC, fix NULLS LAST ROWS UNBOUNDED PRECEDING)
"""
