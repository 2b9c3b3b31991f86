"""The four warehouse reports: finding details, critical categories, site summary, subnet coverage.

Each report is a function of DataFrames returning the report's rows with
snake_case columns; ``write_report`` gives them their display labels and
order and saves them.  Jobs taking ``(spark, source)`` read the warehouse
tables under ``source``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.functions.text import first_match_or_null, strip_prefix
from scanlytics.functions.time import DEFAULT_AS_OF, as_of_literal
from scanlytics.operators import assets as A
from scanlytics.operators import findings as FI
from scanlytics.operators import sites as S
from scanlytics.operators import targets as T
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import sql_snippets as Q
from scanlytics.session import run_folder
from scanlytics.sources.tables import Warehouse
from scanlytics.sources.versions import Versions

RECENT_FINDING_DAYS = 75


@dataclass(frozen=True)
class ReportRules:
    """What the reports take up.  Texts are compared literally and in any case."""

    recent_days: float = RECENT_FINDING_DAYS
    critical_above: float = V.CRITICAL_MIN_RISKSCORE
    skipped_asset_site_starts: Sequence[str] = A.EXCLUDED_SITE_PREFIXES
    group_starts: Sequence[str] = A.REPORTED_GROUP_STARTS
    group_parts: Sequence[str] = A.REPORTED_GROUP_PARTS
    skipped_coverage_site_parts: Sequence[str] = (S.COVERAGE_EXCLUDED_NAME,)


DEFAULT_RULES = ReportRules()

# Display labels of each report, in column order, paired with the column they show.
FINDING_DETAILS_LABELS = (
    ("ip_address", "IP Address"),
    ("host_name", "Hostname"),
    ("operating_system", "Operating System"),
    ("scope", "Scope"),
    ("site", "Site"),
    ("asset_group", "Asset Group"),
    ("credential_status", "Credential Status"),
    ("scan_age", "Scan Age"),
    ("date_scan_finished", "Date Scan Finished"),
    ("title", "Vuln Description"),
    ("vuln_age", "Vuln Age"),
    ("cve_id", "CVE ID"),
    ("ms_patch", "MS Patch"),
    ("riskscore", "Riskscore"),
    ("severity", "Severity"),
    ("cvss", "CVSS"),
    ("summary_text", "Vuln Solution"),
    ("asset_id", "AssetID"),
    ("scan_id", "ScanID"),
    ("vulnerability_id", "VulnID"),
)
CRITICAL_CATEGORY_LABELS = (
    ("asset_group", "Asset Group"),
    ("scan_age", "Scan Age"),
    ("ip_address", "IP Address"),
    ("host_name", "Hostname"),
    ("java_total", "Java Total"),
    ("java_versions", "Java Versions"),
    ("php_total", "PHP Total"),
    ("php_versions", "PHP Versions"),
    ("openssl_total", "OpenSSL Total"),
    ("openssl_versions", "OpenSSL Versions"),
    ("bind_total", "ISC BIND Total"),
    ("bind_versions", "ISC BIND Versions"),
    ("apache_total", "Apache HTTPD Total"),
    ("apache_versions", "Apache HTTPD Versions"),
    ("ms_patch_total", "MS Patch Total"),
    ("ms_patches", "MS Patches"),
    ("sun_patch_total", "Sun Patch Total"),
    ("sun_patches", "Sun Patches"),
    ("scope", "Scope"),
    ("site", "Site"),
    ("credential_status", "Credential Status"),
)
SITE_SUMMARY_LABELS = (
    ("site_id", "Site ID"),
    ("site_name", "Site Name"),
    ("scan_id", "Scan ID"),
    ("scan_scope", "Scan Scope"),
    ("scan_status", "Scan Status"),
    ("scan_start", "Scan Start"),
    ("scan_finish", "Scan Finish"),
    ("included_targets", "Included Targets"),
    ("excluded_targets", "Excluded Targets"),
)
SUBNET_COVERAGE_LABELS = (("subnet", "Subnet"), ("included", "Included"), ("excluded", "Excluded"))

FINDING_DETAILS_ORDER = ("ip_address", "asset_id", "vulnerability_id")
CRITICAL_CATEGORY_ORDER = ("asset_group", "asset_id")
SITE_SUMMARY_ORDER = ("site_id",)
SUBNET_COVERAGE_ORDER = ("subnet_int",)


def recent_cutoff(as_of: dt.datetime | str | None, days: float = RECENT_FINDING_DAYS) -> Column:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return as_of_literal(as_of - dt.timedelta(days=days))


def labelled(df: DataFrame, labels, order=()) -> DataFrame:
    """The report with display labels in order, sorted ascending with NULLs last.

    Sort keys need not be shown: the sort runs before the final projection.
    """
    if order:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.select(*[F.col(c).alias(label) for c, label in labels])


def write_report(df: DataFrame, path: str, labels, order=(), fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Writes a report with its display labels in report order.

    CSV output keeps leading and trailing spaces and quotes embedded line
    breaks, so reading it back with ``multiLine=True`` returns the same values.
    """
    out = labelled(df, labels, order)
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
        )
    writer.format(fmt).save(path)


# --------------------------------------------------------------- finding details


def vulnerability_details(vulns: DataFrame, solutions: DataFrame) -> DataFrame:
    """Catalogue rows that have a solution, with advisory ids, rounded scores and the fix text."""
    return (
        vulns.select("vulnerability_id", "title", "severity", "riskscore", "cvss_score")
        .join(V.solution_text(solutions), "vulnerability_id")
        .select(
            "vulnerability_id",
            "title",
            "severity",
            first_match_or_null(F.col("title"), V.CVE_PATTERN).alias("cve_id"),
            first_match_or_null(F.col("title"), V.MS_BULLETIN_PATTERN).alias("ms_patch"),
            F.bround("riskscore", 0).cast("bigint").alias("riskscore"),
            F.bround("cvss_score", 0).alias("cvss"),
            "summary_text",
        )
    )


def _asset_context(wh: Warehouse, as_of, rules: ReportRules) -> DataFrame:
    return A.asset_context(
        wh.assets,
        wh.asset_facts,
        wh.memberships,
        wh.groups,
        as_of_literal(as_of),
        rules.skipped_asset_site_starts,
        rules.group_starts,
        rules.group_parts,
    )


def finding_details_report(wh: Warehouse, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """One row per current, recently seen finding and reportable group membership of its asset."""
    facts = FI.finding_facts(wh.asset_facts, wh.findings, wh.scans, wh.ages, recent_cutoff(as_of, rules.recent_days))
    context = _asset_context(wh, as_of, rules)
    vulns = vulnerability_details(wh.vulnerabilities, wh.solutions)
    joined = facts.join(wh.by_catalogue(vulns), "vulnerability_id").join(context, "asset_id")
    return joined.select(
        "ip_address",
        "host_name",
        "operating_system",
        "scope",
        strip_prefix(F.col("sites"), A.DETAILS_SITE_PREFIX).alias("site"),
        "asset_group",
        "credential_status",
        "scan_age",
        F.to_date("finished").alias("date_scan_finished"),
        "title",
        F.col("age_in_days").alias("vuln_age"),
        "cve_id",
        "ms_patch",
        "riskscore",
        "severity",
        "cvss",
        "summary_text",
        "asset_id",
        "scan_id",
        "vulnerability_id",
    )


# ----------------------------------------------------------- critical categories

CATEGORY_TOTALS = (
    ("java_total", "java"),
    ("php_total", "php"),
    ("openssl_total", "openssl"),
    ("bind_total", "bind"),
    ("apache_total", "apache"),
    ("ms_patch_total", "ms"),
    ("sun_patch_total", "sun"),
)
CATEGORY_LISTS = (
    ("java_versions", "java"),
    ("php_versions", "php"),
    ("openssl_versions", "openssl"),
    ("bind_versions", "bind"),
    ("apache_versions", "apache"),
    ("ms_patches", "ms_patch"),
    ("sun_patches", "sun_patch"),
)
CRITICAL_CATEGORY_COLUMNS = ("asset_id",) + tuple(c for c, _ in CRITICAL_CATEGORY_LABELS)


def critical_evidence(wh: Warehouse, current: DataFrame, above: float = V.CRITICAL_MIN_RISKSCORE) -> DataFrame:
    """Current evidence of critical vulnerabilities, with mined versions and category values.

    The critical list and the categories come from the catalogue and are
    broadcast (behind the catalogue's size check), so instance rows are
    filtered and mined where they are read; versions are mined before any
    shuffle, so the long proof text never crosses the network.
    """
    vulns = wh.vulnerabilities
    critical = wh.by_catalogue(V.critical_vulnerabilities(vulns, above).select("vulnerability_id"))
    mined = wh.instances.join(critical, "vulnerability_id", "left_semi").select(
        "asset_id", "scan_id", "vulnerability_id", *V.version_columns(F.col("proof"))
    )
    evidence = FI.current_evidence(mined, current)
    return evidence.join(wh.by_catalogue(V.vulnerability_categories(vulns)), "vulnerability_id")


def category_summary(evidence: DataFrame) -> DataFrame:
    """Per asset: seven category totals (NULL when zero) and seven descending version lists."""
    totals = [
        F.nullif(F.count_if(F.col("category") == cat), F.lit(0)).cast("bigint").alias(name)
        for name, cat in CATEGORY_TOTALS
    ]
    lists = [
        F.nullif(F.array_join(F.sort_array(F.collect_set(src), asc=False), ", "), F.lit("")).alias(name)
        for name, src in CATEGORY_LISTS
    ]
    summary = evidence.groupBy("asset_id").agg(*totals, *lists)
    positive = F.greatest(*[F.coalesce(F.col(name), F.lit(0)) for name, _ in CATEGORY_TOTALS]) > 0
    return summary.where(positive)


def critical_category_report(wh: Warehouse, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per asset and cleaned group: counts and version lists of current critical evidence."""
    current = FI.current_findings(wh.asset_facts, wh.findings)
    summary = category_summary(critical_evidence(wh, current, rules.critical_above))
    context = _asset_context(wh, as_of, rules)
    return (
        summary.join(context, "asset_id")
        .withColumn("site", strip_prefix(F.col("sites"), A.CATEGORIES_SITE_PREFIX))
        .select(*CRITICAL_CATEGORY_COLUMNS)
        .distinct()
    )


# ------------------------------------------------------------------ site summary


def site_summary_report(wh: Warehouse) -> DataFrame:
    """Per scanned site with listed IP targets: its latest scan and both target lists."""
    latest = S.site_latest_scan(wh.sites, wh.scans)
    lists = T.site_target_lists(wh.site_targets)
    return latest.join(lists, "site_id").select(*[c for c, _ in SITE_SUMMARY_LABELS])


# --------------------------------------------------------------- subnet coverage


def target_subnet_labels(wh: Warehouse) -> DataFrame:
    """Coverage rows before aggregation: each eligible valid target row, repeated as ranges repeat."""
    networks = T.range_multiplicity(T.target_networks(wh.site_targets))
    rows = T.labelled_targets(networks, S.abbreviated_site_names(wh.sites))
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(
        "site_id",
        "target",
        "included",
        "label",
        "subnet",
        "subnet_int",
        F.col("label").startswith("*").alias("starred"),
    )


def subnet_coverage_report(wh: Warehouse, excluded: Sequence[str] = (), rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per /24 subnet where a target's network starts: labels of including and excluding targets.

    ``excluded`` holds texts that keep a site out when its name contains one.
    """
    networks = T.range_multiplicity(T.target_networks(wh.site_targets))
    return T.subnet_coverage(T.labelled_targets(networks, S.abbreviated_site_names(wh.sites, excluded, rules.skipped_coverage_site_parts)))


# ------------------------------------------------------------ jobs over a folder


def run_finding_details_report(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return finding_details_report(Warehouse(spark, source), as_of)


def run_critical_category_report(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return critical_category_report(Warehouse(spark, source), as_of)


def run_site_summary_report(spark: SparkSession, source: str) -> DataFrame:
    return site_summary_report(Warehouse(spark, source))


def run_subnet_coverage_report(spark: SparkSession, source: str, excluded: Sequence[str] = ()) -> DataFrame:
    return subnet_coverage_report(Warehouse(spark, source), excluded)


def run_target_subnet_labels(spark: SparkSession, source: str) -> DataFrame:
    return target_subnet_labels(Warehouse(spark, source))


# ------------------------------------------------------------- publishing

# Of each report: its rows, their display labels in order, the sort order, and whether it leaves out unreadable targets.
REPORT_LAYOUTS = {
    "finding_details_report": (
        lambda wh, as_of, rules: finding_details_report(wh, as_of, rules), FINDING_DETAILS_LABELS, FINDING_DETAILS_ORDER, False
    ),
    "critical_category_report": (
        lambda wh, as_of, rules: critical_category_report(wh, as_of, rules), CRITICAL_CATEGORY_LABELS, CRITICAL_CATEGORY_ORDER, False
    ),
    "site_summary_report": (lambda wh, as_of, rules: site_summary_report(wh), SITE_SUMMARY_LABELS, SITE_SUMMARY_ORDER, True),
    "subnet_coverage_report": (
        lambda wh, as_of, rules: subnet_coverage_report(wh, rules=rules), SUBNET_COVERAGE_LABELS, SUBNET_COVERAGE_ORDER, True
    ),
}
QUARANTINE = "quarantined_site_targets"


def save_report(wh: Warehouse, name: str, folder: str, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Writes one report with display labels and in order to ``folder/<name>``, and returns its plain rows.

    The rows are stored first (``folder/<name>-rows``), so the sort reads them instead of building the report again, and
    sort keys that the report does not show are at hand.  Targets that cannot be read go to
    ``folder/quarantined_site_targets`` with a report that leaves them out.
    """
    report, labels, order, leaves_out = REPORT_LAYOUTS[name]
    rows = report(wh, as_of, rules)
    rows.write.parquet(f"{folder}/{name}-rows")
    rows = wh.spark.read.schema(rows.schema).parquet(f"{folder}/{name}-rows")
    write_report(rows, f"{folder}/{name}", labels, order)
    if leaves_out:
        T.quarantine_site_targets(wh.site_targets).write.mode("overwrite").parquet(f"{folder}/{QUARANTINE}")
    return rows


def save_finding_details_report(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Writes the finding-details report, labelled and sorted, and returns its rows."""
    return save_report(Warehouse(spark, source), "finding_details_report", run_folder(spark, "reports"), as_of)


def save_critical_category_report(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Writes the critical-categories report, labelled and sorted, and returns its rows."""
    return save_report(Warehouse(spark, source), "critical_category_report", run_folder(spark, "reports"), as_of)


def save_site_summary_report(spark: SparkSession, source: str) -> DataFrame:
    """Writes the site-summary report, labelled and sorted, and the targets it leaves out; returns its rows."""
    return save_report(Warehouse(spark, source), "site_summary_report", run_folder(spark, "reports"))


def save_subnet_coverage_report(spark: SparkSession, source: str) -> DataFrame:
    """Writes the subnet-coverage report, labelled and sorted, and the targets it leaves out; returns its rows."""
    return save_report(Warehouse(spark, source), "subnet_coverage_report", run_folder(spark, "reports"))


def publish_reports(spark: SparkSession, source: str, target: str, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Publishes the four reports together under ``target`` and lists what the new release holds.

    The release takes the place of the one before it when all reports are complete; a stop before that leaves the
    old one.  ``released_report`` reads a report of the newest release.
    """
    versions, release = Versions(spark, target), f"release-{uuid.uuid4().hex}"
    newest, wh = versions.newest(), Warehouse(spark, source)
    for name in REPORT_LAYOUTS:
        save_report(wh, name, f"{versions.path}/{release}", as_of, rules)
    versions.publish(newest + 1, [release])
    return release_contents(spark, target)


def released_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One report, or the quarantined targets, of the newest release."""
    versions = Versions(spark, target)
    (release,) = versions.lines(versions.newest())
    return spark.read.parquet(f"{versions.path}/{release}/{name}")


def release_contents(spark: SparkSession, target: str) -> DataFrame:
    """``report, position, label, rows, filled`` for every column of the newest release's reports.

    ``rows`` counts the report's rows and ``filled`` those that have a value in the column.
    """

    def described(name: str) -> DataFrame:
        report = released_report(spark, target, name)
        columns = [
            F.struct(F.lit(i).cast("bigint").alias("position"), F.lit(label).alias("label"), F.count(f"`{label}`").alias("filled"))
            for i, label in enumerate(report.columns, 1)
        ]
        counted = report.agg(F.count(F.lit(1)).alias("rows"), F.array(*columns).alias("columns"))
        listed = counted.select(F.lit(name).alias("report"), "rows", F.explode("columns").alias("column"))
        return listed.select("report", "column.position", "column.label", "rows", "column.filled")

    return reduce(DataFrame.unionByName, map(described, REPORT_LAYOUTS))


def publish_report_release(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Publishes the four reports under the shared checkpoint folder and lists what was written."""
    return publish_reports(spark, source, run_folder(spark, "releases"), as_of)


# ------------------------------------------------------------- reconciliation


def finding_report_omissions(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Every current finding that the finding-details report leaves out, with all reasons that apply.

    Reasons that belong to the asset or its last scan are found once per asset, and those of the
    catalogue once per vulnerability, before they meet the findings.
    """
    wh = Warehouse(spark, source)
    there = F.lit(True).alias("there")

    def lacking(rows: DataFrame, known: DataFrame, keys: list[str], reason: str) -> DataFrame:
        found = known.select(*keys).distinct().select("*", there)
        return rows.join(found, keys, "left").withColumn(reason, F.col("there").isNull()).drop("there")

    assets = FI.last_scans(wh.asset_facts).withColumnRenamed("last_scan_id", "scan_id")
    assets = lacking(assets, wh.table("dim_scan", "scan_id"), ["scan_id"], "no_scan").drop("scan_id")
    assets = lacking(assets, A.scoped_assets(wh.assets), ["asset_id"], "site_excluded")
    grouped = wh.memberships.join(A.reported_groups(wh.groups), "asset_group_id", "left_semi")
    assets = lacking(assets, grouped, ["asset_id"], "no_group")
    listed, solved = wh.table("dim_vulnerability", "vulnerability_id"), wh.table("dim_solution", "vulnerability_id")
    recent = wh.ages.where(F.col("most_recently_discovered") > recent_cutoff(as_of))

    found = FI.current_findings(wh.asset_facts, wh.findings).join(assets, "asset_id")
    found = lacking(found, recent, ["asset_id", "vulnerability_id"], "not_recent")
    catalogue = lacking(listed.unionByName(solved).distinct(), listed, ["vulnerability_id"], "no_catalogue_entry")
    catalogue = lacking(catalogue, solved, ["vulnerability_id"], "no_solution")
    reasons = ["no_scan", "no_catalogue_entry", "no_solution", "not_recent", "site_excluded", "no_group"]
    return (
        found.join(wh.by_catalogue(catalogue), "vulnerability_id", "left")
        .fillna(True, ["no_catalogue_entry", "no_solution"])
        .where(" or ".join(reasons))
        .select("asset_id", "vulnerability_id", "scan_id", *reasons)
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each report returns, over the tables as views.

FINDING_DETAILS_REPORT_SQL = f"""
WITH cur AS ({Q.CURRENT}),
facts AS (
  SELECT c.asset_id, c.vulnerability_id, c.scan_id, s.finished, a.age_in_days
  FROM cur c JOIN dim_scan s ON s.scan_id = c.scan_id
  JOIN fact_asset_vulnerability_age a ON a.asset_id = c.asset_id AND a.vulnerability_id = c.vulnerability_id
  WHERE a.most_recently_discovered > {Q.AS_OF} - INTERVAL 75 DAY),
vd AS (
  SELECT v.vulnerability_id, v.title, v.severity, adv.cve_id, adv.ms_patch,
         CAST(round_even(v.riskscore, 0) AS BIGINT) AS riskscore, round_even(v.cvss_score, 0) AS cvss, st.summary_text
  FROM dim_vulnerability v JOIN ({Q.SOLUTION_TEXT}) st ON st.vulnerability_id = v.vulnerability_id
  JOIN ({Q.ADVISORY_IDS}) adv ON adv.vulnerability_id = v.vulnerability_id),
ctx AS ({Q.ASSET_CONTEXT})
SELECT ctx.ip_address, ctx.host_name, ctx.operating_system, ctx.scope, {Q.strip_prefix("ctx.sites", "DEPT DAG - ")} AS site,
       ctx.asset_group, ctx.credential_status, ctx.scan_age, CAST(f.finished AS DATE) AS date_scan_finished, vd.title,
       f.age_in_days AS vuln_age, vd.cve_id, vd.ms_patch, vd.riskscore, vd.severity, vd.cvss, vd.summary_text,
       f.asset_id, f.scan_id, f.vulnerability_id
FROM facts f JOIN vd ON vd.vulnerability_id = f.vulnerability_id JOIN ctx ON ctx.asset_id = f.asset_id
"""


def _total(category: str) -> str:
    return f"CAST(nullif(count(*) FILTER (WHERE category = '{category}'), 0) AS BIGINT)"


def _listing(column: str) -> str:
    return f"nullif(array_to_string(list_sort(list_distinct(list({column})), 'DESC'), ', '), '')"


CRITICAL_CATEGORY_REPORT_SQL = f"""
WITH cur AS ({Q.CURRENT}), crit AS ({Q.CRITICAL}),
ev AS (
  SELECT i.asset_id, i.vulnerability_id, {Q.VERSION_COLUMNS}
  FROM fact_asset_scan_vulnerability_instance i
  JOIN cur c ON c.asset_id = i.asset_id AND c.scan_id = i.scan_id AND c.vulnerability_id = i.vulnerability_id
  WHERE i.vulnerability_id IN (SELECT vulnerability_id FROM crit)),
evc AS (SELECT ev.*, vc.category, vc.ms_patch, vc.sun_patch FROM ev JOIN ({Q.VULNERABILITY_CATEGORIES}) vc
        ON vc.vulnerability_id = ev.vulnerability_id),
summ AS (
  SELECT asset_id,
    {_total("java")} AS java_total, {_listing("java")} AS java_versions,
    {_total("php")} AS php_total, {_listing("php")} AS php_versions,
    {_total("openssl")} AS openssl_total, {_listing("openssl")} AS openssl_versions,
    {_total("bind")} AS bind_total, {_listing("bind")} AS bind_versions,
    {_total("apache")} AS apache_total, {_listing("apache")} AS apache_versions,
    {_total("ms")} AS ms_patch_total, {_listing("ms_patch")} AS ms_patches,
    {_total("sun")} AS sun_patch_total, {_listing("sun_patch")} AS sun_patches
  FROM evc GROUP BY asset_id HAVING count(category) > 0),
ctx AS ({Q.ASSET_CONTEXT})
SELECT DISTINCT s.asset_id, ctx.asset_group, ctx.scan_age, ctx.ip_address, ctx.host_name,
  java_total, java_versions, php_total, php_versions, openssl_total, openssl_versions, bind_total, bind_versions,
  apache_total, apache_versions, ms_patch_total, ms_patches, sun_patch_total, sun_patches,
  ctx.scope, {Q.strip_prefix("ctx.sites", "DEPT SITE - ")} AS site, ctx.credential_status
FROM summ s JOIN ctx ON ctx.asset_id = s.asset_id
"""

_LISTS = f"""
WITH tn AS ({Q.TARGET_NETWORKS}),
addr AS (
  SELECT site_id, included, network AS address FROM tn WHERE contains(target, '-')
  UNION ALL
  SELECT site_id, included, target FROM dim_site_target WHERE type = 'ip' AND NOT contains(target, '-'))
SELECT site_id,
       array_to_string(list_sort(list_distinct(list(address) FILTER (WHERE included))), ', ') AS included_targets,
       array_to_string(list_sort(list_distinct(list(address) FILTER (WHERE NOT included))), ', ') AS excluded_targets
FROM addr WHERE included IS NOT NULL GROUP BY site_id
"""
_LATEST = """
WITH l AS (SELECT site_id, max(scan_id) AS scan_id FROM dim_scan GROUP BY site_id)
SELECT l.site_id, st.name AS site_name, l.scan_id,
       CASE WHEN lower(st.scan_engine_name) LIKE '%internal%' THEN 'Internal'
            WHEN lower(st.scan_engine_name) LIKE '%external%' THEN 'External' ELSE 'Other' END AS scan_scope,
       s.status_description AS scan_status, s.started AS scan_start, s.finished AS scan_finish
FROM l JOIN dim_scan s ON s.scan_id = l.scan_id JOIN dim_site st ON st.site_id = l.site_id
WHERE st.scan_engine_id IS NOT NULL
"""
SITE_SUMMARY_REPORT_SQL = f"""
SELECT l.*, t.included_targets, t.excluded_targets
FROM ({_LATEST}) l JOIN ({_LISTS}) t ON t.site_id = l.site_id
"""
_SHORT_NAMES = """
SELECT site_id,
  CASE WHEN lower(name) LIKE '%monthly%' THEN (CASE WHEN starts_with(name, 'Monthly ') THEN 'M' || substr(name, 9) ELSE name END)
       WHEN lower(name) LIKE '%datacenter%' THEN (CASE WHEN starts_with(name, 'DATACENTER ') THEN 'DC' || substr(name, 12) ELSE name END)
       WHEN lower(name) LIKE '%dept site%' THEN (CASE WHEN starts_with(name, 'DEPT SITE - ') THEN substr(name, 13) ELSE name END)
       WHEN lower(name) LIKE '%service site%' THEN (CASE WHEN starts_with(name, 'SERVICE SITE - ') THEN substr(name, 16) ELSE name END)
       WHEN lower(name) LIKE '%weekly%' THEN (CASE WHEN starts_with(name, 'WEEKLY - ') THEN substr(name, 10) ELSE name END)
       WHEN lower(name) LIKE '%primary data center%' THEN 'PDC'
       WHEN lower(name) LIKE '%secondary data center%' THEN 'SDC'
       ELSE name END AS short_name
FROM dim_site WHERE name IS NOT NULL AND lower(name) NOT LIKE '%outside pfw%'
"""
TARGET_SUBNET_LABELS_SQL = f"""
WITH tn AS ({Q.TARGET_NETWORKS}),
k AS (SELECT site_id, target, count(*) AS k FROM tn WHERE kind = 'range' GROUP BY 1, 2),
r AS (
  SELECT tn.site_id, tn.target, tn.included, coalesce(k.k, 1) AS copies,
         CASE WHEN tn.kind = 'range' AND tn.mask_bits < 24 THEN '*' ELSE '' END || sn.short_name || '(' || tn.network || ')' AS label,
         CAST(tn.network_int >> 24 AS VARCHAR) || '.' || CAST((tn.network_int >> 16) & 255 AS VARCHAR) || '.'
           || CAST((tn.network_int >> 8) & 255 AS VARCHAR) || '.0' AS subnet,
         tn.network_int & 4294967040 AS subnet_int
  FROM tn JOIN ({_SHORT_NAMES}) sn ON sn.site_id = tn.site_id
  LEFT JOIN k ON k.site_id = tn.site_id AND k.target = tn.target)
SELECT site_id, target, included, label, subnet, subnet_int, starts_with(label, '*') AS starred
FROM (SELECT *, unnest(range(copies)) AS copy_no FROM r)
"""
SUBNET_COVERAGE_REPORT_SQL = f"""
SELECT subnet, subnet_int,
       string_agg(label, chr(13) || chr(10) ORDER BY label) FILTER (WHERE included) AS included,
       string_agg(label, chr(13) || chr(10) ORDER BY label) FILTER (WHERE NOT included) AS excluded
FROM ({TARGET_SUBNET_LABELS_SQL}) GROUP BY subnet, subnet_int
"""

_GROUPED = """SELECT m.asset_id FROM dim_asset_group_asset m JOIN dim_asset_group g ON g.asset_group_id = m.asset_group_id
  WHERE regexp_matches(g.name, '^DEPT DAG|Orphans', 'i')"""
FINDING_REPORT_OMISSIONS_SQL = f"""
WITH flags AS (
  SELECT c.asset_id, c.vulnerability_id, c.scan_id,
         c.scan_id NOT IN (SELECT scan_id FROM dim_scan) AS no_scan,
         c.vulnerability_id NOT IN (SELECT vulnerability_id FROM dim_vulnerability) AS no_catalogue_entry,
         c.vulnerability_id NOT IN (SELECT vulnerability_id FROM dim_solution) AS no_solution,
         NOT EXISTS (SELECT 1 FROM fact_asset_vulnerability_age a WHERE a.asset_id = c.asset_id AND a.vulnerability_id = c.vulnerability_id
                     AND a.most_recently_discovered > {Q.AS_OF} - INTERVAL 75 DAY) AS not_recent,
         c.asset_id NOT IN (SELECT asset_id FROM dim_asset WHERE {Q.scoped("sites")}) AS site_excluded,
         c.asset_id NOT IN ({_GROUPED}) AS no_group
  FROM ({Q.CURRENT}) c)
SELECT * FROM flags WHERE no_scan OR no_catalogue_entry OR no_solution OR not_recent OR site_excluded OR no_group
"""
