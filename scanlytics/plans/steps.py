"""The reports' building blocks, each runnable as its own job over a warehouse folder.

Every job here is one reusable step of the four reports (scoping, context,
catalogue text work, latest scans, target parsing) exposed with the same
``(spark, source)`` signature as the reports, so a team can inspect or
materialise an intermediate result on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlytics.functions.time import as_of_literal
from scanlytics.operators import assets as A
from scanlytics.operators import findings as FI
from scanlytics.operators import sites as S
from scanlytics.operators import targets as T
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import sql_snippets as Q
from scanlytics.plans.reports import recent_cutoff
from scanlytics.session import run_folder
from scanlytics.sources.tables import Warehouse


def scoped_assets(spark: SparkSession, source: str) -> DataFrame:
    """Assets outside service, unknown and test sites, with scope and site text cleaned two ways."""
    return A.scoped_assets(Warehouse(spark, source).table("dim_asset", "asset_id", "sites"))


def asset_context(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Per scoped asset and reportable group membership: identity, OS, scope, group, credentials, scan age."""
    wh = Warehouse(spark, source)
    return A.asset_context(wh.assets, wh.asset_facts, wh.memberships, wh.groups, as_of_literal(as_of))


def critical_vulnerabilities(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue entries with severity exactly 'Critical' or a risk score above 650."""
    return V.critical_vulnerabilities(Warehouse(spark, source).vulnerabilities)


def advisory_ids(spark: SparkSession, source: str) -> DataFrame:
    """CVE id and Microsoft bulletin id of each vulnerability title."""
    return V.advisory_ids(Warehouse(spark, source).table("dim_vulnerability", "vulnerability_id", "title"))


def vulnerability_categories(spark: SparkSession, source: str) -> DataFrame:
    """Software family of each vulnerability title, with its bulletin or Sun patch name."""
    return V.vulnerability_categories(Warehouse(spark, source).table("dim_vulnerability", "vulnerability_id", "title"))


def software_versions(spark: SparkSession, source: str) -> DataFrame:
    """Java, PHP, OpenSSL, BIND and Apache HTTPD version text mined from every proof."""
    return V.software_versions(Warehouse(spark, source).instances)


def solution_text(spark: SparkSession, source: str) -> DataFrame:
    """Each vulnerability's latest fix as plain text."""
    return V.solution_text(Warehouse(spark, source).solutions)


def finding_facts(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Current findings with their scan's finish time and a recent age row."""
    wh = Warehouse(spark, source)
    return FI.finding_facts(wh.asset_facts, wh.findings, wh.scans, wh.ages, recent_cutoff(as_of))


def site_latest_scan(spark: SparkSession, source: str) -> DataFrame:
    """Each configured site's latest scan by id, with engine scope, status and times."""
    wh = Warehouse(spark, source)
    return S.site_latest_scan(wh.sites, wh.scans)


def abbreviated_site_names(spark: SparkSession, source: str) -> DataFrame:
    """Coverage-eligible sites with their short display names."""
    return S.abbreviated_site_names(Warehouse(spark, source).table("dim_site", "site_id", "name"))


def target_networks(spark: SparkSession, source: str) -> DataFrame:
    """Valid IP targets with numeric bounds and the network each is reported as."""
    return T.target_networks(Warehouse(spark, source).site_targets)


def site_target_lists(spark: SparkSession, source: str) -> DataFrame:
    """Per site, the included and excluded address lists."""
    return T.site_target_lists(Warehouse(spark, source).site_targets)


def quarantine_site_targets(spark: SparkSession, source: str) -> DataFrame:
    """Writes the IP targets that cannot be read as an address or range to a table, and returns them with the reason."""
    rejected, path = T.quarantine_site_targets(Warehouse(spark, source).site_targets), run_folder(spark, "quarantined_site_targets")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each job returns, over the tables as views.

SCOPED_ASSETS_SQL = f"""
SELECT asset_id, {Q.scope("sites")} AS scope,
       {Q.strip_prefix("sites", "DEPT DAG - ")} AS site_r1, {Q.strip_prefix("sites", "DEPT SITE - ")} AS site_r2
FROM dim_asset WHERE {Q.scoped("sites")}
"""
ASSET_CONTEXT_SQL = Q.ASSET_CONTEXT
CRITICAL_VULNERABILITIES_SQL = Q.CRITICAL
ADVISORY_IDS_SQL = Q.ADVISORY_IDS
VULNERABILITY_CATEGORIES_SQL = Q.VULNERABILITY_CATEGORIES
SOFTWARE_VERSIONS_SQL = f"""
SELECT asset_id, scan_id, vulnerability_id, {Q.VERSION_COLUMNS}
FROM fact_asset_scan_vulnerability_instance
"""
SOLUTION_TEXT_SQL = Q.SOLUTION_TEXT
FINDING_FACTS_SQL = f"""
WITH cur AS ({Q.CURRENT})
SELECT c.asset_id, c.vulnerability_id, c.scan_id, s.finished, a.age_in_days
FROM cur c
JOIN dim_scan s ON s.scan_id = c.scan_id
JOIN fact_asset_vulnerability_age a ON a.asset_id = c.asset_id AND a.vulnerability_id = c.vulnerability_id
WHERE a.most_recently_discovered > {Q.AS_OF} - INTERVAL 75 DAY
"""
SITE_LATEST_SCAN_SQL = """
WITH l AS (SELECT site_id, max(scan_id) AS scan_id FROM dim_scan GROUP BY site_id)
SELECT l.site_id, st.name AS site_name, l.scan_id,
       CASE WHEN lower(st.scan_engine_name) LIKE '%internal%' THEN 'Internal'
            WHEN lower(st.scan_engine_name) LIKE '%external%' THEN 'External' ELSE 'Other' END AS scan_scope,
       s.status_description AS scan_status, s.started AS scan_start, s.finished AS scan_finish
FROM l JOIN dim_scan s ON s.scan_id = l.scan_id JOIN dim_site st ON st.site_id = l.site_id
WHERE st.scan_engine_id IS NOT NULL
"""
ABBREVIATED_SITE_NAMES_SQL = """
SELECT site_id, name,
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
TARGET_NETWORKS_SQL = Q.TARGET_NETWORKS
SITE_TARGET_LISTS_SQL = f"""
WITH tn AS ({Q.TARGET_NETWORKS}),
addr AS (
  SELECT site_id, included, network AS address FROM tn WHERE contains(target, '-')
  UNION ALL
  SELECT site_id, included, target FROM dim_site_target WHERE type = 'ip' AND NOT contains(target, '-')
)
SELECT site_id,
       array_to_string(list_sort(list_distinct(list(address) FILTER (WHERE included))), ', ') AS included_targets,
       array_to_string(list_sort(list_distinct(list(address) FILTER (WHERE NOT included))), ', ') AS excluded_targets
FROM addr WHERE included IS NOT NULL GROUP BY site_id
"""
