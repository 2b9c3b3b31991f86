"""Relations between records: duplicate machines, site families and vulnerabilities seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.operators import findings as FI
from scanlytics.operators import graphs as G
from scanlytics.operators import targets as T
from scanlytics.plans import sql_snippets as Q
from scanlytics.plans.coverage import intersecting_pairs
from scanlytics.sources.tables import Warehouse

COOCCURRENCE_MIN_ASSETS = 50


def asset_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Asset records linked, transitively, by the same address text or the same trimmed, lower-cased host name.

    cluster_id is the smallest asset_id of the cluster; cluster_size its record count.
    """
    assets = Warehouse(spark, source).table("dim_asset", "asset_id", "ip_address", "host_name")
    host = F.lower(F.trim(F.col("host_name")))
    keys = assets.select(
        F.col("asset_id").alias("id"),
        F.explode(
            F.array(
                F.when(F.col("ip_address").isNotNull(), F.concat(F.lit("ip:"), F.col("ip_address"))),
                F.when(F.col("host_name").isNotNull(), F.concat(F.lit("host:"), host)),
            )
        ).alias("key"),
    ).where(F.col("key").isNotNull())
    components = G.connected_components(assets.select(F.col("asset_id").alias("id")), keys)
    return G.with_component_sizes(components).select(
        F.col("id").alias("asset_id"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size")
    )


def merged_asset_inventory(spark: SparkSession, source: str) -> DataFrame:
    """One record per machine, with the current findings of the record that stays and of those it supersedes.

    The record whose scan finished last stays; records without such a time come after all others, and
    the highest asset_id decides between equals.
    """
    wh = Warehouse(spark, source)
    current = FI.current_findings(wh.asset_facts, wh.findings).groupBy("asset_id").agg(F.count(F.lit(1)).alias("findings"))
    records = (
        asset_identity_clusters(spark, source)
        .join(wh.table("dim_asset", "asset_id", "ip_address", "host_name", "system"), "asset_id")
        .join(wh.table("fact_asset", "asset_id", "scan_finished"), "asset_id", "left")
        .join(current, "asset_id", "left")
        .fillna(0, ["findings"])
    )
    # nulls compare as lowest
    staying = F.max(F.struct("scan_finished", "asset_id", "ip_address", "host_name", "system", "findings")).alias("staying")
    return (
        records.groupBy("cluster_id")
        .agg(staying, F.count(F.lit(1)).alias("records"), F.sum("findings").alias("all_findings"))
        .select(
            "cluster_id",
            "staying.asset_id",
            "records",
            "staying.ip_address",
            "staying.host_name",
            F.col("staying.system").alias("operating_system"),
            "staying.findings",
            (F.col("all_findings") - F.col("staying.findings")).alias("superseded_findings"),
        )
    )


def site_overlap_components(spark: SparkSession, source: str) -> DataFrame:
    """Sites grouped into families whose included ranges overlap directly or through other sites."""
    intervals = T.target_intervals(Warehouse(spark, source).site_targets, True)
    sites = intervals.select(F.col("site_id").alias("id")).distinct()
    pairs = intersecting_pairs(intervals).select("site_a", "site_b").distinct()
    pair_key = F.concat_ws("-", F.col("site_a").cast("string"), F.col("site_b").cast("string"))
    links = pairs.select(F.col("site_a").alias("id"), pair_key.alias("key")).unionByName(
        pairs.select(F.col("site_b").alias("id"), pair_key.alias("key"))
    )
    components = G.connected_components(sites, links)
    return G.with_component_sizes(components).select(
        F.col("id").alias("site_id"), F.col("component").alias("component_id"), F.col("size").alias("component_size")
    )


def vulnerability_cooccurrence(spark: SparkSession, source: str, min_assets: int = COOCCURRENCE_MIN_ASSETS) -> DataFrame:
    """Pairs of vulnerabilities current together on at least ``min_assets`` assets.

    A pair can only reach ``min_assets`` if each of its vulnerabilities is
    current on that many assets, so rarer vulnerabilities are dropped before
    the self-join on asset_id.  The join is keyed by asset, whose number of
    current findings is bounded, so no task holds more than one asset's
    pairs at a time; pair counts are then map-side combined.
    """
    wh = Warehouse(spark, source)
    current = FI.current_findings(wh.asset_facts, wh.findings).select("asset_id", "vulnerability_id")
    frequent = (
        current.groupBy("vulnerability_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_assets)
        .select("vulnerability_id")
    )
    kept = current.join(frequent, "vulnerability_id", "left_semi")
    a = kept.select("asset_id", F.col("vulnerability_id").alias("vuln_a"))
    b = kept.select("asset_id", F.col("vulnerability_id").alias("vuln_b"))
    return (
        a.join(b, "asset_id")
        .where(F.col("vuln_a") < F.col("vuln_b"))
        .groupBy("vuln_a", "vuln_b")
        .agg(F.count(F.lit(1)).alias("assets"))
        .where(F.col("assets") >= min_assets)
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statement of the co-occurrence counts, over the tables as views.

VULNERABILITY_COOCCURRENCE_SQL = """
WITH cur AS (
  SELECT DISTINCT f.asset_id, f.vulnerability_id
  FROM fact_asset_scan_vulnerability_finding f
  JOIN fact_asset a ON a.asset_id = f.asset_id AND f.scan_id = a.last_scan_id)
SELECT x.vulnerability_id AS vuln_a, y.vulnerability_id AS vuln_b, count(*) AS assets
FROM cur x JOIN cur y ON x.asset_id = y.asset_id AND x.vulnerability_id < y.vulnerability_id
GROUP BY 1, 2 HAVING count(*) >= 50
"""

MERGED_ASSET_INVENTORY_SQL = f"""
WITH RECURSIVE links AS (
  SELECT a.asset_id AS x, b.asset_id AS y FROM dim_asset a
  JOIN dim_asset b ON a.ip_address = b.ip_address OR lower(trim(a.host_name)) = lower(trim(b.host_name))),
reached AS (
  SELECT asset_id, asset_id AS other FROM dim_asset
  UNION SELECT r.asset_id, l.y FROM reached r JOIN links l ON l.x = r.other),
clusters AS (SELECT asset_id, min(other) AS cluster_id FROM reached GROUP BY 1),
per AS (SELECT asset_id, count(*) AS n FROM ({Q.CURRENT}) GROUP BY 1),
ranked AS (
  SELECT c.cluster_id, d.*, coalesce(per.n, 0) AS n,
         row_number() OVER (PARTITION BY c.cluster_id ORDER BY f.scan_finished DESC NULLS LAST, d.asset_id DESC) AS place
  FROM dim_asset d JOIN clusters c ON c.asset_id = d.asset_id
  LEFT JOIN fact_asset f ON f.asset_id = d.asset_id LEFT JOIN per ON per.asset_id = d.asset_id)
SELECT cluster_id, max(asset_id) FILTER (place = 1) AS asset_id, count(*) AS records, max(ip_address) FILTER (place = 1) AS ip_address,
       max(host_name) FILTER (place = 1) AS host_name, max(system) FILTER (place = 1) AS operating_system,
       CAST(sum(n) FILTER (place = 1) AS BIGINT) AS findings, CAST(coalesce(sum(n) FILTER (place > 1), 0) AS BIGINT) AS superseded_findings
FROM ranked GROUP BY 1
"""
