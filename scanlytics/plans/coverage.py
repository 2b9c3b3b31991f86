"""Scan scope: which addresses sites include or exclude, and how site scopes overlap.

Jobs that only count the ranges around an address sum up where ranges begin and end.
Those that name them join on the /24 block number of each address or
interval, or the /16 one for wide ranges (an equi-join that Spark hash-partitions
and adaptive execution can split when skewed), then check exact bounds.  No job
compares every address with every target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.functions.addresses import address_value, dotted
from scanlytics.operators import assets as A
from scanlytics.operators import findings as FI
from scanlytics.operators import targets as T
from scanlytics.plans import sql_snippets as Q
from scanlytics.sources.tables import Warehouse


def conflicting_site_targets(spark: SparkSession, source: str) -> DataFrame:
    """Targets a site lists both as included and as excluded, with how many rows name them."""
    wh = Warehouse(spark, source)
    return (
        wh.site_targets.groupBy("site_id", "type", "target")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.bool_or(F.col("included")).alias("_in"),
            F.bool_or(~F.col("included")).alias("_out"),
        )
        .where(F.col("_in") & F.col("_out"))
        .select("site_id", "type", "target", "rows")
    )


def _asset_addresses(wh: Warehouse) -> DataFrame:
    return (
        wh.table("dim_asset", "asset_id", "ip_address")
        .withColumn("ip_int", address_value(F.col("ip_address")))
        .where(F.col("ip_int").isNotNull())
    )


def _flagged_intervals(wh: Warehouse) -> DataFrame:
    return (
        T.target_networks(wh.site_targets)
        .where(F.col("included").isNotNull())
        .select("site_id", "included", "lo", "hi")
        .distinct()
    )


def asset_target_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per asset with a valid address: sites including it, sites excluding it, and whether it is covered."""
    wh = Warehouse(spark, source)
    assets = _asset_addresses(wh)
    # a site's merged ranges are disjoint, so each one that contains an address is another site's
    ranges = T.merge_runs(_flagged_intervals(wh), ("site_id", "included"), largest=_largest_site_targets(wh))
    included = F.col("included")
    counts = T.count_intervals_at(assets, ranges, including_sites=included, excluding_sites=~included)
    return assets.join(counts, "ip_int").select(
        "asset_id",
        "ip_address",
        "including_sites",
        "excluding_sites",
        ((F.col("including_sites") > 0) & (F.col("excluding_sites") == 0)).alias("covered"),
    )


def _assets_inside(assets: DataFrame, intervals: DataFrame) -> DataFrame:
    """The ``asset_id`` of each asset with an address in some interval, once."""
    inside = T.count_intervals_at(assets, intervals, n=F.lit(True)).where("n > 0")
    return assets.join(inside, "ip_int", "left_semi").select("asset_id").distinct()


def uncovered_assets(spark: SparkSession, source: str) -> DataFrame:
    """Assets with a valid address that no site includes in scope, with their current findings.

    These are machines the scanner reports but no site's targets cover, so
    their findings come from scans that may not run again.  Exclusions do
    not matter here: an address counts as covered when any site includes it.
    """
    wh = Warehouse(spark, source)
    assets = _asset_addresses(wh)
    covered = _assets_inside(assets, _included_intervals(wh))
    per_asset = FI.current_findings(wh.asset_facts, wh.findings).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        assets.join(covered, "asset_id", "left_anti")
        .join(per_asset, "asset_id", "left")
        .select("asset_id", "ip_address", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("current_findings"))
    )


def asset_group_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per cleaned asset group: member assets, those with a valid address, and those some site scans.

    An address is in a site's effective scope when one of the site's
    included targets contains it and none of the same site's excluded
    targets does; an asset is covered when some address it carries is in
    some site's effective scope.
    """
    wh = Warehouse(spark, source)
    members = A.asset_memberships(wh.assets, wh.memberships, wh.groups).select("asset_group", "asset_id").distinct()
    assets = _asset_addresses(wh)
    addressed = assets.select("asset_id").distinct().withColumn("_addr", F.lit(True))
    scopes = T.effective_scope(_flagged_intervals(wh), largest=_largest_site_targets(wh))
    covered = _assets_inside(assets, scopes).withColumn("_cov", F.lit(True))
    return (
        members.join(addressed, "asset_id", "left")
        .join(covered, "asset_id", "left")
        .groupBy("asset_group")
        .agg(
            F.count(F.lit(1)).alias("assets"),
            F.count("_addr").alias("addressed_assets"),
            F.count("_cov").alias("covered_assets"),
        )
    )


def excluded_asset_findings(spark: SparkSession, source: str) -> DataFrame:
    """Current findings on assets whose address their own (last-scanned) site excludes."""
    wh = Warehouse(spark, source)
    asset_site = (
        FI.last_scans(wh.asset_facts)
        .join(wh.table("dim_scan", "scan_id", "site_id"), F.col("last_scan_id") == F.col("scan_id"))
        .select("asset_id", "site_id")
    )
    located = _asset_addresses(wh).join(asset_site, "asset_id")
    excluded = _flagged_intervals(wh).where(~F.col("included")).select("site_id", "lo", "hi")
    inside = (
        T.addresses_in_intervals(located, excluded, keys=("site_id",))
        .select("asset_id", "site_id", "ip_address")
        .distinct()
    )
    current = FI.current_findings(wh.asset_facts, wh.findings)
    return current.join(inside, "asset_id").select("asset_id", "vulnerability_id", "site_id", "ip_address")


def intersecting_pairs(intervals: DataFrame) -> DataFrame:
    """Intersecting interval pairs of different sites, each found once, with the overlap size.

    Two intervals intersect exactly when the start of one lies inside the
    other, so the pairs come from a point-in-interval join of interval
    starts against intervals (keyed by /24 block, see addresses_in_intervals)
    rather than from all pairs that share a block.  A pair whose starts are
    equal is found from both sides and kept once, from the lower site id.
    """
    starts = intervals.select(
        F.col("site_id").alias("site_b"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"), F.col("lo").alias("ip_int")
    )
    hits = T.addresses_in_intervals(starts, intervals.select("site_id", "lo", "hi"))
    kept = hits.where(
        (F.col("site_id") != F.col("site_b"))
        & ((F.col("lo") < F.col("lo_b")) | ((F.col("lo") == F.col("lo_b")) & (F.col("site_id") < F.col("site_b"))))
    )
    overlap = F.least("hi", "hi_b") - F.greatest("lo", "lo_b") + 1
    return kept.select(
        F.least("site_id", "site_b").alias("site_a"),
        F.greatest("site_id", "site_b").alias("site_b"),
        overlap.alias("overlap"),
    )


def _largest_site_targets(wh: Warehouse) -> int:
    """Most target rows of any one site: an upper bound on a site's intervals, read without parsing."""
    return T.largest_group(wh.table("dim_site_target", "site_id"), ["site_id"])


def _included_intervals(wh: Warehouse) -> DataFrame:
    return T.target_intervals(wh.site_targets, True)


def overlapping_site_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of sites whose included ranges intersect: intersecting interval pairs and shared addresses."""
    wh = Warehouse(spark, source)
    intervals = _included_intervals(wh)
    pairs = intersecting_pairs(intervals).groupBy("site_a", "site_b").agg(F.count(F.lit(1)).alias("interval_pairs"))
    shared = (
        intersecting_pairs(T.merge_runs(intervals, largest=_largest_site_targets(wh)))
        .groupBy("site_a", "site_b")
        .agg(F.sum("overlap").cast("bigint").alias("shared_addresses"))
    )
    return pairs.join(shared, ["site_a", "site_b"]).select("site_a", "site_b", "interval_pairs", "shared_addresses")


def merged_site_scope(spark: SparkSession, source: str) -> DataFrame:
    """Each site's effective scope as maximal runs: included ranges merged, excluded ranges removed."""
    wh = Warehouse(spark, source)
    runs = T.effective_scope(_flagged_intervals(wh), largest=_largest_site_targets(wh))
    return runs.select(
        "site_id",
        F.col("lo").alias("start_int"),
        F.col("hi").alias("end_int"),
        dotted(F.col("lo")).alias("start_ip"),
        dotted(F.col("hi")).alias("end_ip"),
        (F.col("hi") - F.col("lo") + 1).alias("addresses"),
    )


def subnet_scanned_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Per /24, the addresses that sites really scan after their exclusions, and those that several sites scan."""
    wh = Warehouse(spark, source)
    return T.scanned_addresses_per_subnet(T.effective_scope(_flagged_intervals(wh), largest=_largest_site_targets(wh)))


def engine_allow_lists(spark: SparkSession, source: str) -> DataFrame:
    """Per scan engine, the shortest list of networks that holds exactly the addresses its sites scan.

    An excluded target binds only the site that lists it: another site of the engine may still scan its addresses.
    """
    wh = Warehouse(spark, source)
    engines = wh.table("dim_site", "site_id", "scan_engine_id").where("scan_engine_id is not null")
    scopes = T.effective_scope(_flagged_intervals(wh), largest=_largest_site_targets(wh)).join(engines, "site_id")
    # a site has at most two runs for each of its targets
    largest = 2 * T.largest_group(wh.table("dim_site_target", "site_id").join(engines, "site_id"), ["scan_engine_id"])
    networks = T.covering_networks(T.merge_runs(scopes, ("scan_engine_id",), largest=largest), "scan_engine_id")
    return networks.select(
        "scan_engine_id",
        F.concat(dotted(F.col("start")), F.lit("/"), F.col("mask_bits").cast("string")).alias("network"),
        F.col("start").alias("start_int"),
        "addresses",
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each job returns, over the tables as views.

CONFLICTING_SITE_TARGETS_SQL = """
SELECT site_id, type, target, count(*) AS rows FROM dim_site_target
GROUP BY site_id, type, target HAVING bool_or(included) AND bool_or(NOT included)
"""
_LOCATED = f"SELECT asset_id, ip_address, {Q.ip_value('ip_address')} AS ip FROM dim_asset"
ASSET_TARGET_COVERAGE_SQL = f"""
WITH a AS (SELECT * FROM ({_LOCATED}) WHERE ip IS NOT NULL),
tn AS ({Q.TARGET_NETWORKS}),
h AS (SELECT a.asset_id, count(DISTINCT tn.site_id) FILTER (WHERE tn.included) AS inc,
             count(DISTINCT tn.site_id) FILTER (WHERE NOT tn.included) AS exc
      FROM a JOIN tn ON a.ip BETWEEN tn.lo AND tn.hi GROUP BY 1)
SELECT a.asset_id, a.ip_address, coalesce(h.inc, 0) AS including_sites, coalesce(h.exc, 0) AS excluding_sites,
       coalesce(h.inc, 0) > 0 AND coalesce(h.exc, 0) = 0 AS covered
FROM a LEFT JOIN h ON h.asset_id = a.asset_id
"""
EXCLUDED_ASSET_FINDINGS_SQL = f"""
WITH cur AS ({Q.CURRENT}), tn AS ({Q.TARGET_NETWORKS}),
a AS (SELECT l.asset_id, l.ip_address, l.ip, s.site_id FROM ({_LOCATED}) l
      JOIN fact_asset fa ON fa.asset_id = l.asset_id JOIN dim_scan s ON s.scan_id = fa.last_scan_id
      WHERE l.ip IS NOT NULL)
SELECT c.asset_id, c.vulnerability_id, a.site_id, a.ip_address
FROM cur c JOIN a ON a.asset_id = c.asset_id
WHERE EXISTS (SELECT 1 FROM tn WHERE tn.site_id = a.site_id AND tn.included = false AND a.ip BETWEEN tn.lo AND tn.hi)
"""
_INCLUDED_INTERVALS = f"SELECT DISTINCT site_id, lo, hi FROM ({Q.TARGET_NETWORKS}) WHERE included"
OVERLAPPING_SITE_RANGES_SQL = f"""
WITH iv AS ({_INCLUDED_INTERVALS}),
pairs AS (SELECT a.site_id AS site_a, b.site_id AS site_b, count(*) AS interval_pairs
          FROM iv a JOIN iv b ON a.site_id < b.site_id AND a.lo <= b.hi AND b.lo <= a.hi GROUP BY 1, 2),
marked AS (SELECT *, max(hi) OVER (PARTITION BY site_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
           FROM iv),
grouped AS (SELECT *, sum(CASE WHEN reach IS NULL OR lo > reach + 1 THEN 1 ELSE 0 END)
                        OVER (PARTITION BY site_id ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS grp FROM marked),
runs AS (SELECT site_id, min(lo) AS lo, max(hi) AS hi FROM grouped GROUP BY site_id, grp),
shared AS (SELECT a.site_id AS site_a, b.site_id AS site_b, sum(least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1) AS shared
           FROM runs a JOIN runs b ON a.site_id < b.site_id AND a.lo <= b.hi AND b.lo <= a.hi GROUP BY 1, 2)
SELECT p.site_a, p.site_b, p.interval_pairs, CAST(s.shared AS BIGINT) AS shared_addresses
FROM pairs p JOIN shared s ON s.site_a = p.site_a AND s.site_b = p.site_b
"""
UNCOVERED_ASSETS_SQL = f"""
WITH a AS (SELECT * FROM ({_LOCATED}) WHERE ip IS NOT NULL),
tn AS ({Q.TARGET_NETWORKS}),
cur AS ({Q.CURRENT}),
per AS (SELECT asset_id, count(*) AS n FROM cur GROUP BY 1)
SELECT a.asset_id, a.ip_address, CAST(coalesce(per.n, 0) AS BIGINT) AS current_findings
FROM a LEFT JOIN per ON per.asset_id = a.asset_id
WHERE NOT EXISTS (SELECT 1 FROM tn WHERE tn.included AND a.ip BETWEEN tn.lo AND tn.hi)
"""
ASSET_GROUP_COVERAGE_SQL = f"""
WITH mem AS (SELECT DISTINCT regexp_replace(g.name, '^DEPT DAG - |\\(Internal\\)|\\(External\\)', '', 'g') AS asset_group,
                             d.asset_id
             FROM dim_asset d JOIN dim_asset_group_asset m ON m.asset_id = d.asset_id
             JOIN dim_asset_group g ON g.asset_group_id = m.asset_group_id
             WHERE {Q.scoped("d.sites")} AND regexp_matches(g.name, '^DEPT DAG|Orphans', 'i')),
a AS (SELECT * FROM ({_LOCATED}) WHERE ip IS NOT NULL),
tn AS ({Q.TARGET_NETWORKS}),
cov AS (SELECT DISTINCT a.asset_id FROM a JOIN tn i ON i.included AND a.ip BETWEEN i.lo AND i.hi
        WHERE NOT EXISTS (SELECT 1 FROM tn e
                          WHERE e.site_id = i.site_id AND NOT e.included AND a.ip BETWEEN e.lo AND e.hi))
SELECT asset_group, count(*) AS assets,
       count(*) FILTER (WHERE asset_id IN (SELECT asset_id FROM a)) AS addressed_assets,
       count(*) FILTER (WHERE asset_id IN (SELECT asset_id FROM cov)) AS covered_assets
FROM mem GROUP BY asset_group
"""
# Stretches of addresses that a site scans, cut wherever one of its targets or a /24 begins.
_SCANNED = f"""
WITH targets AS (SELECT DISTINCT site_id, included, lo, hi FROM ({Q.TARGET_NETWORKS}) WHERE included IS NOT NULL),
edges AS (
  SELECT site_id, lo AS place FROM targets UNION SELECT site_id, hi + 1 FROM targets
  UNION SELECT site_id, unnest(generate_series(((lo >> 8) + 1) << 8, hi, 256)) FROM targets),
pieces AS (SELECT site_id, place AS lo, lead(place) OVER (PARTITION BY site_id ORDER BY place) - 1 AS hi FROM edges),
scanned AS (
  SELECT site_id, lo, hi FROM pieces p WHERE hi IS NOT NULL
  AND EXISTS (SELECT 1 FROM targets t WHERE t.site_id = p.site_id AND t.included AND p.lo BETWEEN t.lo AND t.hi)
  AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.site_id = p.site_id AND NOT t.included AND p.lo BETWEEN t.lo AND t.hi))
"""
SUBNET_SCANNED_ADDRESSES_SQL = f"""
{_SCANNED},
addresses AS (
  SELECT address, count(*) AS sites FROM (SELECT site_id, unnest(generate_series(lo, hi)) AS address FROM scanned) GROUP BY 1),
per_subnet AS (SELECT lo >> 8 AS block, count(DISTINCT site_id) AS sites FROM scanned GROUP BY 1)
SELECT CAST(block >> 16 AS VARCHAR) || '.' || CAST((block >> 8) & 255 AS VARCHAR) || '.' || CAST(block & 255 AS VARCHAR) || '.0' AS subnet,
       any_value(s.sites) AS sites, count(*) AS scanned_addresses, count_if(a.sites > 1) AS shared_addresses
FROM addresses a JOIN per_subnet s ON s.block = a.address >> 8 GROUP BY block
"""
ENGINE_ALLOW_LISTS_SQL = f"""
{_SCANNED.replace("WITH ", "WITH RECURSIVE ", 1)},
stretches AS (
  SELECT DISTINCT s.scan_engine_id AS engine, p.lo, p.hi FROM scanned p JOIN dim_site s ON s.site_id = p.site_id WHERE s.scan_engine_id IS NOT NULL),
marked AS (
  SELECT *, max(hi) OVER (PARTITION BY engine ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM stretches),
numbered AS (
  SELECT *, sum(CASE WHEN lo <= reach + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY engine ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS run FROM marked),
runs AS (SELECT engine, min(lo) AS lo, max(hi) AS hi FROM numbered GROUP BY engine, run),
sizes AS (SELECT unnest(generate_series(0, 32)) AS bits),
-- from each run's lowest address on, the largest network that begins there and ends inside the run
cut AS (
  SELECT engine, lo AS start, hi, (SELECT max(bits) FROM sizes WHERE lo % (1::BIGINT << bits) = 0 AND lo + (1::BIGINT << bits) - 1 <= hi) AS bits FROM runs
  UNION ALL
  SELECT engine, start + (1::BIGINT << bits), hi,
         (SELECT max(n.bits) FROM sizes n WHERE (start + (1::BIGINT << cut.bits)) % (1::BIGINT << n.bits) = 0
          AND start + (1::BIGINT << cut.bits) + (1::BIGINT << n.bits) - 1 <= hi)
  FROM cut WHERE start + (1::BIGINT << bits) <= hi)
SELECT engine AS scan_engine_id, {Q.dotted("start")} || '/' || CAST(32 - bits AS VARCHAR) AS network, start AS start_int, 1::BIGINT << bits AS addresses
FROM cut
"""
