"""Data-quality checks on the warehouse export: duplicates, dangling references, disagreeing ages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.sources.tables import TABLE_COLUMNS, Warehouse
from scanlytics.plans import sql_snippets as Q

FINDING = "fact_asset_scan_vulnerability_finding"
INSTANCE = "fact_asset_scan_vulnerability_instance"
AGE = "fact_asset_vulnerability_age"

# Links checked for dangling references: (child table, child column, parent table, parent column).
REFERENCES = (
    ("dim_asset_group_asset", "asset_id", "dim_asset", "asset_id"),
    ("fact_asset", "asset_id", "dim_asset", "asset_id"),
    (FINDING, "asset_id", "dim_asset", "asset_id"),
    (INSTANCE, "asset_id", "dim_asset", "asset_id"),
    (AGE, "asset_id", "dim_asset", "asset_id"),
    ("dim_asset_group_asset", "asset_group_id", "dim_asset_group", "asset_group_id"),
    ("fact_asset", "last_scan_id", "dim_scan", "scan_id"),
    (FINDING, "scan_id", "dim_scan", "scan_id"),
    (INSTANCE, "scan_id", "dim_scan", "scan_id"),
    ("dim_scan", "site_id", "dim_site", "site_id"),
    ("dim_site_target", "site_id", "dim_site", "site_id"),
    (FINDING, "vulnerability_id", "dim_vulnerability", "vulnerability_id"),
    (INSTANCE, "vulnerability_id", "dim_vulnerability", "vulnerability_id"),
    (AGE, "vulnerability_id", "dim_vulnerability", "vulnerability_id"),
    ("dim_solution", "vulnerability_id", "dim_vulnerability", "vulnerability_id"),
)


def duplicate_ip_assets(spark: SparkSession, source: str) -> DataFrame:
    """Address texts held by two or more asset rows, with the asset ids in ascending order."""
    wh = Warehouse(spark, source)
    assets = wh.table("dim_asset", "asset_id", "ip_address").where(F.col("ip_address").isNotNull())
    return (
        assets.groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("assets"), F.sort_array(F.collect_list("asset_id")).alias("asset_ids"))
        .where(F.col("assets") >= 2)
    )


def age_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Asset and vulnerability pairs on which the age table and the finding history disagree."""
    wh = Warehouse(spark, source)
    pair = ["asset_id", "vulnerability_id"]
    found = wh.table(FINDING, *pair).distinct()
    ages = wh.table(AGE)
    aged = ages.select(*pair).distinct()
    conflicting = (
        ages.distinct()
        .groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .select(*pair, F.lit("conflicting_age_rows").alias("issue"))
    )
    return (
        aged.join(found, pair, "left_anti")
        .withColumn("issue", F.lit("age_without_finding"))
        .unionByName(found.join(aged, pair, "left_anti").withColumn("issue", F.lit("finding_without_age")))
        .unionByName(conflicting)
    )


def referential_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """Per link between two tables: child rows and distinct values that reference a missing parent."""
    wh = Warehouse(spark, source)
    parts = []
    for child, child_col, parent, parent_col in REFERENCES:
        values = wh.table(child, child_col).where(F.col(child_col).isNotNull()).withColumnRenamed(child_col, "_v")
        parents = wh.table(parent, parent_col).withColumnRenamed(parent_col, "_v")
        # counted first, so a value that many rows name is looked up once
        dangling = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_rows")).join(parents, "_v", "left_anti")
        parts.append(
            dangling.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("dangling_rows"),
                F.count(F.lit(1)).alias("dangling_ids"),
            ).select(
                F.lit(f"{child}.{child_col}").alias("child"),
                F.lit(f"{parent}.{parent_col}").alias("parent"),
                "dangling_rows",
                "dangling_ids",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per warehouse table: rows, distinct rows, repeated rows and repeated first-column values.

    Both counts are map-side combined aggregations of one table; their
    one-row results are stacked and folded by table name, with no join.
    Rows are compared by a digest of 128 bits, so long texts are never shuffled.
    """
    wh = Warehouse(spark, source)
    parts = []
    for name in TABLE_COLUMNS:
        df = wh.table(name)
        first = df.columns[0]
        values = [*df.columns, *[F.col(column).isNull() for column in df.columns]]
        digest = [F.xxhash64(*values), F.xxhash64(F.lit(name), *reversed(values))]
        per_row = df.groupBy(*digest).agg(F.count(F.lit(1)).alias("_copies"))
        rows = per_row.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.lit(None).cast("bigint").alias("repeated_keys"),
        )
        keys = (
            df.groupBy(first)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(
                F.lit(None).cast("bigint").alias("rows"),
                F.lit(None).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("_n") > 1).alias("repeated_keys"),
            )
        )
        parts.append(rows.unionByName(keys).withColumn("table_name", F.lit(name)))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("table_name").agg(
        F.max("rows").alias("rows"),
        F.max("distinct_rows").alias("distinct_rows"),
        (F.max("rows") - F.max("distinct_rows")).alias("repeated_rows"),
        F.max("repeated_keys").alias("repeated_keys"),
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what each job returns, over the tables as views.

DUPLICATE_IP_ASSETS_SQL = """
SELECT ip_address, count(*) AS assets, list(asset_id ORDER BY asset_id) AS asset_ids
FROM dim_asset WHERE ip_address IS NOT NULL GROUP BY ip_address HAVING count(*) >= 2
"""
AGE_RECONCILIATION_SQL = """
WITH f AS (SELECT DISTINCT asset_id, vulnerability_id FROM fact_asset_scan_vulnerability_finding),
a AS (SELECT DISTINCT asset_id, vulnerability_id FROM fact_asset_vulnerability_age)
SELECT asset_id, vulnerability_id, 'age_without_finding' AS issue FROM a
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.asset_id = a.asset_id AND f.vulnerability_id = a.vulnerability_id)
UNION ALL
SELECT asset_id, vulnerability_id, 'finding_without_age' FROM f
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE f.asset_id = a.asset_id AND f.vulnerability_id = a.vulnerability_id)
UNION ALL
SELECT asset_id, vulnerability_id, 'conflicting_age_rows' FROM (SELECT DISTINCT * FROM fact_asset_vulnerability_age)
  GROUP BY asset_id, vulnerability_id HAVING count(*) > 1
"""
REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent,
       CAST(count(*) AS BIGINT) AS dangling_rows, CAST(count(DISTINCT c.{ccol}) AS BIGINT) AS dangling_ids
FROM {child} c WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"""
    for child, ccol, parent, pcol in REFERENCES
)
DUPLICATE_ROW_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {cols[0]} FROM {name} GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys"""
    for name, cols in TABLE_COLUMNS.items()
)
