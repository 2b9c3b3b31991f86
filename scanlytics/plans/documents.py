"""One nested document per asset, for loading into ticket, search or alert systems."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlytics.operators import assets as A
from scanlytics.operators import findings as FI
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import sql_snippets as Q
from scanlytics.session import run_folder
from scanlytics.sources.tables import Warehouse
from scanlytics.sources.versions import Versions

DOCUMENT_SCHEMA = (
    "asset_id BIGINT, ip_address STRING, host_name STRING, system STRING, asset_groups ARRAY<STRING>, "
    "findings ARRAY<STRUCT<vulnerability_id: BIGINT, title: STRING, severity: STRING, riskscore: DOUBLE, fix: STRING, "
    "evidence: ARRAY<STRUCT<port: INT, protocol: STRING>>>>"
)


def exposure_documents(wh: Warehouse) -> DataFrame:
    """Each asset with its groups and its current findings, each with its fix and the ports it was seen on.

    Every asset has a document; lists without elements are empty, never null.  All lists are sorted and hold
    each element once, so repeated rows change nothing.  An asset's list is bounded by the catalogue, and evidence by its ports.
    """
    current = FI.current_findings(wh.asset_facts, wh.findings)
    ports = (
        FI.current_evidence(wh.instances.select(*FI.FINDING_KEYS, "port", "protocol"), current)
        .groupBy(*FI.FINDING_KEYS)
        .agg(F.sort_array(F.collect_set(F.struct("port", "protocol"))).alias("evidence"))
    )
    vulns = wh.table("dim_vulnerability", "vulnerability_id", "title", "severity", "riskscore")
    fixes = V.solution_text(wh.solutions).select("vulnerability_id", F.col("summary_text").alias("fix"))
    finding = F.struct(
        "vulnerability_id", "title", "severity", "riskscore", "fix", F.coalesce("evidence", F.array().cast("array<struct<port:int,protocol:string>>")).alias("evidence")
    )
    findings = (
        current.join(ports, FI.FINDING_KEYS, "left")
        .join(wh.by_catalogue(vulns), "vulnerability_id", "left")
        .join(fixes, "vulnerability_id", "left")
        .groupBy("asset_id")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    groups = (
        A.asset_memberships(wh.assets, wh.memberships, wh.groups)
        .join(wh.table("fact_asset", "asset_id"), "asset_id", "left_semi")
        .groupBy("asset_id")
        .agg(F.sort_array(F.collect_set("asset_group")).alias("asset_groups"))
    )
    documents = wh.table("dim_asset", "asset_id", "ip_address", "host_name", "system").join(groups, "asset_id", "left").join(findings, "asset_id", "left")
    empty = {"asset_groups": F.array().cast("array<string>"), "findings": F.array().cast(findings.schema["findings"].dataType)}
    return documents.withColumns({name: F.coalesce(name, none) for name, none in empty.items()})


def write_exposure_documents(wh: Warehouse, target: str) -> str:
    """Writes the documents as JSON, one on each line, in place of those written to ``target`` before; returns their folder.

    The new documents appear when all are written; a stop before that leaves the old ones.
    """
    versions, folder = Versions(wh.spark, target), f"documents-{uuid.uuid4().hex}"
    newest = versions.newest()
    exposure_documents(wh).write.option("ignoreNullFields", False).json(f"{versions.path}/{folder}")
    versions.publish(newest + 1, [folder])
    return f"{versions.path}/{folder}"


def written_documents(spark: SparkSession, target: str) -> DataFrame:
    """The newest documents under ``target``."""
    versions = Versions(spark, target)
    (folder,) = versions.lines(versions.newest())
    return spark.read.schema(DOCUMENT_SCHEMA).json(f"{versions.path}/{folder}")


def asset_exposure_documents(spark: SparkSession, source: str) -> DataFrame:
    """Writes one nested JSON document per asset and returns them as read back."""
    target = run_folder(spark, "exposure-documents")
    write_exposure_documents(Warehouse(spark, source), target)
    return written_documents(spark, target)


# ---------------------------------------------------------------- result SQL
# A DuckDB statement of the documents with their findings unfolded, as rows of plain values: asset_id, position, ...

UNFOLDED_DOCUMENTS_SQL = f"""
WITH cur AS ({Q.CURRENT}), fixes AS ({Q.SOLUTION_TEXT}),
grouped AS (SELECT asset_id, string_agg(DISTINCT asset_group, '|' ORDER BY asset_group) AS asset_groups FROM ({Q.ASSET_CONTEXT}) GROUP BY 1),
ports AS (
  SELECT asset_id, scan_id, vulnerability_id,
         string_agg(coalesce(CAST(port AS VARCHAR), '-') || '/' || coalesce(protocol, '-'), ' ' ORDER BY port NULLS FIRST, protocol NULLS FIRST) AS evidence
  FROM (SELECT DISTINCT asset_id, scan_id, vulnerability_id, port, protocol FROM fact_asset_scan_vulnerability_instance) GROUP BY 1, 2, 3)
SELECT d.asset_id, d.ip_address, d.host_name, d.system, coalesce(g.asset_groups, '') AS asset_groups,
       CASE WHEN c.asset_id IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY d.asset_id ORDER BY c.vulnerability_id) - 1 AS INTEGER) END AS position,
       c.vulnerability_id, v.title, v.severity, v.riskscore, f.summary_text AS fix,
       CASE WHEN c.asset_id IS NOT NULL THEN coalesce(p.evidence, '') END AS evidence
FROM dim_asset d LEFT JOIN cur c ON c.asset_id = d.asset_id LEFT JOIN grouped g ON g.asset_id = d.asset_id
LEFT JOIN dim_vulnerability v ON v.vulnerability_id = c.vulnerability_id LEFT JOIN fixes f ON f.vulnerability_id = c.vulnerability_id
LEFT JOIN ports p ON p.asset_id = c.asset_id AND p.scan_id = c.scan_id AND p.vulnerability_id = c.vulnerability_id
"""
