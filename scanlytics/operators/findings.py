"""Which findings an asset has now, and how they changed between scans.

The finding table keeps the history of every scan.  An asset's current
findings are the rows of its last scan (``fact_asset.last_scan_id``).  All
joins here are keyed on ``asset_id`` first: an asset holds a bounded number
of findings, so the shuffle stays balanced even when one vulnerability
accounts for a large share of all rows, and later grouping by
``(asset_id, ...)`` reuses the same hash partitioning instead of shuffling
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

FINDING_KEYS = ["asset_id", "scan_id", "vulnerability_id"]


def last_scans(asset_facts: DataFrame) -> DataFrame:
    """``(asset_id, last_scan_id)`` for every asset with a known last scan."""
    return asset_facts.select("asset_id", "last_scan_id").where(F.col("last_scan_id").isNotNull())


def current_findings(asset_facts: DataFrame, findings: DataFrame, *asset_columns: str) -> DataFrame:
    """One row per asset and vulnerability found in the asset's last scan.

    Repeated finding rows count once; findings of older scans never appear.
    Columns: asset_id, vulnerability_id, scan_id and ``asset_columns`` of ``asset_facts``.
    """
    last = asset_facts.select("asset_id", "last_scan_id", *asset_columns)
    return (
        findings.select(*FINDING_KEYS)
        .join(last, "asset_id")
        .where(F.col("scan_id") == F.col("last_scan_id"))
        .select("asset_id", "vulnerability_id", "scan_id", *asset_columns)
        .distinct()
    )


def compared_scans(asset_facts: DataFrame, findings: DataFrame) -> DataFrame:
    """``(asset_id, scan_id)`` of every asset's last scan and of the highest one below it that has finding rows."""
    last = last_scans(asset_facts)
    previous = (
        findings.select("asset_id", "scan_id")
        .join(last, "asset_id")
        .where(F.col("scan_id") < F.col("last_scan_id"))
        .groupBy("asset_id")
        .agg(F.max("scan_id").alias("scan_id"))
    )
    return last.withColumnRenamed("last_scan_id", "scan_id").unionByName(previous)


def scan_transitions(asset_facts: DataFrame, findings: DataFrame) -> DataFrame:
    """Per asset and vulnerability of its last or previous scan, where it was seen.

    The previous scan is the highest scan below the last one among the asset's
    own finding rows (a clean scan leaves no rows and so cannot be previous).
    Columns: asset_id, vulnerability_id, last_scan_id, previous_scan_id,
    in_last, in_previous.
    """
    seen = findings.select(*FINDING_KEYS).join(last_scans(asset_facts), "asset_id")
    previous = (
        seen.where(F.col("scan_id") < F.col("last_scan_id"))
        .groupBy("asset_id")
        .agg(F.max("scan_id").alias("previous_scan_id"))
    )
    return (
        seen.join(previous, "asset_id", "left")
        .where((F.col("scan_id") == F.col("last_scan_id")) | (F.col("scan_id") == F.col("previous_scan_id")))
        .groupBy("asset_id", "vulnerability_id")
        .agg(
            F.first("last_scan_id").alias("last_scan_id"),
            F.first("previous_scan_id").alias("previous_scan_id"),
            F.max(F.col("scan_id") == F.col("last_scan_id")).alias("in_last"),
            F.max(F.col("scan_id") == F.col("previous_scan_id")).alias("in_previous"),
        )
    )


def remediated_findings(asset_facts: DataFrame, findings: DataFrame) -> DataFrame:
    """Vulnerabilities of an asset's previous scan that its last scan no longer shows."""
    return (
        scan_transitions(asset_facts, findings)
        .where(F.col("in_previous") & ~F.col("in_last"))
        .select("asset_id", "vulnerability_id", "previous_scan_id", "last_scan_id")
    )


def new_findings(asset_facts: DataFrame, findings: DataFrame) -> DataFrame:
    """Current findings absent from the asset's previous scan (all of them if there is none)."""
    return (
        scan_transitions(asset_facts, findings)
        .where(F.col("in_last") & ~F.coalesce(F.col("in_previous"), F.lit(False)))
        .select("asset_id", "vulnerability_id", "last_scan_id", "previous_scan_id")
    )


def current_evidence(instances: DataFrame, current: DataFrame) -> DataFrame:
    """Instance rows that belong to a current finding; repeated rows each stay."""
    return instances.join(current.select(*FINDING_KEYS), FINDING_KEYS, "left_semi")


def finding_facts(asset_facts: DataFrame, findings: DataFrame, scans: DataFrame, ages: DataFrame, recent_after) -> DataFrame:
    """Current findings with their scan's finish time and a recent age row.

    The finish time is looked up once per asset, so that the assets of a large site, which share
    a scan, never gather their findings in one task.
    ``recent_after`` is a timestamp literal: an age row counts only when its
    ``most_recently_discovered`` is strictly later.  The filter is a plain
    comparison, so it reaches the Parquet reader as a pushed filter.
    """
    recent = ages.select("asset_id", "vulnerability_id", "age_in_days", "most_recently_discovered").where(
        F.col("most_recently_discovered") > recent_after
    )
    timed = asset_facts.join(scans.select(F.col("scan_id").alias("last_scan_id"), "finished"), "last_scan_id")
    return (
        current_findings(timed, findings, "finished")
        .join(recent, ["asset_id", "vulnerability_id"])
        .select("asset_id", "vulnerability_id", "scan_id", "finished", "age_in_days")
    )


def scan_calendar(asset_facts: DataFrame, findings: DataFrame, scans: DataFrame) -> DataFrame:
    """Every known scan of every asset, in order, with the one that follows it.

    Known are the scans with finding rows and the last scan, which may be clean and
    always comes last.  Columns: asset_id, scan_id, position (1, 2, ...), started, is_last,
    next_scan_id, next_started.  Scan times meet one row per asset and scan here, so that a scan of
    a large site never gathers all of its findings in one task.
    """
    last = last_scans(asset_facts)
    found = findings.select("asset_id", "scan_id")
    visits = found.unionByName(last.withColumnRenamed("last_scan_id", "scan_id")).distinct()
    in_order = Window.partitionBy("asset_id").orderBy("is_last", "scan_id")
    return (
        visits.join(scans.select("scan_id", "started"), "scan_id", "left")
        .join(last, "asset_id", "left")
        .withColumn("is_last", F.col("scan_id").eqNullSafe(F.col("last_scan_id")))
        .select(
            "asset_id",
            "scan_id",
            F.row_number().over(in_order).alias("position"),
            "started",
            "is_last",
            F.lead("scan_id").over(in_order).alias("next_scan_id"),
            F.lead("started").over(in_order).alias("next_started"),
        )
    )


def later_scans() -> WindowSpec:
    """The scans that follow one of ``scan_calendar`` on the same asset."""
    return Window.partitionBy("asset_id").orderBy("position").rowsBetween(1, Window.unboundedFollowing)


def finding_episodes(asset_facts: DataFrame, findings: DataFrame, scans: DataFrame) -> DataFrame:
    """The runs of consecutive scans of an asset that all found a vulnerability, one row each.

    Columns: asset_id, vulnerability_id, episode (1, 2, ... in scan order), from_scan_id, to_scan_id, scans,
    closed_scan_id (the next scan, which no longer found it), opened, last_seen and closed (when
    these three scans started) and status: 'closed', 'open' if the run reaches the asset's last scan, or
    'unknown' if the asset's last scan is not known.  Repeated finding rows change nothing.
    """
    history = Window.partitionBy("asset_id", "vulnerability_id").orderBy("position")
    seen = findings.select(*FINDING_KEYS).join(scan_calendar(asset_facts, findings, scans), ["asset_id", "scan_id"])
    runs = (
        seen.withColumn("run", F.col("position") - F.dense_rank().over(history))
        .groupBy("asset_id", "vulnerability_id", "run")
        .agg(
            F.min(F.struct("position", "scan_id", "started")).alias("first"),
            F.max(F.struct("position", "scan_id", "started", "is_last", "next_scan_id", "next_started")).alias("last"),
        )
    )
    status = F.when(F.col("last.next_scan_id").isNotNull(), "closed").when(F.col("last.is_last"), "open").otherwise("unknown")
    return runs.select(
        "asset_id",
        "vulnerability_id",
        F.row_number().over(Window.partitionBy("asset_id", "vulnerability_id").orderBy("run")).cast("bigint").alias("episode"),
        F.col("first.scan_id").alias("from_scan_id"),
        F.col("last.scan_id").alias("to_scan_id"),
        (F.col("last.position") - F.col("first.position") + 1).cast("bigint").alias("scans"),
        F.col("last.next_scan_id").alias("closed_scan_id"),
        F.col("first.started").alias("opened"),
        F.col("last.started").alias("last_seen"),
        F.col("last.next_started").alias("closed"),
        status.alias("status"),
    )
