"""Sites: latest scans, engine scope and short display names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlytics.functions.text import contains_any

# Engine scope by engine name (any case), tested in this order; anything else is 'Other'.
ENGINE_SCOPES = (("internal", "Internal"), ("external", "External"))

# Sites whose names contain this text (any case) are left out of coverage reports.
COVERAGE_EXCLUDED_NAME = "Outside PFW"

# Short site names: (test, anywhere in the name, any case; exact leading text; replacement).
# The first rule whose test holds wins, even if its rewrite then changes nothing.
# A rule with a None leading text replaces the whole name.
SHORT_NAME_RULES = (
    ("monthly", "Monthly ", "M"),
    ("datacenter", "DATACENTER ", "DC"),
    ("dept site", "DEPT SITE - ", ""),
    ("service site", "SERVICE SITE - ", ""),
    ("weekly", "WEEKLY - ", ""),
    ("Primary Data Center", None, "PDC"),
    ("Secondary Data Center", None, "SDC"),
)


def engine_scope(engine_name: Column) -> Column:
    expr = None
    for word, scope in ENGINE_SCOPES:
        test = F.lower(engine_name).contains(word)
        expr = F.when(test, scope) if expr is None else expr.when(test, scope)
    return expr.otherwise("Other")


def latest_scan_per_site(scans: DataFrame) -> DataFrame:
    """Each site's highest scan id with that scan's status and times, in one aggregation."""
    latest = scans.groupBy("site_id").agg(
        F.max(F.struct("scan_id", "status_description", "started", "finished")).alias("s")
    )
    return latest.select(
        "site_id",
        F.col("s.scan_id").alias("scan_id"),
        F.col("s.status_description").alias("scan_status"),
        F.col("s.started").alias("scan_start"),
        F.col("s.finished").alias("scan_finish"),
    )


def site_latest_scan(sites: DataFrame, scans: DataFrame) -> DataFrame:
    """Latest scan of every scanned site that has a configured engine, with the engine's scope."""
    configured = sites.where(F.col("scan_engine_id").isNotNull()).select(
        "site_id", F.col("name").alias("site_name"), engine_scope(F.col("scan_engine_name")).alias("scan_scope")
    )
    return latest_scan_per_site(scans).join(configured, "site_id").select(
        "site_id", "site_name", "scan_id", "scan_scope", "scan_status", "scan_start", "scan_finish"
    )


def short_site_name(name: Column) -> Column:
    expr = None
    for test, lead, replacement in SHORT_NAME_RULES:
        cond = F.lower(name).contains(test.lower())
        if lead is None:
            value = F.lit(replacement)
        else:
            value = F.when(name.startswith(lead), F.concat(F.lit(replacement), F.substring(name, len(lead) + 1, 1 << 30))).otherwise(name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(name)


def abbreviated_site_names(
    sites: DataFrame, excluded: Sequence[str] = (), skipped_parts: Sequence[str] = (COVERAGE_EXCLUDED_NAME,)
) -> DataFrame:
    """Coverage-eligible sites with their short display names.

    A site is left out if its name contains one of ``skipped_parts`` or of ``excluded``, which holds further
    texts, in any case.
    """
    name = F.col("name")
    eligible = sites.where(name.isNotNull() & ~contains_any(name, (*skipped_parts, *excluded)))
    return eligible.select("site_id", "name", short_site_name(name).alias("short_name"))
