"""Asset scoping and the per-asset context shown in the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlytics.functions.text import contains_any, starts_with_any, strip_prefix
from scanlytics.functions.time import rounded_days

# Site lists starting with these words (any case) hold service, unknown and test assets.
EXCLUDED_SITE_PREFIXES = ("SERVICE", "UNKNOWNS", "TEST")
# Site list words (any case) that mark an asset as externally facing.
EXTERNAL_SITE_MARKERS = ("External", "Outside PFW")
# Group names reported on start with one of the first or contain one of the second (any case).
REPORTED_GROUP_STARTS = ("DEPT DAG",)
REPORTED_GROUP_PARTS = ("Orphans",)
# Removed from group names, case-sensitive: a leading 'DEPT DAG - ' and every '(Internal)' and '(External)'.
GROUP_NAME_NOISE = r"(^DEPT DAG - )|\(Internal\)|\(External\)"
# Leading site-name prefixes removed in the finding-details and critical-categories reports.
DETAILS_SITE_PREFIX = "DEPT DAG - "
CATEGORIES_SITE_PREFIX = "DEPT SITE - "


def is_scoped_site_list(sites: Column, skipped_starts: Sequence[str] = EXCLUDED_SITE_PREFIXES) -> Column:
    return sites.isNotNull() & ~starts_with_any(sites, skipped_starts)


def asset_scope(sites: Column) -> Column:
    return F.when(contains_any(sites, EXTERNAL_SITE_MARKERS), "External").otherwise("Internal")


def clean_group_name(name: Column) -> Column:
    return F.regexp_replace(name, GROUP_NAME_NOISE, "")


def scoped_assets(assets: DataFrame) -> DataFrame:
    """Assets outside service, unknown and test sites, with scope and cleaned site text."""
    return assets.where(is_scoped_site_list(F.col("sites"))).select(
        "asset_id",
        asset_scope(F.col("sites")).alias("scope"),
        strip_prefix(F.col("sites"), DETAILS_SITE_PREFIX).alias("site_r1"),
        strip_prefix(F.col("sites"), CATEGORIES_SITE_PREFIX).alias("site_r2"),
    )


def reported_groups(
    groups: DataFrame, starts: Sequence[str] = REPORTED_GROUP_STARTS, parts: Sequence[str] = REPORTED_GROUP_PARTS
) -> DataFrame:
    """Groups whose raw name is reported on, with the cleaned name."""
    return groups.where(starts_with_any(F.col("name"), starts) | contains_any(F.col("name"), parts)).select(
        "asset_group_id", clean_group_name(F.col("name")).alias("asset_group")
    )


def asset_memberships(assets: DataFrame, memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """Scoped assets joined to their reportable group memberships (repeats kept)."""
    scoped = assets.where(is_scoped_site_list(F.col("sites"))).select("asset_id")
    return scoped.join(memberships.select("asset_id", "asset_group_id"), "asset_id").join(
        reported_groups(groups), "asset_group_id"
    )


def asset_context(
    assets: DataFrame,
    asset_facts: DataFrame,
    memberships: DataFrame,
    groups: DataFrame,
    as_of: Column,
    skipped_site_starts: Sequence[str] = EXCLUDED_SITE_PREFIXES,
    group_starts: Sequence[str] = REPORTED_GROUP_STARTS,
    group_parts: Sequence[str] = REPORTED_GROUP_PARTS,
) -> DataFrame:
    """Per scoped asset and reportable group membership: identity, OS, scope, group, credentials, scan age."""
    scoped = assets.where(is_scoped_site_list(F.col("sites"), skipped_site_starts)).select(
        "asset_id", "ip_address", "host_name", F.col("system").alias("operating_system"), "sites"
    )
    facts = asset_facts.select(
        "asset_id",
        "scan_finished",
        F.nullif(F.col("aggregated_credential_status_description"), F.lit("N/A")).alias("credential_status"),
    )
    return (
        scoped.join(facts, "asset_id")
        .join(memberships.select("asset_id", "asset_group_id"), "asset_id")
        .join(reported_groups(groups, group_starts, group_parts), "asset_group_id")
        .select(
            "asset_id",
            "ip_address",
            "host_name",
            "operating_system",
            "sites",
            asset_scope(F.col("sites")).alias("scope"),
            "asset_group_id",
            "asset_group",
            "credential_status",
            "scan_finished",
            rounded_days(F.col("scan_finished"), as_of).alias("scan_age"),
        )
    )
