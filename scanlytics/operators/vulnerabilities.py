"""Catalogue-side work: criticality, advisory ids, software families, fixes, proof mining.

Text work runs on the catalogue (thousands of rows) before it meets the
findings, never once per finding.  Proof mining runs on instance rows before
they are shuffled, so the long HTML proofs never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlytics.functions.text import first_match_or_null, html_to_text, regex_group_or_null

CRITICAL_SEVERITY = "Critical"
CRITICAL_MIN_RISKSCORE = 650.0

CVE_PATTERN = r"CVE-\d{4}-\d{4}"
MS_BULLETIN_PATTERN = r"MS\d{2}-\d{3}"

# Software families of vulnerability titles, tested in this order (any case); the first match wins.
CATEGORY_RULES = (
    ("ms", r"^ms\d{2}-\d{3}"),
    ("sun", r"^sun patch"),
    ("java", r"(java[^sS])|(jre)"),
    ("php", r"^php"),
    ("openssl", r"^openssl"),
    ("bind", r"^isc bind"),
    ("apache", r"apache httpd"),
)

# Product versions mined from proof text (case-sensitive, '.' spans lines, greedy: the last match wins).
VERSION_PATTERNS = (
    ("java", r"(?s)Vulnerable software installed: (Oracle JRE.*)\([CD/][^<>]*\)"),
    ("php", r"(?s)Vulnerable version of component.*-- (PHP[^<>]*)"),
    ("openssl", r"(?s)Vulnerable version of component.*-- (OpenSSL[^<>]*)"),
    ("bind", r"(?s)Vulnerable version of product.*-- (BIND[^<>]*)"),
    ("apache", r"(?s)Vulnerable version of product.*-- (Apache HTTPD[^<>]*)"),
)
# Every proof that names a version holds this text, which is cheaper to look for.
VERSION_MARK = "Vulnerable "
PRODUCTS = tuple(name for name, _ in VERSION_PATTERNS)


def is_critical(severity: Column, riskscore: Column, above: float = CRITICAL_MIN_RISKSCORE) -> Column:
    return (severity == CRITICAL_SEVERITY) | (riskscore > above)


def critical_vulnerabilities(vulns: DataFrame, above: float = CRITICAL_MIN_RISKSCORE) -> DataFrame:
    """Catalogue rows with severity exactly 'Critical' or a risk score above ``above``."""
    return vulns.where(is_critical(F.col("severity"), F.col("riskscore"), above)).select(
        "vulnerability_id", "title", "severity", "riskscore"
    )


def advisory_ids(vulns: DataFrame) -> DataFrame:
    """First CVE id (cut to four digits) and Microsoft bulletin id of each title."""
    return vulns.select(
        "vulnerability_id",
        first_match_or_null(F.col("title"), CVE_PATTERN).alias("cve_id"),
        first_match_or_null(F.col("title"), MS_BULLETIN_PATTERN).alias("ms_patch"),
    )


def category_of(title: Column) -> Column:
    expr = None
    for name, pattern in CATEGORY_RULES:
        test = title.rlike(f"(?i){pattern}")
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return expr


def vulnerability_categories(vulns: DataFrame) -> DataFrame:
    """Software family of each title, with its bulletin id and Sun patch title."""
    return vulns.select(
        "vulnerability_id",
        category_of(F.col("title")).alias("category"),
        first_match_or_null(F.col("title"), MS_BULLETIN_PATTERN).alias("ms_patch"),
        F.when(F.col("title").rlike("(?i)^sun patch"), F.col("title")).alias("sun_patch"),
    )


def version_columns(proof: Column) -> list[Column]:
    return [regex_group_or_null(proof, pattern).alias(name) for name, pattern in VERSION_PATTERNS]


def software_versions(instances: DataFrame) -> DataFrame:
    """Five product-version values mined from each instance row's proof."""
    return instances.select("asset_id", "scan_id", "vulnerability_id", *version_columns(F.col("proof")))


def solution_text(solutions: DataFrame) -> DataFrame:
    """Each vulnerability's highest-numbered solution, with its summary as plain text."""
    latest = solutions.groupBy("vulnerability_id").agg(
        F.max("solution_id").alias("solution_id"),
        F.max_by("summary", "solution_id").alias("summary"),
    )
    return latest.select("vulnerability_id", "solution_id", html_to_text(F.col("summary")).alias("summary_text"))
