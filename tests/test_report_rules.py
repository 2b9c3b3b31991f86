"""The text rules of the reports on made-up names, with the values they must give written out."""

from __future__ import annotations

from pyspark.sql import functions as F

from scanlytics.operators import assets as A
from scanlytics.operators import sites as S
from scanlytics.operators import vulnerabilities as V
from scanlytics.plans import reports


def applied(spark, rule, texts):
    """What a column rule gives for each text."""
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", rule(F.col("text")).alias("value"))
    return [row["value"] for row in rows.orderBy("i").collect()]


def test_assets_in_scope(spark):
    sites = {
        1: "DEPT DAG - Outside PFW x", 2: "DEPT SITE - external", 3: "My Test", 4: "DEPT SITE - DEPT SITE - A",
        5: "service lab", 6: "Testing", 7: "Unknowns", 8: None,
    }
    rows = A.scoped_assets(spark.createDataFrame(list(sites.items()), "asset_id long, sites string")).collect()
    assert {row["asset_id"]: tuple(row)[1:] for row in rows} == {
        1: ("External", "Outside PFW x", "DEPT DAG - Outside PFW x"),
        2: ("External", "DEPT SITE - external", "external"),
        3: ("Internal", "My Test", "My Test"),
        4: ("Internal", "DEPT SITE - DEPT SITE - A", "DEPT SITE - A"),
    }


def test_reported_groups(spark):
    names = ["DEPT DAG - Library (Internal)", "dept dag - Library", "Music orphans", "DEPT DAG - A (External) (Internal)", "My DEPT DAG", None]
    groups = spark.createDataFrame(list(enumerate(names)), "asset_group_id long, name string")
    assert dict(map(tuple, A.reported_groups(groups).collect())) == {0: "Library ", 1: "dept dag - Library", 2: "Music orphans", 3: "A  "}


def test_software_families(spark):
    families = {
        "MS10-001: hole": "ms", "see MS10-001": None, "sun patch 12": "sun", "Oracle Java SE": "java", "JavaScript engine": None,
        "Version of Java": None, "Old JRE": "java", "PHP and Apache HTTPD": "php", "old PHP": None, "OpenSSL: x": "openssl",
        "ISC BIND: x": "bind", "Hole in Apache HTTPD": "apache",
    }
    assert applied(spark, V.category_of, families) == list(families.values())


def test_advisory_ids_and_scores(spark):
    vulns = [(1, "MS10-001: a (CVE-2020-12345, CVE-2021-1111)", "Severe", 650.5, 2.5), (2, "ms10-001 cve-2020-1234", "Odd", 651.5, 9.1), (3, "x", None, None, None)]
    solutions = spark.createDataFrame([(5, 1, "old"), (6, 1, "<p>new</p>"), (7, 2, "b")], "solution_id long, vulnerability_id long, summary string")
    columns = "vulnerability_id long, title string, severity string, riskscore double, cvss_score double"
    found = reports.vulnerability_details(spark.createDataFrame(vulns, columns), solutions).orderBy("vulnerability_id")
    assert [tuple(row) for row in found.drop("title", "severity").collect()] == [
        (1, "CVE-2020-1234", "MS10-001", 650, 2.0, "new"),
        (2, None, None, 652, 9.0, "b"),
    ]


def test_versions_in_proofs(spark):
    proofs = {
        "Vulnerable software installed: Oracle JRE 1.8.0 (C:\\Java)": ("Oracle JRE 1.8.0 ", None, None, None, None),
        "Vulnerable version of component x --\n -- PHP 5.3.9<p>": (None, "PHP 5.3.9", None, None, None),
        "Vulnerable version of component x -- OpenSSL 1.0 -- OpenSSL 1.1": (None, None, "OpenSSL 1.1", None, None),
        "Vulnerable version of product x -- BIND 9.1": (None, None, None, "BIND 9.1", None),
        "Vulnerable version of product x -- Apache HTTPD 2.2": (None, None, None, None, "Apache HTTPD 2.2"),
        "vulnerable version of product x -- Apache HTTPD 2.2": (None,) * 5,
    }
    rows = applied(spark, lambda proof: F.struct(*V.version_columns(proof)), proofs)
    assert [tuple(row) for row in rows] == list(proofs.values())
    assert all(V.VERSION_MARK in proof for proof, versions in proofs.items() if any(versions))


def test_category_totals_and_lists(spark):
    values = "java string, php string, openssl string, bind string, apache string, ms_patch string, sun_patch string"
    php = [(1, "php", None, version, None, None, None, None, None) for version in ("PHP 5.3.10", "PHP 5.3.9", "PHP 5.3.9", None)]
    other = [(1, None, None, None, None, None, None, "MS10-001", None), (2, None, "Oracle JRE", None, None, None, None, None, None)]
    (row,) = reports.category_summary(spark.createDataFrame(php + other, f"asset_id long, category string, {values}")).collect()
    filled = {name: value for name, value in row.asDict().items() if value is not None}
    assert filled == {"asset_id": 1, "php_total": 4, "php_versions": "PHP 5.3.9, PHP 5.3.10", "ms_patches": "MS10-001"}


def test_site_names_and_engines(spark):
    short = {
        "Monthly Library": "MLibrary", "monthly Library": "monthly Library", "DATACENTER One": "DCOne", "DEPT SITE - Art": "Art",
        "SERVICE SITE - Mail": "Mail", "WEEKLY - Art": "Art", "WEEKLY - Monthly x": "WEEKLY - Monthly x", "the primary data center": "PDC", "Art": "Art",
    }
    assert applied(spark, S.short_site_name, short) == list(short.values())
    engines = {"Internal one": "Internal", "EXTERNAL": "External", "external, internal": "Internal", "Local": "Other", None: "Other"}
    assert applied(spark, S.engine_scope, engines) == list(engines.values())
