"""Hand-worked cases: inputs made up for the tests and results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scanlytics.functions import time as TM
from scanlytics.functions.addresses import address_value
from scanlytics.functions.text import html_to_text
from scanlytics.operators import findings as FI
from scanlytics.operators import sites as S
from scanlytics.operators import targets as T
from scanlytics.operators import vulnerabilities as V

DAY = dt.timedelta(days=1)
MOMENT = dt.timedelta(milliseconds=10)


@pytest.mark.parametrize(
    "span, rounded, floored",
    [
        (DAY * 1.5 - MOMENT, 1, 1),
        (DAY * 1.5, 2, 1),
        (DAY * 1.5 + MOMENT, 2, 1),
        (DAY * 2 - MOMENT, 2, 1),
        (DAY * 2, 2, 2),
        (DAY * 0.5 - dt.timedelta(microseconds=1), 0, 0),
        (-DAY * 0.5, -1, -1),
        (-DAY * 0.5 + MOMENT, 0, -1),
        (-DAY, -1, -1),
        (-DAY - MOMENT, -1, -2),
        (DAY * 0, 0, 0),
    ],
)
def test_days_between_times(spark, span, rounded, floored):
    start = dt.datetime(2026, 3, 1, 7)
    df = spark.createDataFrame([(start, start + span)], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    row = df.select(TM.rounded_days(F.col("a"), F.col("b")), TM.floor_days(F.col("a"), F.col("b"))).first()
    assert tuple(row) == (rounded, floored)


def test_addresses_are_nothing_but_four_octets(spark):
    texts = ["10.0.0.1", "10.0.0.1\n", " 10.0.0.1", "10.0.0.256", "10.0.0", "255.255.255.255", None]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i INT, t STRING")
    got = [row[1] for row in df.select("i", address_value(F.col("t"))).orderBy("i").collect()]
    assert got == [167772161, None, None, None, None, 4294967295, None]


def test_site_target_lists(spark):
    rows = [
        (1, "ip", "10.0.0.9", True), (1, "ip", "10.0.0.1-10.0.0.6", True), (1, "ip", "10.0.0.9", True),
        (1, "ip", "10.0.0.9-10.0.0.1", True), (1, "ip", "10.1.0.0-10.1.255.255", False), (1, "host", "a.example", True),
        (2, "ip", "", True), (3, "ip", "10.0.0.5", None), (4, "ip", "10.0.0.7-10.0.0.7", False),
    ]
    targets = spark.createDataFrame(rows, "site_id BIGINT, type STRING, target STRING, included BOOLEAN")
    got = {row.site_id: (row.included_targets, row.excluded_targets) for row in T.site_target_lists(targets).collect()}
    assert got == {1: ("10.0.0.0/29, 10.0.0.9", "10.1.0.0/16"), 2: ("", None), 4: (None, "10.0.0.7/32")}


def test_repeated_ranges_count_every_row(spark):
    rows = [(1, "ip", "10.0.0.0-10.0.0.3", True)] * 2 + [(1, "ip", "10.0.0.0-10.0.0.3", False), (1, "ip", "10.0.0.9", True), (1, "ip", "10.0.0.9", True)]
    targets = spark.createDataFrame(rows, "site_id BIGINT, type STRING, target STRING, included BOOLEAN")
    got = sorted((row.target, row.included, row.copies) for row in T.range_multiplicity(T.target_networks(targets)).collect())
    assert got == [("10.0.0.0-10.0.0.3", False, 3)] + [("10.0.0.0-10.0.0.3", True, 3)] * 2 + [("10.0.0.9", True, 1)] * 2


def test_fix_text(spark):
    df = spark.createDataFrame([("<p>Upgrade to <b>PHP</b> 5.3.9</p>",)], "t STRING")
    assert df.select(html_to_text(F.col("t"))).first()[0].split() == ["Upgrade", "to", "PHP", "5.3.9"]


def test_critical_means_severity_or_a_score_above_650(spark):
    rows = [(1, "Critical", 1.0), (2, "critical", 650.0), (3, "Severe", 650.01), (4, None, None), (5, "Moderate", 649.99)]
    vulns = spark.createDataFrame([(i, "title", severity, score) for i, severity, score in rows], "vulnerability_id BIGINT, title STRING, severity STRING, riskscore DOUBLE")
    assert sorted(row.vulnerability_id for row in V.critical_vulnerabilities(vulns).collect()) == [1, 3]


def test_finding_facts_need_a_recent_age(spark):
    findings = spark.createDataFrame([(1, 7, 10), (1, 8, 10), (2, 7, 99)], "asset_id BIGINT, vulnerability_id BIGINT, scan_id BIGINT")
    facts = findings.select("asset_id", F.col("scan_id").alias("last_scan_id")).distinct()
    finished = dt.datetime(2026, 6, 1)
    scans = spark.createDataFrame([(10, finished)], "scan_id BIGINT, finished TIMESTAMP_NTZ")
    cutoff = dt.datetime(2026, 5, 1)
    ages = spark.createDataFrame(
        [(1, 7, 3, cutoff + MOMENT), (1, 8, 4, cutoff), (2, 7, 5, finished)],
        "asset_id BIGINT, vulnerability_id BIGINT, age_in_days BIGINT, most_recently_discovered TIMESTAMP_NTZ",
    )
    got = FI.finding_facts(facts, findings, scans, ages, F.lit(cutoff).cast("timestamp_ntz")).collect()
    assert [tuple(row) for row in got] == [(1, 7, 10, finished, 3)]


def test_further_texts_keep_sites_out_of_coverage(spark):
    names = [(1, "Campus North"), (2, "Old LAB hosts"), (3, "Outside PFW east"), (4, None), (5, "Labels")]
    sites = spark.createDataFrame(names, "site_id long, name string")
    assert {row.site_id for row in S.abbreviated_site_names(sites).collect()} == {1, 2, 5}
    assert {row.site_id for row in S.abbreviated_site_names(sites, ["lab "]).collect()} == {1, 5}
