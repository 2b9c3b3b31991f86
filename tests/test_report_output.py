"""Written reports: display labels, report order, and values that survive the CSV round trip."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from scanlytics.plans import reports as R
from scanlytics.plans import steps
from scanlytics.sources.tables import Warehouse


def _read_csv(spark, path):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def test_published_reports_have_labels_and_quarantine(spark, scratch_dir):
    target = os.path.join(scratch_dir, f"published-{uuid.uuid4().hex}")
    source = data_dir("odd")
    R.publish_reports(spark, source, target)
    wh = Warehouse(spark, source)
    for name, (report, labels, *_) in R.REPORT_LAYOUTS.items():
        back = R.released_report(spark, target, name)
        assert back.columns == [label for _, label in labels]
        assert back.count() == report(wh, None, R.DEFAULT_RULES).count()
    quarantined = R.released_report(spark, target, R.QUARANTINE)
    assert quarantined.count() == steps.quarantine_site_targets(spark, source).count()


def test_coverage_survives_csv_in_report_order(spark, scratch_dir):
    target = os.path.join(scratch_dir, f"coverage-{uuid.uuid4().hex}")
    report = R.run_subnet_coverage_report(spark, data_dir("odd"))
    R.write_report(report, target, R.SUBNET_COVERAGE_LABELS, R.SUBNET_COVERAGE_ORDER, fmt="csv")
    coverage = _read_csv(spark, target).collect()
    expected = report.orderBy("subnet_int").collect()
    assert [r["Subnet"] for r in coverage] == [r["subnet"] for r in expected]
    # CR LF separators inside cells survive
    assert [r["Included"] for r in coverage] == [r["included"] for r in expected]


def test_finding_details_written_in_report_order(spark, scratch_dir):
    target = os.path.join(scratch_dir, f"details-{uuid.uuid4().hex}")
    report = R.run_finding_details_report(spark, data_dir("sf0.001"))
    R.write_report(report, target, R.FINDING_DETAILS_LABELS, R.FINDING_DETAILS_ORDER, fmt="parquet")
    back = spark.read.parquet(target)
    assert back.columns == [label for _, label in R.FINDING_DETAILS_LABELS]
    expected = report.orderBy(*[F.col(c).asc_nulls_last() for c in R.FINDING_DETAILS_ORDER]).select(*R.FINDING_DETAILS_ORDER).collect()
    files = sorted(name for name in os.listdir(target) if name.endswith(".parquet"))
    written = [row for name in files for row in pq.read_table(os.path.join(target, name)).to_pylist()]
    assert [(row["IP Address"], row["AssetID"], row["VulnID"]) for row in written] == [tuple(row) for row in expected]


def test_trailing_spaces_survive_csv(spark, scratch_dir):
    target = os.path.join(scratch_dir, f"spaces-{uuid.uuid4().hex}")
    report = R.run_critical_category_report(spark, data_dir("odd"))
    R.write_report(report, target, R.CRITICAL_CATEGORY_LABELS, R.CRITICAL_CATEGORY_ORDER, fmt="csv")
    back = _read_csv(spark, target)
    want = sorted((r["asset_group"] or "") for r in report.collect())
    got = sorted((r["Asset Group"] or "") for r in back.collect())
    assert got == want
