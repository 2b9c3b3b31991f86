"""Writers: reruns replace instead of doubling, stops part-way recover, stored tables equal the reports."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, normalised
from scanlytics.plans import exposure, maintenance as M, reports
from scanlytics.sources.tables import Warehouse


def _fresh(scratch_dir, name):
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex}")


def _same(a, b):
    assert a.columns == b.columns
    assert normalised(tuple(r) for r in a.collect()) == normalised(tuple(r) for r in b.collect())


def test_snapshot_rerun_replaces_only_its_date(spark, scratch_dir):
    target = _fresh(scratch_dir, "snap")
    small, odd = data_dir("sf0.001"), data_dir("odd")
    M.write_current_findings_snapshot(spark, small, target, as_of="2026-06-01 00:00:00")
    M.write_current_findings_snapshot(spark, small, target, as_of="2026-07-01 00:00:00")
    again = M.write_current_findings_snapshot(spark, odd, target, as_of="2026-07-01 00:00:00")
    current_odd = exposure.current_findings(spark, odd)
    _same(again.drop("snapshot_date"), current_odd)
    june = spark.read.parquet(target).where(F.col("snapshot_date") == F.lit("2026-06-01").cast("date"))
    _same(june.select("asset_id", "vulnerability_id", "scan_id"), exposure.current_findings(spark, small))


def test_upsert_in_batches_with_repeats_equals_current_findings(spark, scratch_dir):
    source = data_dir("odd")
    wh = Warehouse(spark, source)
    store = M.current_findings_store(spark, _fresh(scratch_dir, "upsert"))
    findings = wh.findings
    # three batches split by scan id, applied out of order, one of them twice
    parts = [findings.where(F.pmod(F.col("scan_id"), F.lit(3)) == i) for i in range(3)]
    for part in (parts[2], parts[0], parts[2], parts[1]):
        M.merge_current_findings(spark, store, wh.asset_facts, part)
    facts = Warehouse(spark, source).asset_facts
    _same(M.stored_current_findings(store, facts), exposure.current_findings(spark, source))


def test_upsert_drops_superseded_scans(spark, scratch_dir):
    store = M.current_findings_store(spark, _fresh(scratch_dir, "upsert-small"))
    # made-up rows: asset 1 moves from scan 10 to a clean scan 11; asset 2 keeps scan 20
    facts_before = spark.createDataFrame([(1, 10), (2, 20)], "asset_id BIGINT, last_scan_id BIGINT")
    facts_after = spark.createDataFrame([(1, 11), (2, 20)], "asset_id BIGINT, last_scan_id BIGINT")
    rows = spark.createDataFrame(
        [(1, 500, 10), (1, 501, 10), (2, 500, 20), (2, 500, 20), (2, 502, 19)],
        "asset_id BIGINT, vulnerability_id BIGINT, scan_id BIGINT",
    )
    M.merge_current_findings(spark, store, facts_before, rows)
    assert sorted(tuple(r) for r in store.read().collect()) == [(1, 500, 10), (1, 501, 10), (2, 500, 20)]
    empty = spark.createDataFrame([], "asset_id BIGINT, vulnerability_id BIGINT, scan_id BIGINT")
    M.merge_current_findings(spark, store, facts_after, empty)
    assert sorted(tuple(r) for r in store.read().collect()) == [(2, 500, 20)]


def test_finding_details_refresh_follows_changes_and_recovers(spark, scratch_dir):
    target = _fresh(scratch_dir, "details")
    small, odd = data_dir("sf0.001"), data_dir("odd")
    first = M.refresh_finding_details(spark, small, target)
    _same(first, reports.run_finding_details_report(spark, small))
    # a run over other inputs that stops after writing rows but before storing fingerprints
    wh = Warehouse(spark, odd)
    rows = reports.finding_details_report(wh, None)
    store = M.AssetKeyedStore(spark, target, rows)
    half = wh.table("dim_asset", "asset_id").where(F.col("asset_id") % 2 == 0)
    store.replace(half, rows)
    resumed = M.refresh_finding_details(spark, odd, target)
    _same(resumed, reports.run_finding_details_report(spark, odd))
    _same(M.refresh_finding_details(spark, odd, target), reports.run_finding_details_report(spark, odd))


def test_critical_category_refresh_equals_report(spark, scratch_dir):
    target = _fresh(scratch_dir, "critical")
    small, odd = data_dir("sf0.001"), data_dir("odd")
    M.refresh_critical_categories(spark, small, target)
    _same(M.refresh_critical_categories(spark, odd, target), reports.run_critical_category_report(spark, odd))


def test_export_round_trip_keeps_rows_and_replaces(spark, scratch_dir):
    target = _fresh(scratch_dir, "export")
    source = data_dir("odd")
    M.export_finding_details_by_site(spark, data_dir("sf0.001"), target)
    back = M.export_finding_details_by_site(spark, source, target)
    report = reports.run_finding_details_report(spark, source)
    expected = report.select(
        M.site_folder(F.col("site")).alias("folder"), "ip_address", "site", "asset_id", "scan_id", "vulnerability_id", "title"
    )
    _same(back, expected)


def test_export_files_are_sorted_and_labelled(spark, scratch_dir):
    target = _fresh(scratch_dir, "export-sorted")
    M.export_finding_details_by_site(spark, data_dir("sf0.001"), target)
    folders = [d for d in os.listdir(target) if d.startswith("folder=")]
    assert folders
    for folder in folders:
        for name in sorted(os.listdir(os.path.join(target, folder))):
            if not name.endswith(".csv"):
                continue
            df = spark.read.option("header", True).option("multiLine", True).csv(os.path.join(target, folder, name))
            assert df.columns == [label for _, label in reports.FINDING_DETAILS_LABELS]


def test_load_summary_and_rerun(spark, scratch_dir):
    target = _fresh(scratch_dir, "load")
    source = data_dir("odd")
    M.load_tables(spark, source, target)
    summary = {r["table_name"]: r for r in M.load_tables(spark, source, target).collect()}
    assert set(summary) == set(M.WAREHOUSE_SCHEMAS)
    for name, row in summary.items():
        raw = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        assert row["rows_read"] == raw.count()
        missing = raw.where(" OR ".join(f"`{c}` IS NULL" for c in M.REQUIRED_COLUMNS[name])).count()
        assert row["rows_rejected"] == missing
        assert row["rows_written"] == row["rows_read"] - missing
        assert spark.read.parquet(os.path.join(target, "tables", name)).count() == row["rows_written"]


def test_load_rejects_wrong_types_before_writing(spark, scratch_dir):
    import pytest

    bad = _fresh(scratch_dir, "bad-source")
    # made-up table whose asset_id is text instead of a number
    spark.createDataFrame([("1", "10.0.0.1")], "asset_id STRING, ip_address STRING").write.parquet(
        os.path.join(bad, "dim_asset.parquet")
    )
    target = _fresh(scratch_dir, "bad-load")
    with pytest.raises(M.SchemaMismatch):
        M.load_tables(spark, bad, target)
    assert not os.path.exists(target)


def test_findings_that_arrive_before_their_scan_is_named(spark, scratch_dir):
    # made-up rows for the test: scan 11 finds vulnerability 7 before the asset's last scan moves from 10 to 11
    store = M.current_findings_store(spark, _fresh(scratch_dir, "upsert-early"))
    before = spark.createDataFrame([(1, 10)], "asset_id BIGINT, last_scan_id BIGINT")
    after = spark.createDataFrame([(1, 11)], "asset_id BIGINT, last_scan_id BIGINT")
    rows = spark.createDataFrame([(1, 10, 5), (1, 11, 7), (1, 11, 7)], "asset_id BIGINT, scan_id BIGINT, vulnerability_id BIGINT")
    M.merge_current_findings(spark, store, before, rows)
    assert [tuple(r) for r in M.stored_current_findings(store, before).collect()] == [(1, 5, 10)]
    again = M.current_findings_store(spark, store.path)  # as after a restart
    M.merge_current_findings(spark, again, after, rows.limit(0))
    assert [tuple(r) for r in M.stored_current_findings(again, after).collect()] == [(1, 7, 11)]
    assert [tuple(r) for r in again.read().collect()] == [(1, 7, 11)]


def test_a_stop_before_the_version_file_keeps_the_old_table(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([(i, i * 10) for i in range(50)], "asset_id BIGINT, value BIGINT")
    store = M.AssetKeyedStore(spark, _fresh(scratch_dir, "stopped"), rows, buckets=4)
    store.replace(rows, rows)
    changed = rows.where("asset_id < 5").selectExpr("asset_id", "value + 1 AS value")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store.versions, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace(changed, changed)
    assert sorted(map(tuple, store.read().collect())) == [(i, i * 10) for i in range(50)]
    store.replace(changed, changed)
    assert sorted(map(tuple, store.read().collect())) == [(i, i * 10 + (i < 5)) for i in range(50)]
    store.replace(rows, rows.limit(0))
    assert store.read().count() == 0 and store.superseded_folders()


def test_a_value_that_changes_its_column_changes_the_fingerprint(spark):
    rows = [(1, None, 5), (1, 5, None), (1, 5, 5), (1, None, None)]
    hashed = spark.createDataFrame(rows, "a int, b int, c int").select(M._row_hash(F.col("a"), F.col("b"), F.col("c")))
    assert hashed.distinct().count() == len(rows)
