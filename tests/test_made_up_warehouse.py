"""Jobs over a small warehouse made up for the tests: repeated rows, nulls, missing scans, assets and vulnerabilities."""

from __future__ import annotations

import datetime as dt
import ipaddress
import os
import random
import uuid
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, normalised
from scanlytics.plans import archive, categories, coverage, documents, episodes, exposure, history, relations, reports
from scanlytics.sources.tables import WAREHOUSE_SCHEMAS, Warehouse, table_path

SITES = ["DEPT SITE - A", "DEPT DAG - B (External)", "service lab", "Testing", "Outside PFW x", "Monthly C", None]
PROOFS = [
    "Vulnerable version of component PHP found -- PHP 5.3.{}",
    "Vulnerable version of product Apache found -- Apache HTTPD 2.{}<br>",
    "Vulnerable version of component OpenSSL found -- OpenSSL 1.0.{}",
    "nothing to see {}",
]


@pytest.fixture(scope="module")
def warehouse(spark, scratch_dir):
    chance = random.Random(8)
    source = os.path.join(scratch_dir, f"made-up-{uuid.uuid4().hex}")
    os.makedirs(source)

    def some(values, nulls=0.1):
        return None if chance.random() < nulls else chance.choice(values)

    def day():
        return dt.datetime(2026, 1, 5) + dt.timedelta(hours=chance.randrange(24 * 170), seconds=chance.choice([0, 1]))

    def target():
        lo = chance.choice([10 << 24, (10 << 24) + (3 << 16)]) + chance.randrange(1 << 11)
        hi = lo + chance.choice([0, 5, 200, 256, 3000, 1 << 17])
        dotted = [".".join(str(value >> shift & 255) for shift in (24, 16, 8, 0)) for value in (lo, hi)]
        return chance.choice([dotted[0], "-".join(dotted), "-".join(dotted), "-".join(reversed(dotted)), "10.0.0.0/8", "10.0.0.300"])

    assets, scans, vulns = range(1, 41), range(1, 31), range(1, 21)
    findings = [(chance.choice(assets), chance.choice(scans), chance.choice(vulns)) for _ in range(2500)]
    tables = {
        "dim_asset": [(a, some([f"10.0.0.{i}" for i in range(30)]), some([f"Host{i} " for i in range(30)]), 1, some(["Linux"]), some(SITES)) for a in assets],
        "fact_asset": [(a, some(scans), some([day()]), 1, some(["N/A", "good"])) for a in assets if a % 7],
        "dim_asset_group": [(1, "DEPT DAG - Library (Internal)"), (2, "Music orphans"), (3, "other"), (4, None), (5, "dept dag - Library ")],
        "dim_asset_group_asset": [(chance.choice(assets), chance.randrange(1, 7)) for _ in range(80)],
        "dim_vulnerability": [
            (v, some(["PHP flaw CVE-2020-1234", "MS10-001: hole", "Apache HTTPD hole", "openssl x"], 0), some(["Critical", "Severe", "Odd"]),
             some([0.0, 650.0, 650.01, 12.5]), some([2.5, 9.1]))
            for v in vulns if v % 9
        ],
        "dim_solution": [(10 * v + i, v, some(["<p>Patch</p>", "Stop <b>it</b>", "é"])) for v in vulns for i in range(v % 3)],
        "dim_site": [(s, some(SITES), some([1, 2]), some(["Internal one"])) for s in range(1, 9)],
        "dim_scan": [(s, chance.randrange(1, 10), day(), some([day()]), "C", "Successful") for s in scans if s % 11],
        "dim_site_target": [(chance.randrange(1, 10), chance.choice(["ip", "ip", "ip", "host"]), target(), some([True, True, False])) for _ in range(90)],
        "fact_asset_scan_vulnerability_finding": findings + findings[:50] + [(999, 3, 1)],
        "fact_asset_scan_vulnerability_instance": [
            (*chance.choice(findings), some([day()]), 80, "TCP", (some(PROOFS) or "").format(chance.randrange(4)) or None) for _ in range(2500)
        ],
        "fact_asset_vulnerability_age": [(*chance.choice(findings)[::2], 3, day(), some([day()])) for _ in range(1500)],
    }
    for name, rows in tables.items():
        pq.write_table(spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name]).toArrow(), table_path(source, name))
    return source


JOBS = {
    "finding_episodes": (episodes.finding_episodes, episodes.FINDING_EPISODES_SQL),
    "remediation_survival": (episodes.remediation_survival, episodes.REMEDIATION_SURVIVAL_SQL),
    "weekly_exposure_flow": (episodes.weekly_exposure_flow, episodes.WEEKLY_EXPOSURE_FLOW_SQL),
    "software_version_changes": (history.software_version_changes, history.SOFTWARE_VERSION_CHANGES_SQL),
    "subnet_scanned_addresses": (coverage.subnet_scanned_addresses, coverage.SUBNET_SCANNED_ADDRESSES_SQL),
    "merged_asset_inventory": (relations.merged_asset_inventory, relations.MERGED_ASSET_INVENTORY_SQL),
    "group_remediation_plan": (exposure.group_remediation_plan, exposure.GROUP_REMEDIATION_PLAN_SQL),
    "finding_report_omissions": (reports.finding_report_omissions, reports.FINDING_REPORT_OMISSIONS_SQL),
    "archive_scan_history": (archive.archive_scan_history, archive.ARCHIVE_SCAN_HISTORY_SQL),
    "engine_allow_lists": (coverage.engine_allow_lists, coverage.ENGINE_ALLOW_LISTS_SQL),
    "critical_category_blind_spots": (categories.critical_category_blind_spots, categories.CRITICAL_CATEGORY_BLIND_SPOTS_SQL),
    "critical_category_history": (categories.critical_category_history, categories.CRITICAL_CATEGORY_HISTORY_SQL),
    "finding_details_report": (reports.save_finding_details_report, reports.FINDING_DETAILS_REPORT_SQL),
    "critical_category_report": (reports.save_critical_category_report, reports.CRITICAL_CATEGORY_REPORT_SQL),
    "site_summary_report": (reports.save_site_summary_report, reports.SITE_SUMMARY_REPORT_SQL),
    "subnet_coverage_report": (reports.save_subnet_coverage_report, reports.SUBNET_COVERAGE_REPORT_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, warehouse, name):
    job, sql = JOBS[name]
    found = job(spark, warehouse)
    assert found.count() > 0
    assert_same_rows(found, duck(warehouse), sql)


def test_episodes_by_hand(spark, warehouse):
    """The same episodes from walking over every asset's scans one by one."""
    wh = Warehouse(spark, warehouse)
    last = {row["asset_id"]: row["last_scan_id"] for row in wh.asset_facts.collect()}
    found = defaultdict(set)
    for row in wh.findings.collect():
        found[row["asset_id"], row["scan_id"]].add(row["vulnerability_id"])
    scans = defaultdict(set)
    for asset, scan in found:
        scans[asset].add(scan)
    want = set()
    for asset in scans.keys() | last.keys():
        order = sorted(scans[asset] - {last.get(asset)}) + ([last[asset]] if last.get(asset) else [])
        running, numbers = {}, Counter()
        for scan in [*order, None]:
            for vulnerability in list(running):
                if scan is None or vulnerability not in found[asset, scan]:
                    begun, until, length = running.pop(vulnerability)
                    numbers[vulnerability] += 1
                    status = "closed" if scan else "open" if until == last.get(asset) else "unknown"
                    want.add((asset, vulnerability, numbers[vulnerability], begun, until, length, scan, status))
            for vulnerability in found[asset, scan]:
                begun, _, length = running.get(vulnerability, (scan, scan, 0))
                running[vulnerability] = (begun, scan, length + 1)
    got = episodes.finding_episodes(spark, warehouse).drop("opened", "closed").collect()
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_allow_lists_are_the_shortest(spark, warehouse):
    """The same networks as the standard library finds for each engine's addresses, whole address space included."""
    engines = {row["site_id"]: row["scan_engine_id"] for row in Warehouse(spark, warehouse).sites.collect()}
    want = defaultdict(list)
    for run in coverage.merged_site_scope(spark, warehouse).collect():
        ends = ipaddress.IPv4Address(run["start_int"]), ipaddress.IPv4Address(run["end_int"])
        want[engines.get(run["site_id"])] += ipaddress.summarize_address_range(*ends)
    want = {(engine, str(network)) for engine, own in want.items() if engine for network in ipaddress.collapse_addresses(own)}
    got = coverage.engine_allow_lists(spark, warehouse).collect()
    assert len(got) == len(want) and {(row["scan_engine_id"], row["network"]) for row in got} == want

    runs = [(1, 0, 2**32 - 1), (2, 0, 2**32 - 2), (3, 1, 2**32 - 1), (4, 5, 5), (5, 2**31 - 1, 2**31)]
    found = coverage.T.covering_networks(spark.createDataFrame(runs, "engine long, lo long, hi long"), "engine").collect()
    for engine, lo, hi in runs:
        want = {(int(n.network_address), n.prefixlen) for n in ipaddress.summarize_address_range(*map(ipaddress.IPv4Address, (lo, hi)))}
        own = [row for row in found if row["engine"] == engine]
        assert {(row["start"], row["mask_bits"]) for row in own} == want and len(own) == len(want)
        assert sum(row["addresses"] for row in own) == hi - lo + 1


def test_history_ends_at_the_report(spark, warehouse):
    """At the reference time the totals are those of the critical-categories report."""
    end = dt.datetime(2026, 7, 1)
    wh = Warehouse(spark, warehouse)
    timed = wh.asset_facts.join(wh.scans.withColumnRenamed("scan_id", "last_scan_id"), "last_scan_id", "left_semi")
    report = reports.run_critical_category_report(spark, warehouse).join(timed, "asset_id", "left_semi").dropDuplicates(["asset_id", "asset_group"])
    want = Counter()
    for row in report.collect():
        for total, category in reports.CATEGORY_TOTALS:
            want[row["asset_group"], category] += row[total] or 0
    history_rows = categories.critical_category_history(spark, warehouse).collect()
    got = {(row["asset_group"], row["category"]): row["total"] for row in history_rows if row["report_date"] == end}
    assert +want == +Counter(got) and +want
    assert len({row["report_date"] for row in history_rows}) == 6
    early = categories.critical_category_history(spark, warehouse, "2026-04-01").where("report_date < '2026-04-01'").collect()
    shown = {(row["asset_group"], row["category"]) for row in early}
    assert set(early) == {row for row in history_rows if row["report_date"] < dt.datetime(2026, 4, 1) and (row["asset_group"], row["category"]) in shown}


def test_documents_hold_every_asset_and_finding(spark, warehouse, scratch_dir):
    target = os.path.join(scratch_dir, f"documents-{uuid.uuid4().hex}")
    for _ in range(2):
        folder = documents.write_exposure_documents(Warehouse(spark, warehouse), target)
        read = documents.written_documents(spark, target)
        assert spark.read.text(folder).count() == read.count() == 40
    assert normalised(read.collect()) == normalised(documents.exposure_documents(Warehouse(spark, warehouse)).collect())
    assert read.where("asset_groups is null or findings is null or exists(findings, f -> f.evidence is null)").count() == 0
    ports = "array_join(transform(finding.evidence, e -> concat(coalesce(string(e.port), '-'), '/', coalesce(e.protocol, '-'))), ' ')"
    unfolded = read.selectExpr("*", "posexplode_outer(findings) as (position, finding)").selectExpr(
        "asset_id", "ip_address", "host_name", "system", "array_join(asset_groups, '|') as asset_groups", "position",
        "finding.vulnerability_id", "finding.title", "finding.severity", "finding.riskscore", "finding.fix", f"{ports} as evidence",
    )
    assert_same_rows(unfolded, duck(warehouse), documents.UNFOLDED_DOCUMENTS_SQL)


def test_documents_keep_odd_texts(spark, warehouse, scratch_dir):
    """Made-up names with line breaks, quotes and letters beyond ASCII come back as they were."""
    names = ["a\nb", "c\r\nd", 'say "hi" \\ ', "Zoë\u2028中🙂", "", None]
    wh = Warehouse(spark, warehouse)
    odd = spark.createDataFrame([(100 + i, name, name, 1, name, None) for i, name in enumerate(names)], WAREHOUSE_SCHEMAS["dim_asset"])
    read = wh.table
    wh.table = lambda name, *columns: odd.select(*columns or "*") if name == "dim_asset" else read(name, *columns)
    target = os.path.join(scratch_dir, f"documents-{uuid.uuid4().hex}")
    documents.write_exposure_documents(wh, target)
    got = documents.written_documents(spark, target).orderBy("asset_id").collect()
    assert [(row["ip_address"], row["host_name"], row["system"], row["findings"]) for row in got] == [(name, name, name, []) for name in names]


def test_every_current_finding_is_reported_or_explained(spark, warehouse):
    key = ["asset_id", "vulnerability_id"]
    current = exposure.current_findings(spark, warehouse).select(key)
    omitted = reports.finding_report_omissions(spark, warehouse).select(key)
    reported = reports.run_finding_details_report(spark, warehouse).select(key).distinct()
    assert Counter(current.collect()) == Counter(omitted.unionByName(reported).collect())


def test_archive_keeps_reports_and_rows(spark, warehouse, scratch_dir, monkeypatch):
    wh = Warehouse(spark, warehouse)
    stored = archive.ScanHistory(spark, os.path.join(scratch_dir, f"history-{uuid.uuid4().hex}"))
    stored.archive(wh, as_of="2026-04-01")
    with monkeypatch.context() as stopped:
        stopped.setattr(stored.versions, "publish", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            stored.archive(wh)
    for run in range(3):
        for table in (archive.FINDINGS, archive.INSTANCES):
            every = stored.kept(table).unionByName(stored.archived(table))
            assert normalised(every.collect()) == normalised(wh.table(table).collect())
        counts = normalised(stored.contents(wh.scans).collect())
        if run == 0:
            early = counts
        stored.archive(wh)
    assert counts != early
    assert stored.versions.newest() == 2
    march = stored.archived(archive.FINDINGS, "2026-03-01").join(wh.scans, "scan_id")
    assert march.count() > 0 and march.where("date_trunc('month', started) != '2026-03-01'").count() == 0

    kept = Warehouse(spark, warehouse)
    kept.table = lambda name, *columns: (
        stored.kept(name).select(*columns or "*") if name in (archive.FINDINGS, archive.INSTANCES) else wh.table(name, *columns)
    )
    assert kept.findings.count() < wh.findings.count()
    for report in (reports.finding_details_report, reports.critical_category_report):
        assert normalised(report(kept).collect()) == normalised(report(wh).collect())
    for change in (history.FI.new_findings, history.FI.remediated_findings):
        assert normalised(change(kept.asset_facts, kept.findings).collect()) == normalised(change(wh.asset_facts, wh.findings).collect())


def in_written_order(folder):
    """Rows of a Parquet table file by file, as written."""
    files = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))
    return [row for name in files for row in pq.read_table(os.path.join(folder, name)).to_pylist()]


def test_release_is_sorted_and_appears_at_once(spark, warehouse, scratch_dir, monkeypatch):
    target = os.path.join(scratch_dir, f"release-{uuid.uuid4().hex}")
    listed = reports.publish_reports(spark, warehouse, target).collect()
    assert [row["report"] for row in listed] == [name for name, layout in reports.REPORT_LAYOUTS.items() for _ in layout[1]]
    assert len(listed) == 53
    rows = {name: reports.released_report(spark, target, name) for name in reports.REPORT_LAYOUTS}
    for name, (report, labels, order, _) in reports.REPORT_LAYOUTS.items():
        expected = report(Warehouse(spark, warehouse), None, reports.DEFAULT_RULES)
        assert rows[name].columns == [label for _, label in labels]
        assert normalised(rows[name].collect()) == normalised(expected.select(*[column for column, _ in labels]).collect())
        shown = dict(labels)
        if all(column in shown for column in order):
            written = in_written_order(rows[name].inputFiles()[0].removeprefix("file://").rpartition("/")[0])
            keys = [[(row[shown[column]] is None, row[shown[column]]) for column in order] for row in written]
            in_order = expected.orderBy(*[F.col(column).asc_nulls_last() for column in order]).select(*order).collect()
            assert keys == [[(value is None, value) for value in row] for row in in_order]

    saved = []

    def stop_at_third(*arguments):
        saved.append(arguments)
        if len(saved) == 3:
            raise InterruptedError
        return save(*arguments)

    save = reports.save_report
    with monkeypatch.context() as stopped:
        stopped.setattr(reports, "save_report", stop_at_third)
        with pytest.raises(InterruptedError):
            reports.publish_reports(spark, warehouse, target)
    assert reports.release_contents(spark, target).collect() == listed
    wider = reports.ReportRules(recent_days=400, critical_above=0, skipped_asset_site_starts=(), group_parts=("o",), skipped_coverage_site_parts=("monthly",))
    again = reports.publish_reports(spark, warehouse, target, "2026-07-01 00:00:00", wider).collect()
    counts = [{row["report"]: row["rows"] for row in release} for release in (listed, again)]
    assert counts[0]["finding_details_report"] < counts[1]["finding_details_report"]
    assert counts[0]["critical_category_report"] < counts[1]["critical_category_report"]
    assert counts[0]["subnet_coverage_report"] != counts[1]["subnet_coverage_report"]
