"""Per-site finding changes between dated snapshots, against a brute-force count on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from scanlytics.plans import history
from scanlytics.sources.tables import WAREHOUSE_SCHEMAS

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _write(spark, source, scans, findings):
    spark.createDataFrame(scans, WAREHOUSE_SCHEMAS["dim_scan"]).write.parquet(f"{source}/dim_scan.parquet")
    spark.createDataFrame(findings, WAREHOUSE_SCHEMAS["fact_asset_scan_vulnerability_finding"]).write.parquet(
        f"{source}/fact_asset_scan_vulnerability_finding.parquet"
    )


def _brute_force(scans, findings, before, after):
    finished = {s[0]: (s[3], s[1]) for s in scans if s[3] is not None}
    rows = {(a, s, v) for a, s, v in findings if s in finished}

    def snapshot(at):
        latest = {}
        for a, s, _ in rows:
            if finished[s][0] <= at:
                latest[a] = max(latest.get(a, (finished[s][0], s)), (finished[s][0], s))
        return {(a, v): finished[s][1] for a, s, v in rows if a in latest and latest[a][1] == s}

    b, a = snapshot(before), snapshot(after)
    # an asset without a later snapshot has nothing to compare
    b = {k: site for k, site in b.items() if any(k[0] == x for x, _ in a)}
    out = Counter()
    for k, site in b.items():
        out[(site, "before")] += 1
        out[(site, "removed")] += k not in a
    for k, site in a.items():
        out[(site, "after")] += 1
        out[(site, "added")] += k not in b
    sites = {site for site, _ in out}
    return sorted(
        (site, out[(site, "before")], out[(site, "after")], out[(site, "added")], out[(site, "removed")])
        for site in sites
    )


def _result(df):
    return sorted(tuple(r) for r in df.select("site_id", "findings_before", "findings_after", "added", "removed").collect())


def test_site_exposure_delta_odd_rows(spark, tmp_path):
    # made-up scans and findings for the test
    scans = [
        (1, 10, T0, T0 + DAY, "C", "Successful"),
        (2, 10, T0 + 5 * DAY, T0 + 5 * DAY, "C", "Successful"),
        (3, 20, T0 + 6 * DAY, T0 + 6 * DAY, "C", "Successful"),  # asset 1 moves to site 20
        (4, 10, T0 + 7 * DAY, None, "U", "Running"),  # never finished: ignored
        (5, 20, T0 + 6 * DAY, T0 + 6 * DAY, "C", "Successful"),  # same finish as scan 3, higher id wins
        (6, 30, T0 + 9 * DAY, T0 + 9 * DAY, "C", "Successful"),  # finished after the later date
    ]
    findings = [
        (1, 1, 100), (1, 1, 101), (1, 1, 101),  # repeated row
        (1, 3, 101), (1, 3, 102),
        (2, 2, 100),  # no earlier snapshot: everything is added
        (3, 1, 100), (3, 4, 103),
        (4, 1, 100), (4, 3, 100), (4, 5, 104),
        (5, 6, 100),  # only after the later date: no snapshot
    ]
    source = str(tmp_path / "wh")
    _write(spark, source, scans, findings)
    before, after = T0 + 2 * DAY, T0 + 8 * DAY
    got = _result(history.site_exposure_delta(spark, source, before=before, after=after))
    assert got == _brute_force(scans, findings, before, after)
    # site 10 before: assets 1 (two), 3 and 4 from scan 1; after: asset 2 (scan 2) and asset 3 (scan 1)
    assert (10, 4, 2, 1, 2) in got


def test_site_exposure_delta_random_against_brute_force(spark, tmp_path):
    # made-up scan history for the test
    rng = random.Random(8)
    scans = []
    for scan_id in range(1, 60):
        finish = T0 + dt.timedelta(hours=rng.randrange(0, 24 * 40))
        scans.append((scan_id, rng.randrange(1, 6), finish, None if rng.random() < 0.1 else finish, "C", "Successful"))
    findings = [(rng.randrange(1, 40), rng.randrange(1, 60), rng.randrange(1, 15)) for _ in range(1500)]
    source = str(tmp_path / "wh")
    _write(spark, source, scans, findings)
    latest = max(s[3] for s in scans if s[3] is not None)
    got = _result(history.site_exposure_delta(spark, source, days=12))
    assert got == _brute_force(scans, findings, latest - 12 * DAY, latest)
