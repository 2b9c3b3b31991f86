"""Address-range operators against brute force on small rows built here, odd rows included."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from scanlytics.operators import targets as T
from scanlytics.plans import coverage

TARGET_SCHEMA = "site_id BIGINT, type STRING, target STRING, included BOOLEAN"


def _ip(n: int) -> str:
    return str(ipaddress.IPv4Address(n))


def test_addresses_in_intervals_matches_brute_force_with_wide_ranges(spark):
    # made-up private addresses and ranges for the test
    rng = random.Random(5)
    base = int(ipaddress.IPv4Address("10.0.0.0"))
    intervals = []
    for site in range(1, 6):
        for _ in range(6):
            lo = base + rng.randrange(0, 1 << 20)
            width = rng.choice([0, 1, 255, 256, 4095, 65535, 300_000])  # the last spans > 256 /24 blocks
            intervals.append((site, lo, lo + width))
    addresses = [(i, base + rng.randrange(0, (1 << 20) + 300_000)) for i in range(400)]
    got = T.addresses_in_intervals(
        spark.createDataFrame(addresses, "asset_id BIGINT, ip_int BIGINT"),
        spark.createDataFrame(intervals, "site_id BIGINT, lo BIGINT, hi BIGINT"),
    )
    want = sorted((a, ip, s, lo, hi) for a, ip in addresses for s, lo, hi in intervals if lo <= ip <= hi)
    rows = sorted(tuple(r) for r in got.select("asset_id", "ip_int", "site_id", "lo", "hi").collect())
    assert rows == want


def test_target_networks_against_ipaddress(spark):
    # made-up targets for the test, with deliberately unreadable ones
    rng = random.Random(11)
    rows = []
    for i in range(300):
        lo = rng.randrange(0, 1 << 32)
        hi = min((1 << 32) - 1, lo + rng.choice([0, 1, 2, 255, 256, 1000, 65535, rng.randrange(0, 1 << 20)]))
        rows.append((1, "ip", f"{_ip(lo)}-{_ip(hi)}", True))
    rows += [
        (2, "ip", "10.0.0.1", True),
        (2, "ip", "10.0.0.9-10.0.0.1", True),  # reversed
        (2, "ip", "10.0.0.1 - 10.0.0.9", False),  # spaces
        (2, "ip", "10.0.0.0/24", False),  # CIDR text
        (2, "ip", "10.0.0.256", None),  # octet above 255
        (2, "ip", "fe80::1", True),  # IPv6 text
        (2, "IP", "10.0.0.2", True),  # type is not exactly 'ip'
        (2, "ip", "", True),
    ]
    df = spark.createDataFrame(rows, TARGET_SCHEMA)
    nets = {r["target"]: r for r in T.target_networks(df).collect()}
    for _, kind, target, _ in rows:
        if kind != "ip" or "-" not in target or " " in target:
            continue
        lo_t, hi_t = target.split("-")
        lo, hi = int(ipaddress.IPv4Address(lo_t)), int(ipaddress.IPv4Address(hi_t))
        if hi < lo:
            assert target not in nets
            continue
        bits = (hi - lo).bit_length()
        net = ipaddress.IPv4Network((lo >> bits << bits, 32 - bits))
        row = nets[target]
        assert (row["lo"], row["hi"], row["host_bits"], row["mask_bits"]) == (lo, hi, bits, 32 - bits)
        assert row["network"] == str(net)
    assert nets["10.0.0.1"]["kind"] == "single" and nets["10.0.0.1"]["network"] == "10.0.0.1"
    reasons = {r["target"]: r["reason"] for r in T.quarantine_site_targets(df).collect()}
    assert reasons == {
        "10.0.0.9-10.0.0.1": "reversed",
        "10.0.0.1 - 10.0.0.9": "malformed",
        "10.0.0.0/24": "malformed",
        "10.0.0.256": "octet_range",
        "fe80::1": "malformed",
        "": "malformed",
    }


def _scope_by_brute_force(rows):
    include, exclude = {}, {}
    for site, kind, target, flag in rows:
        if kind != "ip" or flag is None:
            continue
        lo_t, _, hi_t = target.partition("-")
        lo = int(ipaddress.IPv4Address(lo_t))
        hi = int(ipaddress.IPv4Address(hi_t or lo_t))
        (include if flag else exclude).setdefault(site, set()).update(range(lo, hi + 1))
    runs = []
    for site, addrs in include.items():
        keep = sorted(addrs - exclude.get(site, set()))
        start = prev = None
        for a in keep:
            if start is None:
                start = prev = a
            elif a == prev + 1:
                prev = a
            else:
                runs.append((site, start, prev))
                start = prev = a
        if start is not None:
            runs.append((site, start, prev))
    return sorted(runs)


def test_merged_site_scope_matches_set_arithmetic(spark, tmp_path):
    # made-up site targets for the test
    rng = random.Random(3)
    rows = []
    base = int(ipaddress.IPv4Address("172.16.0.0"))
    for site in (1, 2, 3):
        for _ in range(12):
            lo = base + rng.randrange(0, 200_000)
            hi = lo + rng.choice([0, 3, 255, 256, 5000, 65535])
            rows.append((site, "ip", f"{_ip(lo)}-{_ip(hi)}" if hi > lo else _ip(lo), rng.random() < 0.7))
    rows.append((1, "ip", rows[0][2], not rows[0][3]))  # listed both ways
    rows.append((2, "ip", rows[13][2], None))  # null flag counts for neither
    rows.append((3, "ip", rows[25][2], rows[25][3]))  # repeated row
    source = tmp_path / "wh"
    spark.createDataFrame(rows, TARGET_SCHEMA).write.parquet(str(source / "dim_site_target.parquet"))
    got = sorted(
        (r["site_id"], r["start_int"], r["end_int"])
        for r in coverage.merged_site_scope(spark, str(source)).collect()
    )
    assert got == _scope_by_brute_force(rows)
    sized = coverage.merged_site_scope(spark, str(source)).where(
        F.col("addresses") != F.col("end_int") - F.col("start_int") + 1
    )
    assert sized.count() == 0


def test_lower_median_by_with_one_hot_group(spark):
    from scanlytics.plans.scans import lower_median_by

    rng = random.Random(9)
    # made-up values: group 1 holds most rows, with ties; the others are small or single
    rows = [(1, float(rng.randrange(0, 500))) for _ in range(5000)]
    rows += [(2, float(v)) for v in (5, 1, 4, 2)] + [(3, 7.0)] + [(4, float(v)) for v in (3, 3, 1)]
    df = spark.createDataFrame(rows, "g BIGINT, v DOUBLE").repartition(7)
    want = {}
    for g in {g for g, _ in rows}:
        vals = sorted(v for h, v in rows if h == g)
        want[g] = vals[(len(vals) + 1) // 2 - 1]
    for limit in (0, 10**9):  # range-partitioned path, then the per-group window
        got = {r["g"]: r["median"] for r in lower_median_by(df, "g", "v", max_window_rows=limit).collect()}
        assert got == want


def test_overlapping_site_ranges_brute_force(spark, tmp_path):
    # made-up site targets for the test
    rng = random.Random(21)
    base = int(ipaddress.IPv4Address("192.168.0.0"))
    rows = []
    for site in range(1, 8):
        for _ in range(10):
            lo = base + rng.randrange(0, 70_000)
            hi = lo + rng.choice([0, 10, 255, 1023, 65535])
            rows.append((site, "ip", f"{_ip(lo)}-{_ip(hi)}" if hi > lo else _ip(lo), True))
    rows.append((8, "ip", rows[0][2], True))  # the same range in another site: equal starts
    rows.append((9, "ip", f"{_ip(base)}-{_ip(base + 200_000)}", True))  # one wide range covering the rest
    rows.append((9, "ip", f"{_ip(base + 5)}-{_ip(base + 9)}", True))  # nested inside the wide one
    source = tmp_path / "wh"
    spark.createDataFrame(rows, TARGET_SCHEMA).write.parquet(str(source / "dim_site_target.parquet"))

    def bounds(target):
        lo_t, _, hi_t = target.partition("-")
        return int(ipaddress.IPv4Address(lo_t)), int(ipaddress.IPv4Address(hi_t or lo_t))

    intervals = sorted({(site, *bounds(target)) for site, _, target, _ in rows})
    pairs = {}
    for i, (sa, la, ha) in enumerate(intervals):
        for sb, lb, hb in intervals[i + 1 :]:
            if sa != sb and la <= hb and lb <= ha:
                key = (min(sa, sb), max(sa, sb))
                pairs[key] = pairs.get(key, 0) + 1
    sets = {}
    for site, lo, hi in intervals:
        sets.setdefault(site, set()).update(range(lo, hi + 1))
    got = {(r[0], r[1]): (r[2], r[3]) for r in coverage.overlapping_site_ranges(spark, str(source)).collect()}
    want = {k: (n, len(sets[k[0]] & sets[k[1]])) for k, n in pairs.items()}
    assert got == want


def test_merge_runs_with_one_hot_site(spark):
    # made-up intervals: site 1 holds most of them, so its runs cross range partitions
    rng = random.Random(13)
    rows = []
    for _ in range(3000):
        lo = rng.randrange(0, 2_000_000)
        rows.append((1, lo, lo + rng.choice([0, 5, 40, 300])))
    rows += [(2, 10, 20), (2, 21, 30), (2, 40, 50), (3, 5, 5)]
    frame = spark.createDataFrame(rows, "site_id BIGINT, lo BIGINT, hi BIGINT").repartition(5)
    want = []
    for site in sorted({r[0] for r in rows}):
        cur = None
        for _, lo, hi in sorted(r for r in rows if r[0] == site):
            if cur and lo <= cur[1] + 1:
                cur[1] = max(cur[1], hi)
            else:
                if cur:
                    want.append((site, cur[0], cur[1]))
                cur = [lo, hi]
        want.append((site, cur[0], cur[1]))
    for limit in (0, 10**9):  # range-partitioned path, then the per-key window
        got = sorted(tuple(r) for r in T.merge_runs(frame, max_window_rows=limit).select("site_id", "lo", "hi").collect())
        assert got == sorted(want)


def test_effective_scope_both_paths_match_set_arithmetic(spark):
    # made-up site targets for the test; site 1 holds most of them
    rng = random.Random(17)
    base = int(ipaddress.IPv4Address("10.20.0.0"))
    rows = []
    for site, count in ((1, 400), (2, 12), (3, 3)):
        for _ in range(count):
            lo = base + rng.randrange(0, 300_000)
            hi = lo + rng.choice([0, 3, 255, 256, 5000])
            rows.append((site, "ip", f"{_ip(lo)}-{_ip(hi)}" if hi > lo else _ip(lo), rng.random() < 0.6))
    rows.append((2, "ip", rows[401][2], None))
    intervals = []
    for site, _, target, flag in rows:
        lo_t, _, hi_t = target.partition("-")
        intervals.append((site, flag, int(ipaddress.IPv4Address(lo_t)), int(ipaddress.IPv4Address(hi_t or lo_t))))
    frame = spark.createDataFrame(intervals, "site_id BIGINT, included BOOLEAN, lo BIGINT, hi BIGINT").repartition(6)
    want = _scope_by_brute_force(rows)
    for limit in (0, 10**9):  # range-partitioned sweep, then the per-site window
        got = sorted(tuple(r) for r in T.effective_scope(frame, max_window_rows=limit).select("site_id", "lo", "hi").collect())
        assert got == want


def test_count_intervals_at(spark):
    chance, top = random.Random(3), (1 << 32) - 1
    intervals = [(True, 0, top), (False, 65_000, 140_000), (False, 7, 7), (True, top, top)]
    for _ in range(60):
        lo = chance.randrange(200_000)
        intervals.append((chance.random() < 0.5, lo, lo + chance.choice([0, 255, 70_000])))
    places = [0, 7, 65_535, 65_536, 131_072, top] + [chance.randrange(280_000) for _ in range(200)]
    addresses = spark.createDataFrame([(p,) for p in [*places, 7]], "ip_int long")
    table = spark.createDataFrame(intervals, "included boolean, lo long, hi long")
    got = T.count_intervals_at(addresses, table, inside=F.col("included"), outside=~F.col("included")).collect()
    expected = {p: tuple(sum(lo <= p <= hi for flag, lo, hi in intervals if flag == wanted) for wanted in (True, False)) for p in places}
    assert len(got) == len(expected) and {r["ip_int"]: (r["inside"], r["outside"]) for r in got} == expected
