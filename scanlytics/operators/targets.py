"""Site targets: parsing, validation, networks and address-range work.

A target of type 'ip' is one IPv4 address or a range 'lo-hi'.  A range is
reported as the single network that starts at ``lo`` aligned down to the
range's size, which may not contain ``hi``.  Range containment and overlap
jobs join on /24 or /16 block numbers (an equi-join Spark can
hash-partition) and then test the exact bounds, instead of comparing every
pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlytics.functions.addresses import (
    ADDRESS_SHAPE,
    RANGE_SHAPE,
    SINGLE_SHAPE,
    address_value,
    bit_length,
    block16,
    block24,
    clear_low_bits,
    dotted,
    power_of_two,
    range_high_text,
    range_low_text,
    subnet24,
    subnet24_text,
)

IP_TYPE = "ip"
WIDE_NETWORK_MASK = 24


def ip_targets(targets: DataFrame) -> DataFrame:
    return targets.where(F.col("type") == IP_TYPE)


def _parsed(targets: DataFrame) -> DataFrame:
    target = F.col("target")
    is_range = target.rlike(RANGE_SHAPE)
    lo = F.when(is_range, address_value(range_low_text(target))).otherwise(address_value(target))
    hi = F.when(is_range, address_value(range_high_text(target))).otherwise(address_value(target))
    return targets.withColumn("_is_range", is_range).withColumn("_lo", lo).withColumn("_hi", hi)


def _validity(df: DataFrame) -> Column:
    return F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_hi") >= F.col("_lo"))


def _network_text(lo: Column, host_bits: Column) -> Column:
    return F.concat(dotted(clear_low_bits(lo, host_bits)), F.lit("/"), (F.lit(32) - host_bits).cast("string"))


def target_networks(targets: DataFrame) -> DataFrame:
    """Valid IP targets with numeric bounds and the network assigned to each.

    Columns: site_id, target, included, kind, lo, hi, host_bits, mask_bits,
    network_int, network.  Repeated rows are kept.
    """
    parsed = _parsed(ip_targets(targets))
    host_bits = F.when(F.col("_is_range"), bit_length(F.col("_hi") - F.col("_lo")))
    return (
        parsed.where(_validity(parsed))
        .select(
            "site_id",
            "target",
            "included",
            F.when(F.col("_is_range"), "range").otherwise("single").alias("kind"),
            F.col("_lo").alias("lo"),
            F.col("_hi").alias("hi"),
            host_bits.alias("host_bits"),
        )
        .withColumn("mask_bits", (F.lit(32) - F.col("host_bits")).cast("int"))
        .withColumn(
            "network_int",
            F.when(F.col("kind") == "range", clear_low_bits(F.col("lo"), F.col("host_bits"))).otherwise(F.col("lo")),
        )
        .withColumn(
            "network",
            F.when(F.col("kind") == "range", _network_text(F.col("lo"), F.col("host_bits"))).otherwise(F.col("target")),
        )
    )


def quarantine_site_targets(targets: DataFrame) -> DataFrame:
    """IP targets that cannot be read as an address or range, with the reason.

    'octet_range': address-shaped but a run of digits exceeds 255;
    'reversed': two valid addresses with the second lower; 'malformed': the rest.
    """
    parsed = _parsed(ip_targets(targets))
    target = F.col("target")
    shaped = target.rlike(SINGLE_SHAPE) | target.rlike(RANGE_SHAPE)
    reason = (
        F.when(shaped & (F.col("_lo").isNull() | F.col("_hi").isNull()), "octet_range")
        .when(shaped & (F.col("_hi") < F.col("_lo")), "reversed")
        .otherwise("malformed")
    )
    return parsed.where(~F.coalesce(_validity(parsed), F.lit(False))).select(
        "site_id", "type", "target", "included", reason.alias("reason")
    )


def listed_addresses(targets: DataFrame) -> DataFrame:
    """Per IP target row: the address text the site reports list.

    A target with a '-' becomes its network text and is left out when
    invalid; any other target stays as raw text, unvalidated.  The two kinds
    are read apart, so that neither carries the other's address arithmetic.
    """
    ip = ip_targets(targets)
    ranged = F.col("target").contains("-")
    networks = target_networks(ip.where(ranged)).select("site_id", "included", F.col("network").alias("address"))
    return networks.unionByName(ip.where(~ranged).select("site_id", "included", F.col("target").alias("address")))


def _sorted_list(values: Column, separator: str) -> Column:
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), separator))


def site_target_lists(targets: DataFrame) -> DataFrame:
    """Per site, distinct included and excluded addresses as ascending ', '-joined lists."""
    addresses = listed_addresses(targets).where(F.col("included").isNotNull())
    return addresses.groupBy("site_id").agg(
        _sorted_list(F.collect_set(F.when(F.col("included"), F.col("address"))), ", ").alias("included_targets"),
        _sorted_list(F.collect_set(F.when(~F.col("included"), F.col("address"))), ", ").alias("excluded_targets"),
    )


def range_multiplicity(networks: DataFrame) -> DataFrame:
    """Adds ``copies``: how often a range's text occurs for its site (1 for singles).

    Reports list each row of a repeated range once per occurrence.  Equal rows
    are counted first (map-side combined), so the window that adds up a target's
    occurrences sees one row per distinct row, however often it repeats; the
    rows are then given back as often as they came.
    """
    counted = networks.groupBy(*networks.columns).agg(F.count(F.lit(1)).alias("_rows"))
    occurrences = F.sum("_rows").over(Window.partitionBy("site_id", "target"))
    copies = F.when(F.col("kind") == "range", occurrences).otherwise(F.lit(1)).cast("bigint")
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("_rows").cast("int")))
    return counted.withColumn("copies", copies).withColumn("_row", repeats).drop("_rows", "_row")


def coverage_label(kind: Column, mask_bits: Column, short_name: Column, network: Column) -> Column:
    star = F.when((kind == "range") & (mask_bits < WIDE_NETWORK_MASK), "*").otherwise("")
    return F.concat_ws("", star, short_name, F.lit("("), network, F.lit(")"))


def labelled_targets(networks_with_copies: DataFrame, short_names: DataFrame) -> DataFrame:
    """Targets of eligible sites with their coverage label and /24 subnet (one row per target row)."""
    joined = networks_with_copies.join(short_names.select("site_id", "short_name"), "site_id")
    return joined.select(
        "site_id",
        "target",
        "included",
        "copies",
        coverage_label(F.col("kind"), F.col("mask_bits"), F.col("short_name"), F.col("network")).alias("label"),
        subnet24_text(F.col("network_int")).alias("subnet"),
        subnet24(F.col("network_int")).alias("subnet_int"),
    )


def subnet_coverage(labelled: DataFrame) -> DataFrame:
    """Per /24 subnet, the labels of including and excluding targets, CR LF-joined.

    Labels are first counted per subnet and flag (map-side combined), so a
    range repeated many times is carried as one label and a count, and only
    expanded inside the final list.
    """
    counted = labelled.groupBy("subnet_int", "subnet", "included", "label").agg(F.sum("copies").alias("n"))

    def listing(flag: Column) -> Column:
        entries = F.sort_array(F.collect_list(F.when(flag, F.struct("label", "n"))))
        expanded = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["label"], e["n"].cast("int"))))
        return F.nullif(F.array_join(expanded, "\r\n"), F.lit(""))

    return counted.groupBy("subnet_int", "subnet").agg(
        listing(F.col("included")).alias("included"),
        listing(~F.col("included")).alias("excluded"),
    ).select("subnet", "subnet_int", "included", "excluded")


def target_intervals(targets: DataFrame, included: bool) -> DataFrame:
    """Distinct ``(site_id, lo, hi)`` bounds of valid IP targets with the given flag."""
    return (
        target_networks(targets)
        .where(F.col("included") == F.lit(included))
        .select("site_id", "lo", "hi")
        .distinct()
    )


# Rows one key may hold before per-key windows give way to range-partitioned sorts.
MAX_WINDOW_ROWS = 2_000_000


def largest_group(df: DataFrame, keys) -> int:
    """Row count of the largest group of ``keys`` (0 when empty), from a map-side combined count."""
    top = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    return int(top or 0)


# Intervals touching more /24 blocks than this are matched through /16 blocks instead.
MAX_FINE_BLOCKS = 256


def addresses_in_intervals(addresses: DataFrame, intervals: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of an address row (column ``ip_int``) and an interval ``lo..hi`` containing it.

    Both sides are keyed by block number (plus any equality ``keys``), so the
    join is a hash equi-join followed by an exact bounds test.  Intervals up
    to MAX_FINE_BLOCKS /24 blocks long use /24 keys: a /24 holds at most 256
    addresses and the intervals touching it nearly all contain it, so
    candidate pairs stay close to the true containments even where millions
    of assets share a /16.  Rare wider intervals use /16 keys, so no interval
    expands to more than 65,536 keys.  Both sizes meet in one join: each
    interval carries the keys of its own level, each address one key per
    level, so each containment is found exactly once and neither input is
    read or shuffled twice.
    """
    lo, hi, ip = F.col("lo"), F.col("hi"), F.col("ip_int")
    fine = block24(hi) - block24(lo) < MAX_FINE_BLOCKS
    keyed_intervals = intervals.withColumn("_level", F.when(fine, F.lit(24)).otherwise(F.lit(16))).withColumn(
        "block",
        F.explode(F.when(fine, F.sequence(block24(lo), block24(hi))).otherwise(F.sequence(block16(lo), block16(hi)))),
    )
    levels = F.array(
        F.struct(F.lit(24).alias("_level"), block24(ip).alias("block")),
        F.struct(F.lit(16).alias("_level"), block16(ip).alias("block")),
    )
    keyed_addresses = addresses.withColumn("_key", F.explode(levels)).select(
        *addresses.columns, "_key._level", "_key.block"
    )
    inside = (ip >= lo) & (ip <= hi)
    return keyed_addresses.join(keyed_intervals, [*keys, "_level", "block"]).where(inside).drop("_level", "block")


def count_intervals_at(addresses: DataFrame, intervals: DataFrame, **counted: Column) -> DataFrame:
    """How many intervals ``lo..hi`` contain each distinct ``ip_int`` of ``addresses``, 0 included.

    ``counted`` gives each count's name and the condition for the intervals that it takes.  An interval adds
    one from ``lo`` on and takes it back past ``hi``; the count at an address is the sum of all such changes up to it.
    Intervals are cut at /16 borders and the sums run inside each /16.  So no pair of an address and an interval is
    written out, however many intervals share an address, and no sort sees more than the 65,537 places of a /16.
    """
    size16 = 1 << 16
    lo, hi, block = F.col("lo"), F.col("hi"), F.col("block")

    def change(place: Column, by: int) -> Column:
        return F.struct(place.alias("ip_int"), *[F.when(taken, by).otherwise(0).alias(name) for name, taken in counted.items()])

    changes = (
        intervals.withColumn("block", F.explode(F.sequence(block16(lo), block16(hi))))
        .select("block", F.explode(F.array(change(F.greatest(lo, block * size16), 1), change(F.least(hi + 1, (block + 1) * size16), -1))).alias("change"))
        .select("block", "change.*", F.lit(False).alias("_asked"))
    )
    asked = addresses.select(block16(F.col("ip_int")).alias("block"), "ip_int", *[F.lit(0).alias(name) for name in counted], F.lit(True).alias("_asked"))
    places = changes.unionByName(asked).groupBy("block", "ip_int").agg(*[F.sum(name).alias(name) for name in counted], F.bool_or("_asked").alias("_asked"))
    so_far = Window.partitionBy("block").orderBy("ip_int").rowsBetween(Window.unboundedPreceding, 0)
    return places.select("ip_int", "_asked", *[F.sum(name).over(so_far).alias(name) for name in counted]).where("_asked").drop("_asked")


def _merge_runs_by_window(intervals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Gaps and islands with one window per key: sort by ``lo`` within the key, keep a running
    maximum of ``hi``, and start a new run where ``lo`` passes it by more than one."""
    ordered = Window.partitionBy(*keys).orderBy("lo", "hi")
    runs = (
        intervals.withColumn("_reach", F.max("hi").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_starts", F.when(F.col("_reach").isNull() | (F.col("lo") > F.col("_reach") + 1), 1).otherwise(0))
        .withColumn("_run", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return runs.groupBy(*keys, "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_run")


def _merge_runs_by_range(intervals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Gaps and islands over a global sort: the intervals are range-partitioned
    on (keys, lo, hi), so one key holding a third of all intervals is spread
    over many ordered partitions.  Within a partition a row's reach is the
    largest ``hi`` before it, raised by the largest ``hi`` of the key's earlier
    partitions; a row starts a new run when its ``lo`` lies more than one past
    that reach.  Run numbers are the running count of starts plus the starts
    of earlier partitions.  Only a small (key, partition) table is windowed
    per key; a run spanning partitions is joined up by the final min/max.
    """
    part = ["_pid", *keys]
    ordered = (
        intervals.select(*keys, "lo", "hi")
        .repartitionByRange(*keys, "lo", "hi")
        .withColumn("_pid", F.spark_partition_id())
    )
    within = Window.partitionBy(*part).orderBy("lo", "hi")
    local = ordered.withColumn("_local_reach", F.max("hi").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    per_part = local.groupBy(*keys, "_pid").agg(F.max("hi").alias("_part_max"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(*keys, "_pid", F.max("_part_max").over(earlier).alias("_carry"))
    reach = F.greatest(F.col("_local_reach"), F.col("_carry"))
    flagged = local.join(carried, [*keys, "_pid"]).withColumn(
        "_start", F.when(reach.isNull() | (F.col("lo") > reach + 1), 1).otherwise(0)
    )
    counted = flagged.withColumn("_local_run", F.sum("_start").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    starts = counted.groupBy(*keys, "_pid").agg(F.sum("_start").alias("_part_starts"))
    offsets = starts.select(
        *keys, "_pid", F.coalesce(F.sum("_part_starts").over(earlier), F.lit(0)).alias("_offset")
    )
    runs = counted.join(offsets, [*keys, "_pid"]).withColumn("_run", F.col("_offset") + F.col("_local_run"))
    return runs.groupBy(*keys, "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_run")


def merge_runs(
    intervals: DataFrame,
    keys: tuple[str, ...] = ("site_id",),
    max_window_rows: int = MAX_WINDOW_ROWS,
    largest: int | None = None,
) -> DataFrame:
    """Merges overlapping or touching ``lo..hi`` intervals per key into maximal runs.

    The largest key's interval count is checked first (``largest`` if the
    caller knows an upper bound, else one small aggregation): up to
    ``max_window_rows`` a plain window per key is cheapest; beyond it the
    range-partitioned form keeps a hot key from being sorted in one task.
    Both give the same runs.
    """
    if largest is None:
        largest = largest_group(intervals, keys)
    if largest <= max_window_rows:
        return _merge_runs_by_window(intervals, keys)
    return _merge_runs_by_range(intervals, keys)


def _sweep_by_window(events: DataFrame, key: str) -> DataFrame:
    ordered = Window.partitionBy(key).orderBy("pos")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return events.select(
        key,
        "pos",
        F.sum("d_inc").over(upto).alias("inc"),
        F.sum("d_exc").over(upto).alias("exc"),
        F.lead("pos").over(ordered).alias("next_pos"),
    )


def _sweep_by_range(events: DataFrame, key: str) -> DataFrame:
    ordered = events.repartitionByRange(key, "pos").withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid", key).orderBy("pos")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select(
        key,
        "pos",
        "_pid",
        F.sum("d_inc").over(upto).alias("_inc"),
        F.sum("d_exc").over(upto).alias("_exc"),
        F.lead("pos").over(within).alias("_next"),
    )
    parts = ordered.groupBy(key, "_pid").agg(
        F.sum("d_inc").alias("_pi"), F.sum("d_exc").alias("_pe"), F.min("pos").alias("_first")
    )
    by_key = Window.partitionBy(key).orderBy("_pid")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        key,
        "_pid",
        F.coalesce(F.sum("_pi").over(earlier), F.lit(0)).alias("_oi"),
        F.coalesce(F.sum("_pe").over(earlier), F.lit(0)).alias("_oe"),
        F.lead("_first").over(by_key).alias("_next_part"),
    )
    return local.join(carried, [key, "_pid"]).select(
        key,
        "pos",
        (F.col("_inc") + F.col("_oi")).alias("inc"),
        (F.col("_exc") + F.col("_oe")).alias("exc"),
        F.coalesce(F.col("_next"), F.col("_next_part")).alias("next_pos"),
    )


def effective_scope(
    intervals: DataFrame, key: str = "site_id", max_window_rows: int = MAX_WINDOW_ROWS, largest: int | None = None
) -> DataFrame:
    """Per key, the addresses inside some included interval and inside no excluded one, as maximal runs.

    A boundary sweep: every interval adds +1 at ``lo`` and -1 past ``hi`` to
    its flag's count; between two consecutive boundaries the counts are
    constant, so a segment is in scope when the included count is positive
    and the excluded count zero.  In-scope segments are then merged into
    runs.  The per-key ordering uses a window when the largest key's
    boundaries fit ``max_window_rows``, else a range-partitioned sort with
    carried running counts.  ``intervals`` has key, included, lo, hi.
    """
    inc = F.when(F.col("included"), 1).otherwise(0)
    exc = F.when(F.col("included"), 0).otherwise(1)
    flagged = intervals.where(F.col("included").isNotNull())
    starts = flagged.select(key, F.col("lo").alias("pos"), inc.alias("d_inc"), exc.alias("d_exc"))
    ends = flagged.select(key, (F.col("hi") + 1).alias("pos"), (-inc).alias("d_inc"), (-exc).alias("d_exc"))
    events = (
        starts.unionByName(ends)
        .groupBy(key, "pos")
        .agg(F.sum("d_inc").alias("d_inc"), F.sum("d_exc").alias("d_exc"))
    )
    if largest is None:
        largest = largest_group(events, [key])
    bound = 2 * largest
    swept = _sweep_by_window(events, key) if bound <= max_window_rows else _sweep_by_range(events, key)
    segments = swept.where((F.col("inc") > 0) & (F.col("exc") == 0) & F.col("next_pos").isNotNull()).select(
        key, F.col("pos").alias("lo"), (F.col("next_pos") - 1).alias("hi")
    )
    return merge_runs(segments, (key,), max_window_rows, largest=bound)


def scanned_addresses_per_subnet(scopes: DataFrame) -> DataFrame:
    """Per /24: how many keys scan there, how many addresses are scanned at all and how many by two or more keys.

    ``scopes`` holds disjoint runs ``lo..hi`` per ``site_id``, as from ``effective_scope``.  Runs are cut at /16
    borders.  A sweep over the places where runs begin and end then counts, inside each /16, how many
    sites scan each stretch of addresses and each /24, so no address and no pair of sites is written out, and
    no sweep sees more than the 65,536 places that a /16 has.
    Columns: subnet, sites, scanned_addresses, shared_addresses.
    """
    size16, size24 = 1 << 16, 1 << 8
    lo, hi, block = F.col("lo"), F.col("hi"), F.col("block")
    pieces = scopes.select("site_id", "lo", "hi", F.explode(F.sequence(block16(lo), block16(hi))).alias("block")).select(
        "site_id", "block", F.greatest(lo, block * size16).alias("lo"), F.least(hi, (block + 1) * size16 - 1).alias("hi")
    )
    # a /24 that an earlier run of the same site has reached already does not count the site again
    reached = F.lag(block24(hi)).over(Window.partitionBy("site_id", "block").orderBy("lo"))
    first24 = F.greatest(block24(lo), F.coalesce(reached + 1, F.lit(0)))
    end24 = block24(hi) + 1

    def change(place: Column, runs: Column, sites: Column) -> Column:
        return F.struct(place.alias("place"), runs.alias("runs"), sites.alias("sites"))

    one, none = F.lit(1), F.lit(0)
    changes = F.array(change(lo, one, none), change(hi + 1, -one, none), change(F.col("first24") * size24, none, one), change(end24 * size24, none, -one))
    events = (
        pieces.withColumn("first24", F.least(first24, end24))
        .select("block", F.explode(changes).alias("change"))
        .groupBy("block", "change.place")
        .agg(F.sum("change.runs").alias("runs"), F.sum("change.sites").alias("sites"))
    )
    in_order = Window.partitionBy("block").orderBy("place")
    stretches = events.select(
        F.col("place").alias("lo"),
        (F.lead("place").over(in_order) - 1).alias("hi"),
        F.sum("runs").over(in_order).alias("depth"),
        F.sum("sites").over(in_order).alias("sites"),
    ).where("depth > 0")
    subnet = F.col("subnet_block")
    inside = F.least(hi, (subnet + 1) * size24 - 1) - F.greatest(lo, subnet * size24) + 1
    return (
        stretches.select("*", F.explode(F.sequence(block24(lo), block24(hi))).alias("subnet_block"))
        .groupBy("subnet_block")
        .agg(
            F.max("sites").alias("sites"),
            F.sum(inside).alias("scanned_addresses"),
            F.sum(F.when(F.col("depth") > 1, inside).otherwise(0)).alias("shared_addresses"),
        )
        .select(subnet24_text(subnet * size24).alias("subnet"), "sites", "scanned_addresses", "shared_addresses")
    )


def covering_networks(runs: DataFrame, key: str) -> DataFrame:
    """The fewest networks that together hold exactly the addresses of each key's runs.

    ``runs`` holds maximal runs ``lo..hi`` per ``key``, as from ``merge_runs``.  An aligned block inside a run is a
    network of the list unless the block of twice its size around it is inside the run too.  Of each size, only
    the first and the last block of a run can be one.
    Columns: key, start (lowest address), mask_bits, addresses.
    """
    lo, end, size, start = F.col("lo"), F.col("hi") + 1, F.col("size"), F.col("start")
    first, last = lo + F.pmod(-lo, size), end - F.pmod(end, size) - size
    double = start - F.pmod(start, 2 * size)
    return (
        runs.select(key, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("host_bits"))
        .withColumn("size", power_of_two(F.col("host_bits")))
        .where(first <= last)
        .select("*", F.explode(F.array_distinct(F.array(first, last))).alias("start"))
        .where((double < lo) | (double + 2 * size > end))
        .select(key, "start", (32 - F.col("host_bits")).alias("mask_bits"), size.alias("addresses"))
    )
