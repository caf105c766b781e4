"""Operators against brute-force versions, and the shape of their physical plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.dedup import first_per_key
from quarry.operators.ranges import aligned_blocks, range_join, range_lookup
from quarry.operators.ranking import global_row_number, top_k, top_n_per_group
from quarry.operators.sweep import running_totals, with_next
from quarry.plans.rules import overlapping_rules, resolve_rules


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("max_rows", [None, 10**6])
def test_range_join_equals_brute_force(spark, seed, max_rows):
    rnd = random.Random(seed)
    ranges = []
    for _ in range(60):
        lo = rnd.randrange(0, 2**32 - 300000)
        ranges.append((lo, lo + rnd.randrange(0, 300000), f"p{rnd.randrange(8)}"))
    ranges += [(0, 0, "zero"), (2**32 - 1, 2**32 - 1, "top"), (10, 20, "A"), (15, 25, "C")]
    points = [rnd.randrange(0, 2**32) for _ in range(300)]
    points += [lo for lo, _, _ in ranges] + [hi for _, hi, _ in ranges] + [9, 21, None]
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id long, n long")
    rdf = spark.createDataFrame(ranges, "lo long, hi long, province string")
    got = sorted(tuple(r) for r in range_join(pdf, "n", rdf, max_broadcast_rows=max_rows)
                 .select("id", "lo", "hi", "province").collect())
    want = sorted((i, lo, hi, p) for i, n in enumerate(points) if n is not None
                  for lo, hi, p in ranges if lo <= n <= hi)
    assert got == want
    left = range_join(pdf, "n", rdf, how="left", max_broadcast_rows=max_rows)
    assert left.where(F.col("lo").isNull()).count() == sum(
        1 for n in points if n is None or not any(lo <= n <= hi for lo, hi, _ in ranges))


def test_range_join_plans_as_hash_join_not_nested_loop(spark):
    pdf = spark.range(100).withColumn("n", F.col("id") * 1000)
    rdf = spark.createDataFrame([(0, 5000, "a")], "lo long, hi long, province string")
    plan = plan_text(range_join(pdf, "n", rdf))
    assert "NestedLoop" not in plan and "BroadcastHashJoin" in plan


def test_overlaps_equal_all_pairs_check(spark):
    rnd = random.Random(7)
    rules = {(lo, lo + rnd.randrange(0, 200000), f"p{rnd.randrange(3)}")
             for lo in (rnd.randrange(0, 2**22) for _ in range(80))}
    rules |= {(100, 200, "A"), (200, 300, "B"), (301, 400, "C"), (100, 200, "Z")}
    df = spark.createDataFrame(sorted(rules), "lo long, hi long, province string")
    got = sorted(tuple(r) for r in overlapping_rules(df).collect())
    rl = sorted(rules)
    want = sorted((a[0], a[1], a[2], b[0], b[1], b[2], max(a[0], b[0]), min(a[1], b[1]))
                  for i, a in enumerate(rl) for b in rl[i + 1:] if a[0] <= b[1] and b[0] <= a[1])
    assert got == want
    assert (200, 300, "B", 301, 400, "C", 301, 300) not in got


def test_top_n_breaks_ties_and_limits_before_shuffle(spark):
    df = spark.createDataFrame([("g", "a", 5), ("g", "b", 3), ("g", "d", 3), ("g", "c", 3),
                                ("h", "x", 1)], "g string, item string, cnt long")
    ranked = top_n_per_group(df, ["g"], [F.desc("cnt"), F.asc("item")], 3)
    assert sorted(tuple(r) for r in ranked.collect()) == [
        ("g", "a", 5, 1), ("g", "b", 3, 2), ("g", "c", 3, 3), ("h", "x", 1, 1)]
    assert "WindowGroupLimit" in plan_text(ranked)


def test_top_k_numbers_rows(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") * 7919) % 1000)
    rows = top_k(df, [F.desc("v"), F.asc("id")], 5).select("pos", "v").collect()
    assert [tuple(r) for r in rows] == [(1, 999), (2, 998), (3, 997), (4, 996), (5, 995)]


def test_global_row_number_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randrange(50)) for i in range(2000)]
    df = spark.createDataFrame(data, "id long, v long")
    got = [tuple(r) for r in global_row_number(df, ["v", "id"], "pos", partitions=7)
           .orderBy("pos").select("pos", "id").collect()]
    want = [(k + 1, i) for k, (i, _) in enumerate(sorted(data, key=lambda x: (x[1], x[0])))]
    assert got == want


def test_first_per_key_picks_earliest_then_smallest(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, 9, "0"), (2, 1, None), (2, 1, "z")],
                               "k long, t long, v string")
    out = first_per_key(df, ["k"], ["t", F.col("v").isNull(), "v"], ["t", "v"], count_as="n")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 5, "a", 3), (2, 1, "z", 2)]


def test_ranges_are_cut_into_few_disjoint_blocks(spark):
    rnd = random.Random(4)
    ranges = [(0, 2**32 - 1), (0, 2**33 - 1), (5, 5), (0, 2**16 - 1), (1, 2**24), (2**24 - 1, 3 * 2**24), (2**31, 2**32 - 1)]
    for _ in range(60):
        lo = rnd.randrange(2**34)
        ranges.append((lo, lo + rnd.randrange(2 ** rnd.randrange(1, 34))))
    blocks = {}
    for lo, hi, bits, block in aligned_blocks(spark.createDataFrame(ranges, "lo long, hi long")).collect():
        blocks.setdefault((lo, hi), []).append((block << bits, (block + 1) << bits))
    assert set(blocks) == set(ranges) and len(blocks[0, 2**32 - 1]) == 1
    for (lo, hi), found in blocks.items():
        found.sort()
        assert all(a[1] == b[0] for a, b in zip(found, found[1:]))
        assert found[0][0] <= lo < found[0][0] + 2**16 or found[0][0] == lo
        assert found[0][0] > lo - 2**16 and hi <= found[-1][1] - 1 < hi + 2**16
        assert len(found) <= 2 * 255 * 3


def test_points_are_looked_up_in_intervals_of_all_widths(spark):
    intervals = [(10, 20, "a"), (21, 2**25, "b"), (2**31, 2**32 - 1, "c"), (2**32 + 5, 2**40, "d")]
    points = [None, 0, 10, 20, 21, 70_000, 2**25, 2**25 + 1, 2**31, 2**32 - 1, 2**32, 2**39, 2**40, 2**40 + 1, 20]
    table = spark.createDataFrame(list(enumerate(points)), "id long, n long")
    for most in (None, 10**6):
        got = range_lookup(table, "n", spark.createDataFrame(intervals, "lo long, hi long, name string"), max_broadcast_rows=most)
        assert got.columns == ["id", "n", "name"]
        want = [(i, n, next((name for lo, hi, name in intervals if n is not None and lo <= n <= hi), None)) for i, n in enumerate(points)]
        assert sorted(map(tuple, got.collect())) == want


def test_running_totals_and_next_positions(spark):
    rnd = random.Random(5)
    steps = {(rnd.choice("ab"), rnd.randrange(2**20)): rnd.randrange(-9, 9) for _ in range(500)}
    table = spark.createDataFrame([(*key, value) for key, value in steps.items()], "g string, at long, v long")
    for row in running_totals(table, "at", ["v"], ["g"]).collect():
        assert row.v_total == sum(v for (g, at), v in steps.items() if g == row.g and at <= row.at)
    places = sorted({at for _, at in steps})
    got = dict(with_next(spark.createDataFrame([(at,) for at in places], "at long"), "at", "next").collect())
    assert got == dict(zip(places, [*places[1:], None]))


def test_deeply_nested_rules_resolve_in_one_sweep(spark):
    """20,000 rules around one another within 2**16 addresses, and one over all."""
    rules = [(i, 65_535 - i, f"p{i % 7}") for i in range(20_000)] + [(0, 2**32 - 1, "p0")]
    got = sorted(map(tuple, resolve_rules(spark.createDataFrame(rules, "lo long, hi long, province string")).collect()))
    # Rule 0 names the same province as the one over all, so only from 1 on do several provinces meet.
    assert got == [(0, 0, "matched", "p0"), (1, 65_534, "ambiguous", None), (65_535, 2**32 - 1, "matched", "p0")]


def test_resolved_rules_equal_brute_force(spark):
    rnd = random.Random(6)
    rules = [(lo, lo + rnd.randrange(40), rnd.choice(["x", "y", "z"])) for lo in (rnd.randrange(400) for _ in range(60))]
    found = resolve_rules(spark.createDataFrame(rules, "lo long, hi long, province string")).collect()
    seen = {n: (r.status, r.province) for r in found for n in range(r.lo, r.hi + 1)}
    for n in range(450):
        names = {province for lo, hi, province in rules if lo <= n <= hi}
        assert seen.get(n) == (None if not names else ("matched", *names) if len(names) == 1 else ("ambiguous", None)), n
