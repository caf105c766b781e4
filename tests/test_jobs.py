"""Jobs whose results are lists or estimates, on small rows with known answers or against exact counts."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quarry.plans import access, visits
from quarry.plans.rules import resolve_rules
from tests.conftest import rows_of

PAGES = ["java/ann", "java/ann", "java/bob", "java/cid", "java/cid", "php/ann", "java/dee"]


@pytest.fixture(scope="module")
def visit_tables(spark, scratch):
    """Seven visits, one of them sent twice, and a URL that cannot be parsed."""
    at = dt.datetime(2026, 3, 2, 10)
    urls = ["http://{}.learnhub.test/{}".format(*page.split("/")) for page in PAGES]
    rows = [(i, at, url) for i, url in enumerate([*urls, "no url"])] + [(0, at, urls[0])]
    spark.createDataFrame(rows, "visit_id long, ts timestamp, url string").write.parquet(f"{scratch}/few/visit_log.parquet")
    return f"{scratch}/few"


def test_teachers_gathered_per_subject(spark, visit_tables):
    members = (("ann", 2), ("cid", 2), ("bob", 1), ("dee", 1))
    assert rows_of(visits.subject_teacher_groups(spark, visit_tables)) == [
        ("java", members, 4, 6), ("php", (("ann", 1),), 1, 1)]
    assert rows_of(visits.top3_teachers_nested(spark, visit_tables)) == [
        ("java", members[:3]), ("php", (("ann", 1),))]
    assert rows_of(visits.subjects_per_teacher(spark, visit_tables)) == [
        ("ann", ("java", "php"), 2, 3), ("bob", ("java",), 1, 1), ("cid", ("java",), 1, 2), ("dee", ("java",), 1, 1)]


def test_preview_is_bounded(spark, visit_tables, sf001):
    assert visits.preview_visits(spark, visit_tables).count() == 9
    assert visits.preview_visits(spark, sf001).count() == 20


def test_estimated_clients_are_near_exact_counts(spark, sf001):
    exact = {r.province: r for r in access.distinct_clients_per_province(spark, sf001).collect()}
    found = access.approx_distinct_clients_per_province(spark, sf001).collect()
    assert len(found) == len(exact)
    for row in found:
        assert row.est == pytest.approx(exact[row.province].clients, rel=0.05)
        assert row.requests == exact[row.province].requests


def test_rules_resolve_to_what_each_address_sees(spark):
    edge = 1 << 16
    rules = [(10, 99, "North"), (20, 30, "South"), (25, 40, "North"), (100, 120, "North"), (90, 3 * edge, "West"),
             (edge - 5, edge + 5, "West"), (2 * edge, 2 * edge, "East"), (3 * edge + 1, 3 * edge + 9, "West")]
    found = resolve_rules(spark.createDataFrame(rules, "lo long, hi long, province string")).collect()
    seen = {n: (r.status, r.province) for r in found for n in range(r.lo, r.hi + 1)}
    assert len(seen) == sum(r.hi - r.lo + 1 for r in found)
    for n in range(3 * edge + 20):
        names = {province for lo, hi, province in rules if lo <= n <= hi}
        assert seen.get(n) == (None if not names else ("matched", *names) if len(names) == 1 else ("ambiguous", None)), n
    ordered = sorted(found, key=lambda r: r.lo)
    assert not [a for a, b in zip(ordered, ordered[1:]) if a.hi + 1 == b.lo and a[2:] == b[2:]]
