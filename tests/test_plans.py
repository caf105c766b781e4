"""Physical plans of the table jobs: scans pruned, no Python in the JVM jobs, lookups
planned as hash joins."""

from __future__ import annotations

from quarry.plans import access, access_sql, visits


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visit_counts_read_only_needed_columns_and_stay_in_jvm(spark, sf001):
    plan = plan_text(visits.pair_counts(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<visit_id:bigint,ts:timestamp,url:string>" in plan


def test_range_lookup_is_a_broadcast_hash_join(spark, sf001):
    plan = plan_text(access.range_lookup_requests(spark, sf001))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    assert "Python" not in plan


def test_sql_range_join_has_an_equi_key(spark, sf001):
    plan = plan_text(access_sql.province_requests_sql_join(spark, sf001))
    assert "NestedLoop" not in plan and "Python" not in plan


def test_sql_lookup_function_plans_as_joins(spark, sf001):
    access_sql.register_request_views(spark, sf001)
    access_sql.register_lookup_functions(spark, sf001)
    plan = plan_text(spark.sql(access_sql.PROVINCE_COUNTS_BY_LOOKUP))
    assert "NestedLoop" not in plan and "Python" not in plan
    assert plan.count("HashJoin") + plan.count("SortMergeJoin") == 1


def test_listed_subjects_filter_before_the_shuffle(spark, sf001):
    plan = plan_text(visits.top2_teachers_listed_subjects(spark, sf001))
    assert "bigdata" in plan[plan.rindex("Exchange"):]  # plans are printed from the result down to the scan
