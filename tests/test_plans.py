"""Physical-plan properties: pruned and pushed-down scans, no Python evaluation, partial aggregates."""

import re
from starling.sources.tables import read_table
from starling.plans import ratings, search


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_sets_are_broadcast(spark, small_tables):
    plan = _plan(search.content_tokens(spark, small_tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_activity_counts_aggregate_partially(spark, small_tables):
    plan = _plan(ratings.user_activity(spark, small_tables))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_quarantine_filter_reads_only_the_raw_columns(spark, small_tables):
    plan = _plan(ratings.ratings_quarantine(spark, small_tables))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schema and all(x == "user_id:string,item_id:string,rating:string,ts:string,src_file:string" for x in schema)
