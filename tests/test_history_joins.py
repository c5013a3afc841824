"""Tests for the join strategy used to merge updates when cleaning the match history."""

from matchlytics.jobs import clean
from matchlytics.sources.tables import load_table


def test_history_merge_uses_shuffled_hash_join(
    spark, awkward_dir, store, configure, monkeypatch
):
    materialize, plans = clean.materialize, []

    def capture_plan(merged):
        merged.toArrow()
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return materialize(merged)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(clean, "materialize", capture_plan)
    tables = (
        load_table(spark, awkward_dir, name)
        for name in ("raw_matches", "result_updates")
    )
    clean.publish_clean_history(*tables, store)
    final_plan = plans[0].partition("Initial Plan")[0]
    assert "ShuffledHashJoin" in final_plan and "SortMergeJoin" not in final_plan
    assert (
        spark.conf.get("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", None)
        is None
    )
