"""Physical plan properties that matter at scale."""

from vigil.plans import batch


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    plan = final_plan(batch.decode_readings(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,plant.readings.v1)]" in plan
    assert "msg_key" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_rule_prefix_reaches_the_scan(spark, sf001):
    plan = final_plan(batch.load_rules(spark, sf001))
    assert "StringStartsWith(key,rule:)" in plan


def test_evaluation_is_one_compiled_broadcast_join_without_python_on_readings(spark, sf001):
    plan = final_plan(batch.evaluate_rules(spark, sf001))
    join_lines = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "Final Plan" not in line]
    assert any(line.strip().startswith("+- *(") or "*(" in line for line in join_lines)
    readings_side = plan.split("BroadcastQueryStage")[0]
    assert "ArrowEvalPython" not in readings_side
    assert "Exchange hashpartitioning" not in readings_side


def test_reports_combine_before_the_shuffle(spark, sf001):
    plan = final_plan(batch.tag_output_counts(spark, sf001))
    assert "partial_count" in plan
