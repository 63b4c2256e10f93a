import os
import tempfile

from vigil.__main__ import jobs, main


def test_every_job_takes_a_session_and_a_tables_folder():
    found = jobs()
    assert len(found) == 56
    assert {"alarm_job", "evaluate_rules", "rule_history", "consumer_lag"} <= set(found)


def test_runs_a_job_and_writes_its_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="vigil-cli-"), "coverage")
    main(["rule_coverage", sf0001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["tagName", "readings", "status"]
    assert written.count() > 0
