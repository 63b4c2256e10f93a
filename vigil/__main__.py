"""Run one job over a folder of tables and write its result.

    python -m vigil JOB TABLES_DIR OUTPUT [--format parquet|json|csv] [--root FOLDER]
        [--broker HOST:PORT [--topic NAME] [--start earliest|latest] [--every INTERVAL]]

For example ``spark-submit --py-files vigil.zip run_vigil.py alarm_backfill
/data/plant /data/out/alarms``, where ``run_vigil.py`` calls :func:`main`.
With ``--broker``, ``alarm_job`` and ``alarm_job_keyed`` read the topic from Kafka,
once or, with ``--every "10 seconds"``, until they are stopped.
The session comes from the environment (``spark-submit`` settings or Spark
defaults); ``spark.checkpoint.dir`` must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from vigil import TOPIC
from vigil.plans import analysis, batch, monitoring, streams
from vigil.sources import topic


def jobs() -> dict:
    """Every public job of the plans, by name."""
    found = {}
    for module in (batch, streams, analysis, monitoring):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and [p.name for p in params[:2]] == ["spark", "tables_dir"]
                and all(p.default is not inspect.Parameter.empty for p in params[2:])
                and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="vigil", description="Run one alarm-service job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding the service's Parquet tables")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--root", help="folder where the job keeps its progress and side outputs; name it again to continue")
    parser.add_argument("--broker", help="Kafka broker to read the topic from, instead of its export")
    parser.add_argument("--topic", default=TOPIC)
    parser.add_argument("--start", default="latest", choices=["earliest", "latest"], help="where a first run starts on Kafka")
    parser.add_argument("--every", help='go on reading from Kafka at this interval, such as "10 seconds"')
    args = parser.parse_args(argv)
    takes = inspect.signature(available[args.job]).parameters
    if args.root and "root" not in takes:
        parser.error(f"{args.job} keeps nothing, so it takes no --root")
    if args.broker and "messages" not in takes:
        parser.error(f"{args.job} does not read from Kafka, so it takes no --broker")
    options = {"root": args.root} if args.root else {}
    spark = SparkSession.builder.appName(f"vigil-{args.job}").getOrCreate()
    if args.broker:
        options["messages"] = topic.kafka_stream(spark, args.broker, args.topic, args.start)
        options["trigger"] = {"processingTime": args.every} if args.every else None
    available[args.job](spark, args.tables_dir, **options).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
