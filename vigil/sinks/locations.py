"""One folder for each tag on a mounted file system, to which Spark's tasks add their files with Arrow."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def location_name(tag: str | None) -> str:
    """The folder of a tag, named as Spark names the folders of a partitioned table."""
    name = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", tag or "")
    return f"tagName={name or '__HIVE_DEFAULT_PARTITION__'}"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """The successive rows of one tag in each batch, without the tag."""
    for batch in batches:
        tags, rows, start = batch.column("tagName").to_pylist(), batch.drop_columns("tagName"), 0
        for tag, run in groupby(tags):
            length = sum(1 for _ in run)
            yield tag, rows.slice(start, length)
            start += length


def write_locations(alarms: DataFrame, folder: str, write_id: str) -> None:
    """Add one file to each tag's folder on a mounted file system, for rows that are sorted by tag in each partition.

    A repeated task replaces its own files; a file gets its name once it is whole.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{write_id}.parquet"
        for tag, runs in groupby(_runs(batches), key=lambda run: run[0]):
            location = os.path.join(folder, location_name(tag))
            os.makedirs(location, exist_ok=True)
            unfinished = os.path.join(location, f".{name}.{task.taskAttemptId()}")
            _, rows = next(runs)
            with pq.ParquetWriter(unfinished, rows.schema, store_schema=False) as file:
                file.write_batch(rows)
                for _, rows in runs:
                    file.write_batch(rows)
            os.replace(unfinished, os.path.join(location, name))
        yield from ()

    alarms.mapInArrow(write, "tagName string").write.format("noop").mode("overwrite").save()
