"""Alarm documents written in bulk to a document store of the caller's choice."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from typing import Protocol

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row

from vigil.sinks.files import ALARM_DATA, spread_hot_tags

# The writer runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCUMENTS_PER_CALL = 10_000


class DocumentStoreClient(Protocol):
    """What is asked of a store."""

    def insert_many(self, database: str, collection: str, documents: list[dict], call: str) -> None:
        """Add ``documents`` to a collection. After a failure, the same call comes again with the same ``call`` and documents."""

    def close(self) -> None:
        """Called when a task has written its documents."""


def bulk_alarm_writer(
    connect: Callable[[], DocumentStoreClient], database: str = ALARM_DATA, per_call: int = DOCUMENTS_PER_CALL, partitions: int | None = None
) -> Callable[[DataFrame, int], None]:
    """An alarm writer for the service that inserts each batch's documents in bulk.

    A tag's documents go to the collection named exactly like it: one call for each
    tag and task, or more where it has over ``per_call`` documents. Tasks write
    directly, so nothing passes through the driver. A hot tag is spread over tasks.
    Documents reach a task in a fixed order, so a batch or task that is repeated after
    a failure makes the same calls; a store that skips known ones keeps each document
    once, any other at least once.
    """

    def write(alarms: DataFrame, batch_id: int) -> None:
        def insert(rows: Iterator[Row]) -> None:
            client, number = None, 0
            for tag, documents in groupby(rows, key=lambda row: row["tagName"]):
                for some in batched(documents, per_call):
                    client = client or connect()
                    call = f"{batch_id}-{TaskContext.get().partitionId()}-{number}"
                    client.insert_many(database, tag, [row.asDict() for row in some], call)
                    number += 1
            if client:
                client.close()

        n = partitions or int(alarms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        placed = spread_hot_tags(alarms.select("tagName", "rule", "dataTime", "value"), n)
        placed.sortWithinPartitions("tagName", "dataTime", "value", "rule").foreachPartition(insert)

    return write
