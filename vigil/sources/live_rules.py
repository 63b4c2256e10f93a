"""Rules read from a live key-value store through a client of the caller's choice.

The store appears as a Spark data source: its keys are split into ranges, and each
task asks the client for one range, so a large store is read by many tasks.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vigil.functions.codecs import RULE_KEY_PREFIX

# The reader runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RuleStoreClient(Protocol):
    """What is asked of a store. Keys are compared by code point."""

    def split_keys(self, start: str, end: str, parts: int) -> list[str]:
        """Some keys that cut those from ``start`` to before ``end`` into about equal parts; none if they are few."""

    def entries(self, start: str, end: str) -> Iterable[tuple[str, str]]:
        """Key and value of all entries from ``start`` to before ``end``."""


@dataclass
class KeyRange(InputPartition):
    start: str
    end: str


@dataclass
class KeyRangeReader(DataSourceReader):
    connect: Callable[[], RuleStoreClient]
    start: str
    end: str
    parts: int

    def partitions(self) -> list[KeyRange]:
        splits = sorted(set(self.connect().split_keys(self.start, self.end, self.parts)) - {self.start, self.end})
        bounds = [self.start, *splits, self.end]
        return [KeyRange(a, b) for a, b in zip(bounds, bounds[1:])]

    def read(self, partition: KeyRange) -> Iterator[tuple[str, str]]:
        yield from self.connect().entries(partition.start, partition.end)


def live_rule_store(
    spark: SparkSession, connect: Callable[[], RuleStoreClient], prefix: str = RULE_KEY_PREFIX, parts: int | None = None
) -> Callable[[], DataFrame]:
    """A function that reads the store's entries under ``prefix`` anew at each call, as ``key`` and ``value``.

    ``connect`` opens a client; it is called in Spark's workers, once for each of
    about ``parts`` ranges of keys. Pass the result to the service's ``CurrentRules``.
    """
    source = f"rule_store_{uuid.uuid4().hex}"
    reader = KeyRangeReader(connect, prefix, prefix[:-1] + chr(ord(prefix[-1]) + 1), parts or spark.sparkContext.defaultParallelism)

    class LiveRuleStore(DataSource):
        @classmethod
        def name(cls) -> str:
            return source

        def schema(self) -> str:
            return "key string, value string"

        def reader(self, schema) -> DataSourceReader:
            return reader

    spark.dataSource.register(LiveRuleStore)
    return lambda: spark.read.format(source).load()
