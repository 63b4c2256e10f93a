"""Figures of a stream that grow with every micro-batch.

Each batch stores its own partial figures by key, and reading merges them. So no
message is late: whatever the order of arrival, the merged figures are the same.
From time to time all earlier batches are folded into one, so that reading stays
cheap.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sinks import files
from vigil.workspace import is_complete


@dataclass
class Partials:
    """Partial figures under ``root``: ``keys`` and, by name, ``figures`` that merge with ``min``, ``max`` or ``sum``.

    Both map a column to its type and, for figures, the merging function. A batch
    that is repeated after a crash replaces its own figures.
    """

    root: str
    name: str
    keys: dict[str, str]
    figures: dict[str, tuple[str, str]]
    fold_every: int = 64

    def _folded(self, upto: int) -> str:
        return os.path.join(self.root, f"{self.name}_folded", f"upto={upto}")

    def add(self, partial: DataFrame, batch_id: int) -> None:
        partial.write.mode("overwrite").parquet(files.batch_path(self.root, self.name, batch_id))
        if (batch_id + 1) % self.fold_every == 0:
            self.read(partial.sparkSession).write.mode("overwrite").parquet(self._folded(batch_id))

    def stored(self, spark: SparkSession) -> DataFrame:
        """All partial figures, from the latest fold and the batches since; a batch that is still being written is left out."""
        columns = ", ".join(f"{name} {kind}" for name, kind in [*self.keys.items(), *((n, kind) for n, (kind, _) in self.figures.items())])
        batches = files.read_batches(spark, f"{columns}, batch_id bigint", self.root, self.name)
        last = batches.agg(F.max("batch_id")).first()[0]
        if last is not None and not is_complete(spark, files.batch_path(self.root, self.name, last)):
            last -= 1
        upto = -1 if last is None else (last + 1) // self.fold_every * self.fold_every - 1
        while upto >= 0 and not is_complete(spark, self._folded(upto)):
            upto -= self.fold_every
        since = batches.where(F.col("batch_id").between(upto + 1, -1 if last is None else last)).drop("batch_id")
        return since if upto < 0 else since.unionByName(spark.read.schema(since.schema).parquet(self._folded(upto)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The figures of each key over all batches."""
        merge = {"min": F.min, "max": F.max, "sum": F.sum}
        return self.stored(spark).groupBy(*self.keys).agg(*[merge[how](name).alias(name) for name, (_, how) in self.figures.items()])
