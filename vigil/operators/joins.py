"""Join helpers for a large fact side against a dimension-sized side.

A side is broadcast only after a measured check of its row count and byte
size; otherwise the join shuffles and adaptive execution splits skewed
partitions (``spark.sql.adaptive.skewJoin.enabled``), so a hot tag holding a
large share of the readings does not end up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 5_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class SideSize:
    rows: int
    bytes: int

    def fits(self, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
        return self.rows <= max_rows and self.bytes <= max_bytes


def measure(df: DataFrame, width: Column) -> SideSize:
    """Count rows and sum an estimate of each row's bytes, in one small job."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return SideSize(int(row["n"] or 0), int(row["b"] or 0))


def text_width(*columns: str) -> Column:
    """Byte estimate of a row from its text columns plus a fixed per-row overhead."""
    total = F.lit(32)
    for c in columns:
        total = total + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    return total


def maybe_broadcast(df: DataFrame, size: SideSize, **limits) -> DataFrame:
    """Broadcast ``df`` when its measured size is within the limits.

    Beyond them the side is hinted to a sort-merge join, so a static size
    estimate cannot broadcast it anyway.
    """
    return F.broadcast(df) if size.fits(**limits) else df.hint("merge")
