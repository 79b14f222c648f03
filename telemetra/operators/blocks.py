"""Ordered blocks: split one long ordered sequence into bounded pieces.

Order-dependent operators (a lag, a running maximum) over a sequence that
one key dominates would otherwise put that key's whole history in one task.
Cutting the order column into contiguous value ranges ("blocks") lets each
block be windowed on its own; a small per-block table then carries what
crosses a block boundary. The result is exact, whatever the block size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

# Rows a block should hold on average over the whole input. A key holding a
# fraction f of all rows puts about f times this many rows in each block.
DEFAULT_ROWS_PER_BLOCK = 1_000_000


# Ranges whose bounds come from quantiles; more blocks than that cut each range evenly.
MOST_RANGES = 256


@dataclass(frozen=True)
class BlockSpec:
    """Cuts an integer order value into ranges, and each of them into ``pieces`` of equal width.

    ``starts`` has the least value of each range, and ``end`` the greatest of all.
    """

    starts: tuple[int, ...]
    end: int
    pieces: int = 1

    @property
    def blocks(self) -> int:
        return len(self.starts) * self.pieces

    def of(self, value: Column) -> Column:
        """The number of a value's block, found by halving the ranges; it never falls as values rise."""
        ends = (*self.starts[1:], self.end + 1)

        def within(low: int, high: int) -> Column:
            if high - low > 1:
                middle = (low + high) // 2
                return F.when(value < self.starts[middle], within(low, middle)).otherwise(within(middle, high))
            width = max(1, math.ceil((ends[low] - self.starts[low]) / self.pieces))
            piece = F.floor((value - F.lit(self.starts[low])) / F.lit(width)).cast("long") if self.pieces > 1 else 0
            return F.lit(low * self.pieces).cast("long") + piece

        return F.when(value.isNotNull(), within(0, len(self.starts)))


def order_value(df: DataFrame, order: str) -> Column:
    """An integer that never falls along column ``order``: a number itself, a
    time in microseconds, and of a struct what its first field gives."""
    value, kind = F.col(order), df.schema[order].dataType
    if isinstance(kind, StructType):
        value, kind = value.getField(kind[0].name), kind[0].dataType
    return F.unix_micros(value) if isinstance(kind, TimestampType) else value


def plan_blocks(df: DataFrame, value: Column, rows: int | None = None,
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                fanout: int = 1) -> BlockSpec:
    """Choose block boundaries so that blocks hold about equally many rows.

    Small aggregates run here, and their single rows are the only thing
    brought to the driver. Bounds are approximate quantiles of ``value``, so a
    stray value far from the others or a gap doesn't crowd the rest into one
    block. ``fanout`` counts output rows per input row (e.g. three metrics per
    oil reading).
    """
    stats = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    if lo is None:
        return BlockSpec((0,), 0)
    blocks = math.ceil((rows if rows is not None else n) * fanout / max(1, rows_per_block))
    ranges = min(blocks, MOST_RANGES)
    if ranges <= 1:
        return BlockSpec((int(lo),), int(hi))
    cuts = df.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 40 * MOST_RANGES)).first()[0]
    return BlockSpec(tuple(sorted({int(lo), *map(int, cuts)})), int(hi), math.ceil(blocks / ranges))
