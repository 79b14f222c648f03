"""A filter of bounded size for what is frequent, however much that is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for each name, and the most that it may have.
BITS_EACH, MOST_BITS = 16, 1 << 28


class Frequent:
    """A Bloom filter over the 64-bit digests in column ``name``, sent to all tasks.

    It lets all of them pass, and few others while they are not too many.
    Beyond its size limit it lets more pass, so users must count exactly what
    passed; it saves work but decides nothing.
    """

    def __init__(self, names: DataFrame) -> None:
        count = names.count()
        self.any = count > 0
        self.bits = min(MOST_BITS, max(1 << 16, 1 << (BITS_EACH * count).bit_length()))
        places = F.explode(F.array(*(F.shiftrightunsigned("name", by).bitwiseAND(self.bits - 1) for by in (0, 32))))
        cells = names.select(places.alias("place")).groupBy(F.shiftright("place", 6).alias("cell")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")).toArrow()
        field = np.zeros(self.bits >> 6, np.int64)
        field[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self.field = names.sparkSession.sparkContext.broadcast(field.view(np.uint64))

    def passes(self, names: np.ndarray) -> np.ndarray:
        field, found = self.field.value, np.ones(len(names), bool)
        for by in (0, 32):
            place = (names >> np.uint64(by)) & np.uint64(self.bits - 1)
            found &= (field[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        return found
