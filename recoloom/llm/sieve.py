"""A blocked Bloom filter implemented as a broadcast join, to prefilter rows without shuffling them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
)

# Maximum number of broadcast rows (two longs each), regardless of the number of members.
SLOTS = 2**21
# Beyond this many members, the false positive rate is about 50% or more.
CAPACITY = 32 * SLOTS


class JoinPrefilter:
    """Identifies rows whose ``key_hash``, a well-mixed long, may also occur in ``members``."""

    def __init__(self, members: DataFrame, key_hash: Column):
        slot = pmod(key_hash, lit(SLOTS))
        bit_positions = [
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        ]
        bit_masks = [
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ]
        mask = reduce(lambda acc, x: acc.bitwiseOR(x), bit_masks)
        self.slots = broadcast(
            members.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("set_bits"))
        )
        self.fits = (slot == self.slots["slot"]) & (
            self.slots["set_bits"].bitwiseAND(mask) == mask
        )

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a member's hash, plus some false positives."""
        return rows.join(self.slots, self.fits, "left_semi")

    def cleared(self, rows: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out, the complement of :meth:`suspects`."""
        return rows.join(self.slots, self.fits, "left_anti")
