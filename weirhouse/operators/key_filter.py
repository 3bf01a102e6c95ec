"""A size-bounded Bloom filter for prefiltering rows before a shuffle join."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    floor,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
)

from weirhouse.sources.tables import create_local_dataframe

# Each probe reads its position from the 64-bit hash, starting at one of these bit offsets.
PROBE_SHIFTS = (0, 18, 36)
MAX_BITS = 1 << 27
# Sufficient when a false positive rate of a few percent is acceptable.
MIN_BITS_PER_KEY = 8

_BITS_PER_KEY = 64
# The size of a bitmap returned by Spark's bitmap_construct_agg.
_PAGE_BITS = 1 << 15


class KeyFilter(NamedTuple):
    """A Bloom filter capped at 16 MiB. More keys raise the false positive rate but never cause false negatives."""

    bits: bytes

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_hash: Column,
        num_keys: int,
        bits_per_key: int = _BITS_PER_KEY,
    ) -> "KeyFilter":
        """Build a filter from the 64-bit ``key_hash`` of each row, sized for about ``num_keys`` keys."""
        num_bits = min(
            MAX_BITS, max(_PAGE_BITS, 1 << (num_keys * bits_per_key).bit_length())
        )
        positions = df.select(
            explode(array(*_bit_positions(key_hash, num_bits))).alias("position")
        )
        bitmap = bitmap_construct_agg(col("position") % _PAGE_BITS)
        pages = dict(
            positions.groupBy(floor(col("position") / _PAGE_BITS)).agg(bitmap).collect()
        )
        return cls(
            b"".join(
                pages.get(page, bytes(_PAGE_BITS // 8))
                for page in range(num_bits // _PAGE_BITS)
            )
        )

    def might_hold(self, spark: SparkSession, key_hash: Column) -> Column:
        """Return a predicate that is false only if ``key_hash`` is definitely not in the filter."""
        # Use a scalar subquery to keep the bitmap out of the query plan string.
        bits = create_local_dataframe(spark, [(self.bits,)], "bits binary").scalar()
        all_bits_set = lit(True)
        for position in _bit_positions(key_hash, 8 * len(self.bits)):
            byte = substring(bits, (shiftright(position, 3) + 1).cast("int"), 1)
            all_bits_set &= (
                getbit(
                    conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
                )
                == 1
            )
        return all_bits_set


def _bit_positions(key_hash: Column, num_bits: int) -> list[Column]:
    return [
        shiftrightunsigned(key_hash, shift).bitwiseAND(num_bits - 1)
        for shift in PROBE_SHIFTS
    ]
