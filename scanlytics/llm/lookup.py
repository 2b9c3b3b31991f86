"""Finding the few rows of a large table that a list of ids names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 23
_PART = 1 << 15


def bits_set(numbers: DataFrame) -> np.ndarray:
    """A table of bits, of fixed size however many numbers there are, set at those in the only column of ``numbers``."""
    place = F.pmod(F.col(numbers.columns[0]).cast("long"), F.lit(_BITS)) + 1
    parts = numbers.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(_BITS, bool)
    for part, own in parts.collect():
        bits[(part - 1) * _PART :][:_PART] = np.unpackbits(np.frombuffer(bytes(own), np.uint8), bitorder="little")
    return np.packbits(bits)


def may_hold(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number's bit is set: true for all that the table was made of, and for a few others."""
    at = numbers.astype(np.int64) & (_BITS - 1)
    return (bits[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)


def rows_named(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is in the only column of ``ids``.

    A table of bits first drops most rows where they are read, so that only what may be
    asked for is shuffled for the exact join.
    """
    name = ids.columns[0]
    asked = bits_set(ids.select(F.xxhash64(name)))

    def may_be_asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(["_place"]).filter(pa.array(may_hold(asked, batch["_place"].to_numpy())))

    likely = rows.withColumn("_place", F.xxhash64(key)).mapInArrow(may_be_asked, rows.schema)
    return likely.join(ids.distinct().withColumnRenamed(name, key), key, "left_semi").select(rows.columns)
