"""Sets of log indexes as bitmaps: one bit per index, 32,768 indexes a row.

Log indexes are dense, so a set of them takes about an eighth of a byte per
index.  Tasks build the bitmaps of their own rows first, and only those
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def index_bitmaps(rows: DataFrame, id_col: str = "dpRequestId") -> DataFrame:
    """(bucket, bits) of the distinct values of ``id_col``; nulls are left out."""
    known = rows.select(F.col(id_col).alias("i")).filter("i is not null")
    return known.groupBy(F.bitmap_bucket_number("i").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("i")).alias("bits"))


def with_membership(rows: DataFrame, bitmaps: DataFrame, out_col: str, id_col: str = "dpRequestId") -> DataFrame:
    """``rows`` with a boolean ``out_col``: whether the bitmaps hold the row's index."""
    held = bitmaps.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    joined = rows.withColumn("_bucket", F.bitmap_bucket_number(id_col)).join(held, "_bucket", "left")
    return joined.withColumn(out_col, F.coalesce(_bit("_bits", F.bitmap_bit_position(id_col)), F.lit(False))).drop("_bucket", "_bits")


def _bit(bits: str, position: Column) -> Column:
    byte = F.substring(F.col(bits), (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(position, F.lit(8)).cast("int")) == 1
