"""Ranks and running sums that never send a whole key to one task.

A plain ``row_number().over(Window.partitionBy(k))`` sorts all rows of a
key in one task, so a key holding a third of the data becomes a third of
the job on one core.  These helpers split each key into ordered *buckets*
-- a coarse key that sorts the same way as the full order, such as the day
of a timestamp or a range of arrival numbers -- count or sum each bucket
with map-side partial aggregation, turn the (small) per-bucket table into
offsets, and finish inside each (key, bucket).  The result equals the plain
window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_offsets(totals: DataFrame, partition: list[str], value: str) -> DataFrame:
    before = (Window.partitionBy(*partition) if partition else Window).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (totals.withColumn("_offset", F.coalesce(F.sum(value).over(before), F.lit(0)))
            .drop(value))


def bucketed_row_number(df: DataFrame, partition: list[str], order: list[Column],
                        bucket: Column, name: str = "rank") -> DataFrame:
    """``row_number()`` over ``partition`` ordered by ``order``, from 1.

    ``bucket`` must be non-null and ascend with ``order``: every row of a
    lower bucket comes before every row of a higher one.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _bucket_offsets(counts, partition, "_n")
    inner = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    return (tagged.join(offsets, [*partition, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.row_number().over(inner)).cast("int"))
            .drop("_bucket", "_offset"))


def bucketed_running_sum(df: DataFrame, partition: list[str], order: list[Column],
                         bucket: Column, value: Column, name: str) -> DataFrame:
    """Inclusive running sum of ``value`` per ``partition`` in ``order``."""
    tagged = df.withColumn("_bucket", bucket).withColumn("_v", value)
    totals = tagged.groupBy(*partition, "_bucket").agg(F.sum("_v").alias("_t"))
    offsets = _bucket_offsets(totals, partition, "_t")
    inner = (Window.partitionBy(*partition, "_bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0))
    return (tagged.join(offsets, [*partition, "_bucket"])
            .withColumn(name, F.col("_offset") + F.sum("_v").over(inner))
            .drop("_bucket", "_offset", "_v"))


def epoch_day_desc(ts: Column) -> Column:
    """A bucket for ``ts`` descending with nulls first: nulls, then newest days."""
    return F.coalesce(-F.unix_date(F.to_date(ts)), F.lit(-(2 ** 31)))


def epoch_day_desc_nulls_last(ts: Column) -> Column:
    """A bucket for ``ts`` descending with nulls last."""
    return F.coalesce(-F.unix_date(F.to_date(ts)), F.lit(2 ** 31 - 1))


def id_range(id_col: Column, width: int = 1 << 16) -> Column:
    """A bucket for ascending ids."""
    return F.floor(id_col / width)


def id_range_desc(id_col: Column, width: int = 1 << 16) -> Column:
    """A bucket for descending ids."""
    return -F.floor(id_col / width)


def time_desc_nulls_first_bucket(ts: Column, id_col: Column, width: int = 1 << 16) -> Column:
    """Bucket for the order ``ts DESC NULLS FIRST, id ASC``.

    Days are split by minute, and rows without a time by id range, so neither a
    busy day nor a large group of undelivered orders lands in one bucket.
    """
    return F.struct(epoch_day_desc(ts).alias("day"), F.coalesce(-60 * F.hour(ts) - F.minute(ts), F.lit(0)).alias("minute"),
                    F.when(ts.isNull(), F.floor(id_col / width)).otherwise(F.lit(0)).alias("ids"))
