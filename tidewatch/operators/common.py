"""Small shared building blocks: guarded broadcasts, time keys and bucketed frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 100_000

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast `df` only after checking its row count; larger inputs keep a shuffle join."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def with_window_buckets(df: DataFrame, micros_col: str, width: int | Column, bucket_col: str = "_bucket",
                        owner_col: str = "_owner", length: int | None = None) -> DataFrame:
    """Copy each timed row into its own time bucket and, as context, into the next one if a frame there can reach it.

    A trailing frame of at most `width` microseconds then lies inside one
    (key, bucket) partition, so a busy key is split into many bounded window
    partitions instead of one task holding its whole history. Rows with a
    NULL time keep a single copy in a NULL bucket. Keep rows with `owner_col`
    after the window to return to one row per input row. A width given as a
    column must be positive and the same within a window partition. Buckets are
    as long as the frame, or `length` microseconds: longer buckets hold more
    rows and need fewer copies.
    """
    if isinstance(width, int) and width <= 0:
        raise ValueError("window width must be positive")
    us = F.col(micros_col)
    own = F.floor(us / F.lit(length or width))
    only_own = F.array(F.struct(own.alias("b"), F.lit(True).alias("o")))
    copies = F.when(
        us.isNull(),
        F.array(F.struct(F.lit(None).cast("long").alias("b"), F.lit(True).alias("o"))),
    )
    if length:
        copies = copies.when(us < (own + 1) * F.lit(length) - width, only_own)
    copies = copies.otherwise(F.concat(only_own, F.array(F.struct((own + 1).alias("b"), F.lit(False).alias("o")))))
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn(bucket_col, F.col("_copy.b"))
        .withColumn(owner_col, F.col("_copy.o"))
        .drop("_copy")
    )


def with_frame_turns(df: DataFrame, micros_col: str, width: int | Column) -> DataFrame:
    """Bucketed rows with `_turn`: when a row enters the frame or, for a context copy, when it has left it.

    Trailing frames then need running totals only, so their cost grows with
    the rows of a bucket and not with the rows of each frame.
    """
    us = F.col(micros_col)
    return with_window_buckets(df, micros_col, width).withColumn("_turn", F.when(F.col("_owner"), us).otherwise(us + width + 1))


def trailing_sum(value: Column, *keys: str) -> Column:
    """Sum of `value`, never NULL in a row, over the trailing frame [t - width, t] of rows from `with_frame_turns`.

    The context starts inside the frame as a whole, and each of its rows is
    taken off at its turn.
    """
    ordered = Window.partitionBy(*keys, "_bucket").orderBy("_turn")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nothing = value - value
    return F.sum(F.when(F.col("_owner"), nothing).otherwise(value)).over(whole) + F.sum(
        F.when(F.col("_owner"), value).otherwise(-value)).over(so_far)


def earlier_min(value: Column, *keys: str) -> Column:
    """Smallest non-NULL `value` over the frame [t - width, t) of rows from `with_frame_turns`."""
    rows = Window.partitionBy(*keys, "_bucket")
    entered = rows.orderBy("_turn").rangeBetween(Window.unboundedPreceding, -1)
    not_left = rows.orderBy(F.desc("_turn")).rangeBetween(Window.unboundedPreceding, -1)
    return F.least(F.min(F.when(F.col("_owner"), value)).over(entered), F.min(F.when(~F.col("_owner"), value)).over(not_left))
