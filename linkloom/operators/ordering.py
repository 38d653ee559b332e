"""Row numbering, ranking and top-k selection that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.skew import HotKeys, broadcast_rows
from linkloom.runtime.scratch import materialize, snapshot

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def rank_order(key: str, value: str = "rank") -> list[Column]:
    """Return sort expressions for ``value`` descending, with ``key`` as the tiebreaker.

    Values are rounded to six decimals, with an epsilon to avoid exact halves, so that the result
    does not depend on floating-point summation order.
    """
    return [F.round(F.col(value) + 1e-11, 6).desc(), F.col(key).asc()]


def _sort_with_sequence_id(df: DataFrame, order: Order, by: Sequence[str]) -> DataFrame:
    return df.orderBy(*by, *order).withColumn("_seq", F.monotonically_increasing_id())


def _number_sorted_rows(
    sorted_df: DataFrame, name: str, by: Sequence[str], start: int
) -> tuple[DataFrame, bool]:
    """Number sorted rows with stable partitioning; return them and whether their order is preserved.

    Rows are counted per partition, and only those counts are accumulated to get each partition's offset.
    """
    spark = sorted_df.sparkSession
    with_partition_id = sorted_df.withColumn("_part", F.shiftright("_seq", _ROW_BITS))
    partition_stats = with_partition_id.groupBy(*by, "_part").agg(
        F.count("*").alias("_rows"), F.max("_seq").alias("_last")
    )
    if by:
        running_total = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_part"))
        stored = snapshot(
            partition_stats.select(
                *by, "_part", (running_total - F.col("_last")).alias("_shift")
            )
        )
        offsets = stored.df
        can_broadcast = stored.rows <= broadcast_rows(spark)
    else:
        # Safe to collect: one row per partition.
        counts = partition_stats.toArrow().sort_by("_part")
        offset = pc.subtract(pc.cumulative_sum(counts["_rows"]), counts["_last"])
        offsets = spark.createDataFrame(
            pa.table({"_part": counts["_part"], "_shift": offset})
        )
        can_broadcast = True
    joined = with_partition_id.join(
        F.broadcast(offsets) if can_broadcast else offsets, [*by, "_part"]
    )
    return (
        joined.select(
            *sorted_df.columns[:-1],
            (F.col("_seq") + F.col("_shift") + (start - 1)).alias(name),
        ),
        can_broadcast,
    )


def number_rows(
    df: DataFrame, order: Order, name: str, by: Sequence[str] = (), start: int = 0
) -> DataFrame:
    """Number the rows of each ``by`` group consecutively from ``start``; ``order`` must be a total order.

    Every row is shuffled once. Groups that fit in one task use a window function. Hot groups, or all
    rows if ``by`` is empty, are spread across partitions by a distributed sort.
    """
    if not by:
        return _number_sorted_rows(
            materialize(_sort_with_sequence_id(df, order, by)), name, by, start
        )[0]
    hot_keys = HotKeys.find(df, by).table
    unskewed_df = (
        df
        if hot_keys is None
        else df.join(F.broadcast(hot_keys), list(by), "anti").select(df.columns)
    )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast(
        "long"
    ) + (start - 1)
    numbered = materialize(unskewed_df.withColumn(name, row_number))
    if hot_keys is None:
        return numbered
    skewed_df = materialize(
        _sort_with_sequence_id(
            df.join(F.broadcast(hot_keys), list(by), "semi"), order, by
        )
    )
    return numbered.unionByName(_number_sorted_rows(skewed_df, name, by, start)[0])


@contextmanager
def sorted_and_numbered(
    df: DataFrame, order: Order, name: str, by: Sequence[str] = (), start: int = 0
) -> Iterator[DataFrame]:
    """Yield sorted rows numbered as in :func:`number_rows`, cached so that multiple outputs reuse one sort."""
    sorted_df = _sort_with_sequence_id(df, order, by).persist()
    try:
        numbered, is_sorted = _number_sorted_rows(sorted_df, name, by, start)
        yield numbered if is_sorted else numbered.orderBy(*by, name)
    finally:
        sorted_df.unpersist()


def with_rank_positions(
    ranks: DataFrame, key: str = "id", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based position by descending ``rank`` within each ``by`` group."""
    return number_rows(ranks, rank_order(key), "place", by, start=1)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column ``name``.

    Up to its window group limit threshold, Spark trims each group to ``k`` rows per task before the
    shuffle, which keeps hot groups small. Larger values of ``k`` fall back to a distributed sort.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        numbered = number_rows(df, order, name, by, start=1)
    return numbered.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def first_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, by, order, 1, "_first").drop("_first")


def top_ranked(ranks: DataFrame, k: int | None = None, key: str = "id") -> DataFrame:
    """Return the ``k`` highest-ranked rows (all rows if ``k`` is None), sorted and with their ``place``."""
    top_ranks = (
        ranks if k is None else materialize(ranks.orderBy(*rank_order(key)).limit(k))
    )
    return with_rank_positions(top_ranks, key).orderBy("place")
