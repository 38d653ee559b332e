"""Salted joins for skewed data, where a few keys (such as home pages in a web graph) hold many of the rows.

The rows of a hot key are spread across salt buckets, and the matching rows on the other side are
replicated to every bucket. No rows are lost, and the result matches an unsalted join. The salt is a
hash of the row content and partition ID rather than a random value, so task retries are deterministic.
Duplicate rows within a partition therefore get the same salt; pre-aggregate them if there may be many.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.runtime.scratch import Snapshot
from linkloom.runtime.session import get_shuffle_partitions

HOT_KEY_ROWS = "spark.linkloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
BROADCAST_ROWS = "spark.linkloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000

# Rows sampled per salt bucket when estimating key counts, enough for an error of a few percent.
_SAMPLES_PER_SLICE = 1_000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is salted."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS, str(DEFAULT_BROADCAST_ROWS)))


def approx_max_key_count(*keys: str) -> Column:
    """Build a sketch aggregate estimating the most frequent key's row count, with error under 2% of all rows."""
    top_key = F.call_function("approx_top_k", F.xxhash64(*keys), F.lit(1), F.lit(128))
    return F.coalesce(F.get(top_key, 0)["count"], F.lit(0))


def _as_dataframe(data: DataFrame | Snapshot) -> DataFrame:
    return data.df if isinstance(data, Snapshot) else data


def _is_too_small_for_skew(data: DataFrame | Snapshot) -> bool:
    return isinstance(data, Snapshot) and data.rows <= hot_key_rows(
        data.df.sparkSession
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets for each.

    ``table`` holds the most frequent keys, capped at twice the partition count. The cap makes it
    safe to broadcast, and any key it excludes fills less than half of an average partition.
    """

    keys: Sequence[str]
    table: DataFrame | None = None

    @classmethod
    def find(
        cls,
        data: DataFrame | Snapshot,
        keys: Sequence[str],
        partitions: int | None = None,
    ) -> HotKeys:
        """Detect hot keys by sampling the key columns of ``data`` in a single pass."""
        if _is_too_small_for_skew(data):
            return cls(keys)
        df = _as_dataframe(data)
        spark = df.sparkSession
        threshold = hot_key_rows(spark)
        partitions = partitions or get_shuffle_partitions(spark)
        fraction = min(1.0, _SAMPLES_PER_SLICE / threshold)
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        top_keys = (
            counts.filter(F.col("count") > threshold * fraction)
            .orderBy(F.desc("count"))
            .limit(2 * partitions)
        )
        num_buckets = F.least(
            F.ceil(F.col("count") / (threshold * fraction)), F.lit(4 * partitions)
        ).cast("int")
        hot_keys = top_keys.select(*keys, num_buckets.alias("_slices")).toArrow()
        return cls(keys, spark.createDataFrame(hot_keys) if hot_keys.num_rows else None)

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the salt column if there are hot keys."""
        return [*self.keys] if self.table is None else [*self.keys, "_slice"]

    def named(self, *keys: str) -> HotKeys:
        """Return a copy with the key columns renamed."""
        return HotKeys(
            keys, None if self.table is None else self.table.toDF(*keys, "_slices")
        )

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(
            F.broadcast(self.table), list(self.keys), "left"
        ).fillna(1, "_slices")
        return with_bucket_counts.withColumn("_slice", salt).drop("_slices")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if self.table is None:
            return df
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        return self._with_slice(df, F.pmod(row_hash, F.col("_slices")).cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if self.table is None:
            return df
        return self._with_slice(
            df, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )

    def join(
        self, skewed: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join, where ``skewed`` is the side with the hot keys."""
        return (
            self.scatter(skewed)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop("_slice")
        )


def salted_join(
    skewed: DataFrame | Snapshot,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed`` to a table with few rows per key, salting any hot keys. Reads ``skewed`` twice."""
    return HotKeys.find(skewed, keys).join(_as_dataframe(skewed), lookup, how)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    num_rows: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow lookup table of ``num_rows`` rows, broadcasting if small and salting otherwise."""
    if num_rows <= broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def two_sided_salted_join(
    left: DataFrame | Snapshot, right: DataFrame | Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Inner join two possibly skewed inputs, pairing every left and right salt bucket of each key."""
    hot_left = HotKeys.find(left, keys)
    hot_right = HotKeys.find(right, keys)
    left_df = hot_left.scatter(_as_dataframe(left)).withColumnRenamed("_slice", "_tile")
    right_df = hot_left.replicate(_as_dataframe(right)).withColumnRenamed(
        "_slice", "_tile"
    )
    join_keys = (
        hot_right.join_keys
        if hot_left.table is None
        else [*hot_right.join_keys, "_tile"]
    )
    return (
        hot_right.replicate(left_df)
        .join(hot_right.scatter(right_df), join_keys)
        .drop("_tile", "_slice")
    )


def find_hot_vertices(edges: DataFrame | Snapshot) -> HotKeys:
    """Find hot vertex ``id`` values, counting occurrences in both ``src`` and ``dst``."""
    if _is_too_small_for_skew(edges):
        return HotKeys(["id"])
    return HotKeys.find(
        _as_dataframe(edges).select(F.explode(F.array("src", "dst")).alias("id")),
        ["id"],
    )


def attach_ends(
    edges: DataFrame | Snapshot,
    vertices: DataFrame,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``vertices`` by ``id`` to both edge endpoints, adding each column ``c`` as ``src_c`` and ``dst_c``.

    Pass ``hot_keys`` if the hot vertices can be detected from a source that is cheaper to scan than ``edges``.
    """
    joined = _as_dataframe(edges)
    hot_keys = hot_keys or find_hot_vertices(edges)
    for endpoint in ("src", "dst"):
        renamed = vertices.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in vertices.columns
            )
        )
        joined = hot_keys.named(endpoint).join(joined, renamed, how)
    return joined
