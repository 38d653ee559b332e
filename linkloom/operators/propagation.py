"""The join that iterative graph algorithms repeat: vertex state joined to each vertex's outgoing arcs.

Arcs are partitioned and cached once and never reshuffled; a step shuffles only state and messages,
which each task pre-aggregates by target. Several steps run as one Spark job whose result is checkpointed
to shared storage, so losing an executor means recomputing at most those steps.

A large graph is range-partitioned into evenly sized runs of sorted arcs. This splits a source of any degree
across partitions and co-locates the pages of a host, so that most messages combine map-side. A small
graph without a hot source is hash-partitioned by source instead, which saves a stage in every step.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.operators.skew import hot_key_rows, approx_max_key_count
from linkloom.runtime.scratch import Snapshot, snapshot
from linkloom.runtime.session import sql_settings

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_JOB = 12
ARCS_PER_TASK = "spark.linkloom.arcsPerTask"
DEFAULT_ARCS_PER_TASK = 5_000_000

# Per-vertex state size assumed by the arcs-per-task setting: a name and a few numbers.
PLAIN_STATE_BYTES = 128
# Below this, task startup overhead outweighs the work itself.
_LEAST_ARCS_PER_TASK = 25_000
# A shuffle has one block per pair of map and reduce partitions. Above this count, task size grows at the same
# rate as task count, which keeps shuffle blocks from shrinking.
_LARGE_PARTITION_COUNT = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PinnedGraph:
    """Cached arcs ``(*by, id, dst, weight)``, where ``id`` is the source; create one with :func:`pinned_graph`.

    A graph pinned with ``memory`` also has a null-weight self-loop on each vertex, which carries
    the vertex's own state to the next step. This keeps the query plan linear in the number of steps,
    whereas rejoining the previous state would double the plan at every step.

    ``sources`` is the approximate number of vertices with an out-link.
    For a range-partitioned graph, ``routes`` maps each source to the partitions that hold its arcs.
    """

    arcs: DataFrame
    by: Sequence[str]
    partitions: int
    routes: DataFrame | None = None
    sources: int = 0

    @cached_property
    def _target(self) -> Column:
        return F.col("dst").alias("id")

    def vertices(self) -> DataFrame:
        """Return ``(*by, id)`` for every vertex of a graph pinned with ``memory``."""
        return self.arcs.filter(is_state_message()).select(*self.by, "id")

    def send(self, state: DataFrame) -> DataFrame:
        """Inner-join vertex state ``(*by, id, ...)`` with each vertex's outgoing arcs.

        Each row has the arc's ``share`` of its source's total weight, which is null on state-carrying self-loops.
        """
        join_keys = [*self.by, "id"]
        state = state.hint("shuffle_hash")
        if self.routes is None:
            return self.arcs.join(state, join_keys)
        routed_state = self.routes.join(state, join_keys).repartitionById(
            self.partitions, "_range"
        )
        messages = self.arcs.join(
            routed_state.hint("shuffle_hash"), [*join_keys, "_range"]
        )
        return messages.selectExpr("*", "weight / _total AS share")

    def edges_from(self, vertices: DataFrame) -> DataFrame:
        """Return the outgoing edges of the distinct ``vertices``, as they were passed to :func:`pinned_graph`."""
        columns = [
            name for name in self.arcs.columns if name not in ("share", "_range")
        ]
        return (
            self.send(vertices)
            .filter(~is_state_message())
            .select(columns)
            .withColumnRenamed("id", "src")
        )

    def receive(self, messages: DataFrame, *keys: str) -> GroupedData:
        """Group the rows of :meth:`send` by their target, which becomes ``id``, and by ``keys``."""
        return messages.groupBy(*self.by, *keys, self._target)

    def run(self, steps: DataFrame, **metrics: Column) -> Snapshot:
        """Execute a chain of steps as one job and checkpoint the result."""
        return run_steps(steps, self.partitions, **metrics)

    def iterate(self, state: DataFrame, step: Step, num_steps: int) -> DataFrame:
        """Apply ``step`` ``num_steps`` times and return the checkpointed state."""
        current = self.run(apply_repeatedly(step, state, min(num_steps, STEPS_PER_JOB)))
        for offset in range(STEPS_PER_JOB, num_steps, STEPS_PER_JOB):
            previous = current
            current = self.run(
                apply_repeatedly(
                    step, current.df, min(num_steps - offset, STEPS_PER_JOB)
                )
            )
            previous.drop()
        return current.df

    def settle(
        self,
        state: DataFrame,
        step: Step,
        steps_per_job: int,
        max_jobs: float = math.inf,
        **metrics: Column,
    ) -> Snapshot:
        """Repeat ``step`` until no row is ``changed`` (also counted as a metric) or ``max_jobs`` is reached."""
        metrics["changed"] = F.count_if("changed")
        current = self.run(apply_repeatedly(step, state, steps_per_job), **metrics)
        num_jobs = 1
        while current.metrics["changed"] and num_jobs < max_jobs:
            previous = current
            current = self.run(
                apply_repeatedly(step, current.df, steps_per_job), **metrics
            )
            previous.drop()
            num_jobs += 1
        return current


def is_state_message() -> Column:
    """Return whether a row of :meth:`PinnedGraph.send` is a vertex's message to itself."""
    return F.col("weight").isNull()


def apply_repeatedly(step: Step, state: DataFrame, num_steps: int) -> DataFrame:
    """Build the plan that applies ``step`` to ``state`` ``num_steps`` times."""
    for _ in range(num_steps):
        state = step(state)
    return state


def _build_iteration_conf(partitions: int) -> dict[str, str | int | bool]:
    return {
        # Messages must be co-partitioned with the cached tables, so AQE must not change the partition count.
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.enabled": False,
        # Let all steps reuse the same generated class.
        "spark.sql.codegen.useIdInClassName": False,
        # These add planning time on a long chain of joins without improving the plan.
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": False,
        "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
        "spark.sql.ui.explainMode": "simple",
    }


def run_steps(steps: DataFrame, partitions: int, **metrics: Column) -> Snapshot:
    """Checkpoint ``steps`` in one job, with the shuffle partition count fixed at ``partitions``."""
    with sql_settings(steps.sparkSession, _build_iteration_conf(partitions)):
        state_snapshot = snapshot(steps, **metrics)
    log.info(
        "stored the state of %d rows: %s", state_snapshot.rows, state_snapshot.metrics
    )
    return state_snapshot


def get_partition_count(spark: SparkSession, arcs: int) -> int:
    """Return the number of partitions to use for the given number of arcs."""
    required = math.ceil(arcs / get_arcs_per_task(spark))
    required = min(required, math.isqrt(required * _LARGE_PARTITION_COUNT))
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(arcs / _LEAST_ARCS_PER_TASK)
    )
    return max(2, required, useful_parallelism)


def get_arcs_per_task(spark: SparkSession) -> int:
    """Return the target number of arcs per task in an iteration."""
    return int(spark.conf.get(ARCS_PER_TASK, str(DEFAULT_ARCS_PER_TASK)))


def _with_state_arcs(arcs: DataFrame, by: Sequence[str]) -> DataFrame:
    vertices = arcs.select(*by, F.explode(F.array("id", "dst")).alias("id")).distinct()
    return arcs.unionByName(
        vertices.withColumn("dst", F.col("id")), allowMissingColumns=True
    )


def cache_partitioned(df: DataFrame, partitions: int, cleanup: ExitStack) -> DataFrame:
    """Cache ``df`` until ``cleanup`` exits, preserving its partitioning for later steps."""
    with sql_settings(df.sparkSession, _build_iteration_conf(partitions)):
        cleanup.callback(df.persist().unpersist)
    return df


def _pin_by_hash(
    arcs: DataFrame, by: Sequence[str], partitions: int, cleanup: ExitStack
) -> PinnedGraph:
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy(*by, "id"))
    partitioned = arcs.repartition(partitions, *by, "id").withColumn("share", share)
    return PinnedGraph(
        cache_partitioned(partitioned, partitions, cleanup), by, partitions
    )


def _pin_by_range(
    arcs: DataFrame, by: Sequence[str], partitions: int, cleanup: ExitStack
) -> PinnedGraph:
    keys = [*by, "id"]
    # Range boundaries are sampled. Checkpointing keeps arcs and routes consistent if either is recomputed.
    partitioned = arcs.repartitionByRange(
        partitions, *keys, "dst"
    ).sortWithinPartitions(*keys)
    arc_snapshot = snapshot(partitioned.withColumn("_range", F.spark_partition_id()))
    cleanup.callback(arc_snapshot.drop)
    cached_arcs = cache_partitioned(
        arc_snapshot.df.repartitionById(partitions, "_range"), partitions, cleanup
    )

    weights = (
        cached_arcs.groupBy(*keys, "_range")
        .agg(F.sum("weight").alias("weight"))
        .repartition(partitions, *keys)
    )
    routes = weights.select(
        *keys, "_range", F.sum("weight").over(Window.partitionBy(*keys)).alias("_total")
    )
    return PinnedGraph(
        cached_arcs, by, partitions, cache_partitioned(routes, partitions, cleanup)
    )


@contextmanager
def pinned_graph(
    edges: DataFrame,
    by: Sequence[str] = (),
    memory: bool = False,
    state_bytes: int = PLAIN_STATE_BYTES,
) -> Iterator[PinnedGraph]:
    """Partition and cache edges, one row per ``(*by, src, dst)``, for iteration.

    An optional ``weight`` column weights the shares; other columns pass through to the arcs. Each task holds
    its vertex state in memory, so a larger ``state_bytes`` per vertex results in more, smaller tasks.
    """
    spark = edges.sparkSession
    weighted = (
        edges if "weight" in edges.columns else edges.withColumn("weight", F.lit(1))
    )
    metrics = {
        "out_degree": approx_max_key_count(*by, "id"),
        "sources": F.approx_count_distinct(F.xxhash64(*by, "id"), 0.1),
    }
    arc_snapshot = snapshot(weighted.withColumnRenamed("src", "id"), **metrics)
    arcs = _with_state_arcs(arc_snapshot.df, by) if memory else arc_snapshot.df
    partitions = get_partition_count(
        spark, arc_snapshot.rows * max(1, state_bytes // PLAIN_STATE_BYTES)
    )
    is_small = arc_snapshot.rows <= get_arcs_per_task(spark) and arc_snapshot.metrics[
        "out_degree"
    ] <= hot_key_rows(spark)
    pin_graph = _pin_by_hash if is_small else _pin_by_range
    with ExitStack() as cleanup:
        cleanup.callback(arc_snapshot.drop)
        yield replace(
            pin_graph(arcs, by, partitions, cleanup),
            sources=arc_snapshot.metrics["sources"],
        )
