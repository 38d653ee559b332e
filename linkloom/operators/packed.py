"""Block-partitioned, packed representation of a large numeric graph for iterative algorithms.

Blocks are id ranges with roughly equal arc counts, cached where they were built. In each step, a block aggregates
its messages by target and sends one compressed batch to each destination block. This costs about eight bytes per
message and one shuffle per step, compared with several times that size and two shuffles for plain rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import ball_tasks, flood_tasks, rank_tasks
from linkloom.operators.propagation import (
    STEPS_PER_JOB,
    get_arcs_per_task,
    cache_partitioned,
    get_partition_count,
    apply_repeatedly,
    run_steps,
)
from linkloom.runtime.scratch import Snapshot, snapshot

PACKED_ARCS = "spark.linkloom.packedArcs"
DEFAULT_PACKED_ARCS = 1_000_000

_MESSAGE_SCHEMA = "block int, sender int, score int, data binary"
_BLOCK_SCHEMA = "block int, ids binary, fanouts binary, degrees binary, targets binary, places binary"
_BALL_SCHEMA = "lane int, id long, members array<long>, registers binary, changed boolean, added array<long>"
_SAMPLES_PER_BLOCK = 200

cloudpickle.register_pickle_by_value(rank_tasks)
cloudpickle.register_pickle_by_value(ball_tasks)
cloudpickle.register_pickle_by_value(flood_tasks)


def get_packing_threshold(spark: SparkSession) -> int:
    """Return the arc count above which a graph is worth packing."""
    return int(spark.conf.get(PACKED_ARCS, str(DEFAULT_PACKED_ARCS)))


def store_arcs(arcs: DataFrame) -> Snapshot:
    """Write ``(src, dst)`` to a scratch table whose ``nulls`` metric counts arcs with a null endpoint."""
    return snapshot(
        arcs.select("src", "dst"),
        nulls=F.count_if(F.col("src").isNull() | F.col("dst").isNull()),
    )


def has_endpoint_type(arcs: Snapshot, expected_type: str) -> bool:
    """Return whether all arcs from :func:`store_arcs` have non-null endpoints of ``expected_type``."""
    return (
        all(dtype == expected_type for _, dtype in arcs.df.dtypes)
        and not arcs.metrics["nulls"]
    )


def should_pack(arcs: Snapshot) -> bool:
    """Return whether the arcs from :func:`store_arcs` have non-null bigint ids and exceed the packing threshold."""
    return has_endpoint_type(arcs, "bigint") and arcs.rows > get_packing_threshold(
        arcs.df.sparkSession
    )


@dataclass(frozen=True)
class PackedGraph:
    """A graph cached as ``blocks``, one row per id range bounded by ``cuts``; create one with :func:`packed_graph`.

    When the work is split into independent ``lanes``, each block is replicated once per lane.
    """

    blocks: DataFrame
    cuts: np.ndarray
    lanes: int = 1
    by: Sequence[str] = ()

    @property
    def partitions(self) -> int:
        """The total number of blocks across all lanes."""
        return (len(self.cuts) + 1) * self.lanes

    def vertices(self) -> DataFrame:
        """Return the ``id`` of every vertex."""
        unpack = partial(rank_tasks.list_vertices, cuts=self.cuts)
        return (
            self.blocks.filter(F.col("block") <= len(self.cuts))
            .select("block", "ids")
            .mapInArrow(unpack, "id long")
        )

    def out_degrees(self) -> DataFrame:
        """Return ``(id, degree)`` for every vertex."""
        unpack = partial(flood_tasks.list_degrees, cuts=self.cuts)
        return self.blocks.select("block", "ids", "degrees").mapInArrow(
            unpack, "id long, degree long"
        )

    def run(self, steps: DataFrame, **metrics: Column) -> Snapshot:
        """Execute a chain of steps as one job and materialize the result."""
        return run_steps(steps, self.partitions, **metrics)

    def _deliver(self, messages: DataFrame, task: partial, schema: str) -> DataFrame:
        grouped = messages.repartitionById(self.partitions, "block").groupBy("block")
        return grouped.cogroup(self.blocks.groupBy("block")).applyInArrow(
            lambda incoming, block: task(incoming, block), schema
        )

    def send_on(
        self,
        deltas: DataFrame,
        steps: int,
        tolerance: float,
        damping: float,
        names: list[str],
    ) -> DataFrame:
        """Propagate ``deltas`` (an ``id`` and one pending delta per score) for ``steps`` steps.

        Returns ``id`` and, under ``names``, each score's total gain followed by the delta received in the last step.
        """
        messages = deltas.mapInArrow(
            partial(rank_tasks.deal_changes, cuts=self.cuts, tolerance=tolerance),
            _MESSAGE_SCHEMA,
        )
        step = partial(
            rank_tasks.step_block, cuts=self.cuts, tolerance=tolerance, damping=damping
        )
        for step_index in range(steps):
            messages = self._deliver(
                messages, partial(step, is_first=not step_index), _MESSAGE_SCHEMA
            )
        schema = ", ".join(["id long", *(f"{name} double" for name in names)])
        return self._deliver(
            messages,
            partial(rank_tasks.report_block, cuts=self.cuts, names=names),
            schema,
        )

    def iterate_ranks(self, iterations: int, reset: float) -> DataFrame:
        """Run one or more iterations and materialize ``(id, rank)`` for vertices that receive rank in the last one."""
        messages = self.blocks.mapInArrow(
            partial(rank_tasks.share_first_ranks, cuts=self.cuts), _MESSAGE_SCHEMA
        )
        with ExitStack() as cleanup:
            for iteration in range(1, iterations):
                messages = self._deliver(
                    messages,
                    partial(rank_tasks.share_ranks, cuts=self.cuts, reset=reset),
                    _MESSAGE_SCHEMA,
                )
                if iteration % STEPS_PER_JOB == 0:
                    checkpoint = self.run(messages)
                    cleanup.close()
                    cleanup.callback(checkpoint.drop)
                    messages = checkpoint.df
            report = partial(
                rank_tasks.report_block, cuts=self.cuts, names=["gained", "arrived"]
            )
            received = self._deliver(
                messages, report, "id long, gained double, arrived double"
            )
            return self.run(
                received.select(
                    "id", (reset + (1 - reset) * F.col("arrived")).alias("rank")
                )
            ).df

    def _dealt(self, labels: DataFrame, names: Sequence[str]) -> DataFrame:
        rows = labels.select("id", *(F.col(name).cast("long") for name in names))
        return rows.mapInArrow(
            partial(flood_tasks.deal_labels, cuts=self.cuts), _MESSAGE_SCHEMA
        )

    def flood(self, seeds: DataFrame, max_jobs: int) -> DataFrame:
        """Propagate minimum labels from ``seeds`` for up to ``max_jobs`` jobs and return ``(id, label, changed)``.

        Each step propagates labels fully within a block. The labels have converged if none is marked ``changed``.
        """
        step = partial(
            self._deliver,
            task=partial(flood_tasks.flood_block, cuts=self.cuts),
            schema=_MESSAGE_SCHEMA,
        )
        messages = self._dealt(seeds, ["label"])
        in_flight_count = F.count_if(F.col("score") == flood_tasks.SENT)
        for _ in range(max_jobs):
            checkpoint = self.run(
                apply_repeatedly(step, messages, STEPS_PER_JOB // 2),
                under_way=in_flight_count,
            )
            messages = checkpoint.df
            if not checkpoint.metrics["under_way"]:
                break
        report = partial(flood_tasks.report_labels, cuts=self.cuts)
        return self._deliver(messages, report, "id long, label long, changed boolean")

    def attach_ends(self, labels: DataFrame) -> DataFrame:
        """Return the arcs between vertices in ``labels``, with each label column ``c`` as ``src_c`` and ``dst_c``.

        Label columns must hold non-null 64-bit integers. They are sent to the blocks to avoid shuffling the arcs.
        """
        columns = [name for name in labels.columns if name != "id"]
        names = [
            "src",
            "dst",
            *(f"{endpoint}_{name}" for endpoint in ("src", "dst") for name in columns),
        ]
        request_labels = partial(flood_tasks.ask_for_targets, cuts=self.cuts)
        messages = (
            self.blocks.select("block", "targets")
            .mapInArrow(request_labels, _MESSAGE_SCHEMA)
            .union(self._dealt(labels, columns))
        )
        responses = self._deliver(
            messages,
            partial(flood_tasks.answer_block, columns=len(columns)),
            _MESSAGE_SCHEMA,
        )
        schema = ", ".join(f"{name} long" for name in names)
        return self._deliver(
            responses, partial(flood_tasks.report_arcs, names=names), schema
        )

    def widen(self, balls: DataFrame, steps: int, width: int) -> DataFrame:
        """Expand ``balls`` ``(lane, id, members, registers, changed)`` by ``steps`` hops, with growth in ``added``."""
        task_kwargs = {"cuts": self.cuts, "width": width}
        rows = balls.select("lane", "id", "members", "registers", "changed")
        messages = rows.mapInArrow(
            partial(ball_tasks.deal_balls, **task_kwargs), _MESSAGE_SCHEMA
        )
        for step in range(steps):
            messages = self._deliver(
                messages,
                partial(ball_tasks.widen_block, step=step, **task_kwargs),
                _MESSAGE_SCHEMA,
            )
        return self._deliver(
            messages,
            partial(ball_tasks.report_balls, steps=steps, **task_kwargs),
            _BALL_SCHEMA,
        )


def _compute_block_boundaries(
    arcs: Snapshot, num_blocks: int, total_load: int, target_load: int
) -> np.ndarray:
    """Sample boundary ids that balance arcs and vertices. A source whose arcs span several blocks is repeated."""
    sample_interval = max(1, total_load // (num_blocks * _SAMPLES_PER_BLOCK))
    sources = arcs.df.select("src").sample(1 / sample_interval, seed=0)
    targets = (
        arcs.df.select("dst")
        .filter(F.xxhash64("dst") % math.ceil(sample_interval / (1 + target_load)) == 0)
        .distinct()
    )
    sampled_ids = np.sort(sources.union(targets).toArrow()["src"].to_numpy())
    return sampled_ids[np.arange(1, num_blocks) * len(sampled_ids) // num_blocks]


@contextmanager
def packed_graph(
    arcs: Snapshot, repeats: bool = True, target_load: int = 0, lanes: int = 1
) -> Iterator[PackedGraph]:
    """Pack and cache arcs for iteration. Endpoints must be non-null 64-bit ids; ``repeats`` keeps duplicate arcs.

    ``target_load`` is the memory cost of a target vertex's state, measured in arcs; blocks shrink to account for it.
    With multiple ``lanes``, fewer blocks are needed to keep all cores busy, so more messages are combined.
    """
    total_load = arcs.rows + (
        target_load
        and target_load * arcs.df.agg(F.approx_count_distinct("dst")).first()[0]
    )
    spark = arcs.df.sparkSession
    num_blocks = get_partition_count(spark, 2 * total_load)
    if lanes > 1:
        num_blocks = max(
            2,
            math.ceil(num_blocks / lanes),
            math.ceil(total_load / get_arcs_per_task(spark)),
        )
    boundaries = _compute_block_boundaries(arcs, num_blocks, total_load, target_load)
    boundary_arcs = arcs.df.filter(F.col("src").isin(boundaries.tolist())).select(
        "src", "dst"
    )
    degrees = dict(
        (boundary_arcs if repeats else boundary_arcs.distinct())
        .groupBy("src")
        .count()
        .collect()
    )
    # Duplicate arcs must land in the same block to be deduplicated.
    salt = F.hash(F.spark_partition_id(), "dst") if repeats else F.hash("dst")
    partition_arcs = partial(rank_tasks.deal_arcs, cuts=boundaries, repeats=repeats)
    salted_arcs = arcs.df.select("src", "dst", salt.alias("draw"))
    messages = salted_arcs.mapInArrow(partition_arcs, _MESSAGE_SCHEMA).repartitionById(
        num_blocks, "block"
    )
    blocks = messages.groupBy("block").applyInArrow(
        lambda incoming: rank_tasks.build_block(incoming, degrees, repeats),
        _BLOCK_SCHEMA,
    )
    replicas = blocks.withColumn(
        "block",
        F.explode(
            F.sequence("block", F.lit(num_blocks * lanes - 1), F.lit(num_blocks))
        ),
    )
    with ExitStack() as cleanup:
        yield PackedGraph(
            cache_partitioned(
                replicas.repartitionById(num_blocks * lanes, "block"),
                num_blocks * lanes,
                cleanup,
            ),
            boundaries,
            lanes,
        )
