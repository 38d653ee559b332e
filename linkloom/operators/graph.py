"""Edge table transformations and statistics: deduplication, degrees, adjacency lists and numeric id encoding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.ordering import number_rows
from linkloom.operators.skew import attach_ends
from linkloom.runtime.scratch import materialize, snapshot
from linkloom.runtime.session import estimate_task_count


def distinct_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate edges on ``(src, dst)`` within each ``by`` group."""
    return edges.select(*by, "src", "dst").distinct()


def edge_counts(
    edges: DataFrame, output_col: str = "weight", by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each ``(src, dst)`` within each ``by`` group."""
    return edges.groupBy(*by, "src", "dst").agg(F.count("*").alias(output_col))


def repartition_edges_by_range(edges: DataFrame) -> DataFrame:
    """Range-partition ``(src, dst)`` so that each partition can be aggregated in memory. Triggers a count.

    Duplicate edges are rare, so map-side aggregation would hold a whole file split in memory for little benefit.
    """
    pairs = edges.select("src", "dst")
    spark = edges.sparkSession
    if (task_count := estimate_task_count(spark, pairs.count())) <= 1:
        return pairs
    return pairs.repartitionByRange(
        max(task_count, spark.sparkContext.defaultParallelism), "src", "dst"
    )


def merge_edges(*edge_tables: DataFrame) -> DataFrame:
    """Union several edge tables and deduplicate the result."""
    return distinct_edges(
        reduce(DataFrame.union, (edges.select("src", "dst") for edges in edge_tables))
    )


def sort_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort edges by the ``by`` columns, ``src`` and ``dst``, using range partitioning rather than a single task."""
    return edges.orderBy(*by, "src", "dst")


def drop_self_links(edges: DataFrame) -> DataFrame:
    """Remove self-loops."""
    return edges.filter(F.col("src") != F.col("dst"))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    return distinct_edges(drop_self_links(edges))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, leaving other columns unchanged."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one row with ``src < dst`` for each pair of vertices adjacent in either direction."""
    return simple_edges(
        edges.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
    )


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse, distinguished by ``forward``, in a single scan of the input."""
    directions = F.array(
        F.struct("src", "dst", F.lit(True).alias("forward")),
        F.struct(
            F.col("dst").alias("src"),
            F.col("src").alias("dst"),
            F.lit(False).alias("forward"),
        ),
    )
    return edges.select(
        F.inline(directions),
        *(name for name in edges.columns if name not in ("src", "dst")),
    )


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edges.select(*by, F.explode(F.array("src", "dst")).alias("id")).distinct()


def out_degrees(edges: DataFrame, output_col: str = "out_degree") -> DataFrame:
    """Count the outgoing edges of each source vertex, including duplicates."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias(output_col))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex's in/out arc counts (with duplicates), in/out degrees (deduplicated) and self-loops.

    Edges with a ``weight`` column are assumed to be pre-aggregated.
    """
    is_outgoing = F.col("forward")
    weight = F.col("weight")
    return (
        to_bidirectional_edges(
            edges
            if "weight" in edges.columns
            else edge_counts(repartition_edges_by_range(edges))
        )
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.sum(F.when(is_outgoing, weight).otherwise(0)).alias("out_arcs"),
            F.sum(F.when(~is_outgoing, weight).otherwise(0)).alias("in_arcs"),
            F.count_if(is_outgoing).alias("out_degree"),
            F.count_if(~is_outgoing).alias("in_degree"),
            F.count_if(is_outgoing & (F.col("src") == F.col("dst"))).alias(
                "self_loops"
            ),
        )
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row with arc, distinct arc, self-loop, vertex, sink and source counts, and the maximum degrees."""
    metrics = {
        "arc_count": F.sum("out_arcs"),
        "distinct_arcs": F.sum("out_degree"),
        "self_loops": F.sum("self_loops"),
        "vertices": F.count("*"),
        "dead_ends": F.count_if(F.col("out_degree") == 0),
        "unlinked": F.count_if(F.col("in_degree") == 0),
        "max_out_degree": F.max("out_degree"),
        "max_in_degree": F.max("in_degree"),
    }
    return vertex_degrees(edges).agg(
        *(F.coalesce(value, F.lit(0)).alias(name) for name, value in metrics.items())
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count ``vertices`` per ``direction`` and ``degree``, with the fraction that have at least that degree.

    The windows run over the histogram, which is small: ``m`` edges allow at most ``sqrt(2m) + 1`` distinct degrees.
    """
    degrees = F.create_map(F.lit("in"), "in_degree", F.lit("out"), "out_degree")
    histogram = (
        vertex_degrees(edges)
        .select(F.explode(degrees).alias("direction", "degree"))
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("vertices"))
    )
    direction_window = Window.partitionBy("direction")
    tail_count = F.sum("vertices").over(direction_window.orderBy(F.desc("degree")))
    return histogram.withColumn(
        "tail_share", tail_count / F.sum("vertices").over(direction_window)
    )


def adjacency_chunks(edges: DataFrame, chunk_size: int = 1_000) -> DataFrame:
    """Return sorted adjacency lists as ``(src, chunk_no, neighbors)`` rows of at most ``chunk_size`` neighbors.

    This scales to any out-degree, because no aggregation group collects more than one chunk of a list.
    """
    numbered = number_rows(distinct_edges(edges), ["dst"], "pos", by=["src"])
    chunk_no = F.floor(F.col("pos") / chunk_size).alias("chunk_no")
    return numbered.groupBy("src", chunk_no).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Return one ``(src, out_degree, neighbors)`` row per source, with its distinct targets sorted.

    Edges are deduplicated across the cluster first, so a task collects no more than the row it returns.
    Use :func:`adjacency_chunks` if a list may be too large for one row.
    """
    neighbors = F.sort_array(F.collect_list("dst")).alias("neighbors")
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(F.count("*").alias("out_degree"), neighbors)
    )


def encode_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct numeric arcs ``(src, dst)`` and their index ``(name, id)``, with ids from 0 in name order."""
    unique_edges = snapshot(distinct_edges(edges))
    index = number_rows(vertices(unique_edges.df).toDF("name"), ["name"], "id")
    arcs = attach_ends(unique_edges, index.toDF("id", "number")).select(
        "src_number", "dst_number"
    )
    return arcs.toDF("src", "dst"), index


def extend_index(
    arcs: DataFrame, index: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Encode ``edges`` against an existing graph; return ``(src, dst, src_id, dst_id, is_new)`` and new index entries.

    An indexed name keeps its minimum id. New names get ids after the maximum id in use, in name order.
    """
    unique_edges = snapshot(distinct_edges(edges))
    existing_index = materialize(index.groupBy("name").agg(F.min("id").alias("id")))
    max_id = (
        index.select("id")
        .union(arcs.select(F.greatest("src", "dst")))
        .agg(F.max("id"))
        .first()[0]
    )
    new_names = number_rows(
        vertices(unique_edges.df).toDF("name").join(existing_index, "name", "anti"),
        ["name"],
        "id",
        start=1,
    )
    new_id = F.try_add("id", F.lit(-1 if max_id is None else max_id))
    new_entries = snapshot(new_names.withColumn("id", new_id), ids=F.count("id"))
    if new_entries.metrics["ids"] < new_entries.rows:
        raise OverflowError("the new ids would pass 64 bits")

    encoded = attach_ends(
        unique_edges, existing_index.union(new_entries.df).toDF("id", "no")
    ).select("src", "dst", "src_no", "dst_no")
    existing_arcs = (
        distinct_edges(arcs).toDF("src_id", "dst_id").withColumn("is_new", F.lit(False))
    )
    flagged = (
        encoded.toDF("src", "dst", "src_id", "dst_id")
        .join(existing_arcs, ["src_id", "dst_id"], "left")
        .fillna(True)
    )
    return flagged.select("src", "dst", "src_id", "dst_id", "is_new"), new_entries.df


def decode_graph(arcs: DataFrame, index: DataFrame) -> DataFrame:
    """Look up the endpoint names of numeric arcs in ``index`` and return ``(src_id, dst_id, src, dst)``."""
    decoded = attach_ends(arcs, index.select("id", "name"))
    return decoded.select("src", "dst", "src_name", "dst_name").toDF(
        "src_id", "dst_id", "src", "dst"
    )
