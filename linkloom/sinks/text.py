"""Writers for edges, indexes and ranks in plain text or Parquet format.

Values are not quoted or trimmed; only tabs and line breaks inside names are escaped. Row order
is preserved, existing output is never overwritten, and each writer returns its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkloom.functions.text import escape_separators

FORMATS = ("text", "parquet")


def _format_field(name: str) -> Column:
    return escape_separators(F.col(name).cast("string"))


def _write(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    line: Column,
    by: Sequence[str],
    format: str,
) -> int:
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    output_df = (
        df.select(*by, line.alias("value"))
        if format == "text"
        else df.select(*by, *columns)
    )
    observation = Observation()
    output_df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
        *by
    ).format(format).save(path)
    return observation.get["rows"]


def write_edges(
    edges: DataFrame, path: str, format: str = "text", by: Sequence[str] = ()
) -> int:
    """Write ``src TAB dst`` lines, where vertices may be names or ids."""
    return _write(
        edges,
        path,
        ["src", "dst"],
        F.concat_ws("\t", _format_field("src"), _format_field("dst")),
        by,
        format,
    )


def write_edges_by_domain(
    labeled_edges: DataFrame, path: str, format: str = "text"
) -> int:
    """Write edge lists partitioned by ``label`` into ``label=<label>`` directories."""
    return write_edges(labeled_edges, path, format, by=["label"])


def write_index(index: DataFrame, path: str, format: str = "text") -> int:
    """Write ``name TAB id`` lines."""
    return _write(
        index,
        path,
        ["name", "id"],
        F.concat_ws("\t", _format_field("name"), _format_field("id")),
        (),
        format,
    )


def write_ranks(
    ranks: DataFrame,
    path: str,
    key: str = "id",
    format: str = "text",
    by: Sequence[str] = (),
) -> int:
    """Write ``(name,rank)`` lines, with enough precision for each rank to round-trip as a double."""
    line = F.concat(
        F.lit("("),
        _format_field(key),
        F.lit(","),
        F.col("rank").cast("string"),
        F.lit(")"),
    )
    return _write(ranks, path, [key, "rank"], line, by, format)
