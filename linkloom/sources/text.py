"""Parsers for graph text formats: URL edge lists, numeric arc files, name indexes and rank lists.

Each ``parse_*`` function takes rows with a ``line_text`` column and adds ``status`` and the parsed fields,
so it works on files, tables and streams. Whitespace means space and U+0009 to U+000D.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import to_int64
from linkloom.operators.columns import compute_once
from linkloom.runtime import files


class BadLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a directory, as ``(file_name, line_text)``."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def _split_first_two_fields(
    lines: DataFrame, separator: str
) -> tuple[DataFrame, Column, Column]:
    tokenized = compute_once(lines, _fields=F.split("line_text", separator, 3))
    return tokenized, F.get("_fields", 0), F.get("_fields", 1)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two tokens as ``src`` and ``dst`` and add ``status`` (``ok`` or ``dropped``).

    Leading whitespace produces an empty ``src``, trailing whitespace produces no token, and ``#``
    does not start a comment.
    """
    tokenized, src, dst = _split_first_two_fields(lines, r"\s+")
    is_valid = dst != ""
    columns = {
        "status": F.when(is_valid, "ok").otherwise("dropped"),
        "src": F.when(is_valid, src),
        "dst": F.when(is_valid, dst),
    }
    return tokenized.withColumns(columns).drop("_fields")


def parse_arc_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status`` (``ok``, ``skipped`` or ``bad``) and the 64-bit ids ``src`` and ``dst``.

    Empty lines and ``#`` comments are skipped. With ``strict``, a malformed line raises immediately.
    """
    tokenized, src_field, dst_field = _split_first_two_fields(lines, r"\s+")
    parsed = compute_once(tokenized, _src=to_int64(src_field), _dst=to_int64(dst_field))
    src = F.col("_src")
    dst = F.col("_dst")
    text = F.col("line_text")
    is_valid = src.isNotNull() & dst.isNotNull()
    status = (
        F.when(is_valid, "ok")
        .when((text == "") | text.startswith("#"), "skipped")
        .otherwise("bad")
    )
    columns = {
        "status": status,
        "src": F.when(is_valid, src),
        "dst": F.when(is_valid, dst),
    }
    return _validate_lines(
        parsed.withColumns(columns).drop("_fields", "_src", "_dst"), strict, "arc"
    )


def parse_index_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status`` (``ok`` or ``bad``), ``id`` and ``name`` for ``name id`` lines.

    The delimiter is exactly one whitespace character, so a repeated delimiter makes the line malformed.
    With ``strict``, a malformed line raises immediately.
    """
    tokenized, name, id_field = _split_first_two_fields(lines, r"\s")
    parsed = compute_once(tokenized, id=to_int64(id_field))
    is_valid = F.col("id").isNotNull()
    columns = {
        "status": F.when(is_valid, "ok").otherwise("bad"),
        "name": F.when(is_valid, name),
    }
    return _validate_lines(parsed.withColumns(columns).drop("_fields"), strict, "index")


def _validate_lines(parsed: DataFrame, strict: bool, line_type: str) -> DataFrame:
    if strict and (bad_line := bad_lines(parsed).first()):
        raise BadLineError(f"bad {line_type} line: {bad_line.line_text!r}")
    return parsed


def select_valid_lines(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the successfully parsed lines."""
    return parsed.filter(F.col("status") == "ok").select(*columns)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines that would raise in strict mode."""
    return parsed.filter(F.col("status") == "bad")


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(src, dst)`` strings from files of URL pairs, keeping duplicates."""
    return select_valid_lines(parse_edge_lines(read_lines(spark, path)), "src", "dst")


def read_arcs(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``(src, dst)`` ids from numeric arc files, keeping duplicates and self-loops."""
    return select_valid_lines(
        parse_arc_lines(read_lines(spark, path), strict), "src", "dst"
    )


def read_index(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``(id, name)`` from index files, keeping duplicates."""
    return select_valid_lines(
        parse_index_lines(read_lines(spark, path), strict), "id", "name"
    )


def _read_output(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    if not labelled:
        return spark.read.text(path)
    if not any(name.startswith("label=") for name in files.list_names(spark, path)):
        return spark.read.text(path).withColumn("label", F.lit(""))
    # Spark reads the partition value of an empty label as null.
    return (
        spark.read.schema("value string, label string").text(path).fillna("", "label")
    )


def read_written_edges(
    spark: SparkSession, path: str, labelled: bool = False
) -> DataFrame:
    """Read back ``src TAB dst`` output. Unlike in :func:`read_edges`, names may contain spaces."""
    endpoints = {
        "src": F.substring_index("value", "\t", 1),
        "dst": F.substring_index("value", "\t", -1),
    }
    return _read_output(spark, path, labelled).withColumns(endpoints).drop("value")


def read_ranks(
    spark: SparkSession, path: str, key: str, labelled: bool = False
) -> DataFrame:
    """Read back ``(name,rank)`` lines. The name, in column ``key``, may contain commas and parentheses."""
    pattern = r"(?s)^\((.*),([^,]*)\)\z"
    fields = {
        key: F.regexp_extract("value", pattern, 1),
        "rank": F.regexp_extract("value", pattern, 2).cast("double"),
    }
    return _read_output(spark, path, labelled).withColumns(fields).drop("value")
