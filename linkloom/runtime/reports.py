"""Counters and data quality metrics stored alongside a job's output."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from linkloom.runtime import files

Report = dict[str, int | float | None]

log = logging.getLogger(__name__)


def write_report(spark: SparkSession, output_dir: str, report: Report) -> Report:
    """Log ``report``, write it to ``report.json`` in ``output_dir`` and return it."""
    log.info("%s: %s", output_dir, report)
    files.write_json(spark, f"{output_dir}/report.json", report)
    return report


def read_report(spark: SparkSession, output_dir: str) -> Report:
    """Read the job report from ``output_dir``."""
    return files.read_json(spark, f"{output_dir}/report.json")
