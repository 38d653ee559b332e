"""Batch jobs that read files or tables and write to an output directory.

One-off jobs fail if the output directory exists and write ``report.json`` last as a completion marker.
Incremental and resumable jobs are rerun against the same directory.
"""
