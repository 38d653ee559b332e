"""Writer for WARC archives."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.runtime import files
from linkloom.runtime.scratch import materialize, tidy
from linkloom.sources.stores import Store
from linkloom.sources.warc import RECORD_END


@tidy
def write_records(
    records: DataFrame, folder: str, gzip_level: int | None = 6
) -> DataFrame:
    """Write the ``record`` column (WARC header and body) to a new directory, one file per non-empty partition.

    Each record is a separate gzip member, unless ``gzip_level`` is None. Tasks write hidden temporary files, and
    only those from task attempts that Spark accepted are renamed to their final names, so executor loss
    cannot truncate or duplicate records. Returns the ``archive_path`` of each file.
    """
    spark = records.sparkSession
    files.require_new_output(spark, folder)
    store = Store.of(spark, output_uri := files.qualify_path(spark, folder))
    files.make_directory(spark, folder)
    root = store.path(output_uri)
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        framed_records = (
            record.as_py() + RECORD_END for batch in batches for record in batch[0]
        )
        if (first_record := next(framed_records, None)) is None:
            return
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        file_name = f"part-{TaskContext.get().partitionId():05d}{suffix}"
        with store.fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], framed_records):
                stream.write(
                    record
                    if gzip_level is None
                    else gzip.compress(record, gzip_level, mtime=0)
                )
        yield pa.record_batch({"draft": [temp_path], "archive_path": [file_name]})

    def commit_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for temp_path, file_name in zip(*batch.to_pydict().values()):
                if not store.fs.get_file_info(f"{root}/{file_name}").is_file:
                    store.fs.move(temp_path, f"{root}/{file_name}")
            yield batch.select(["archive_path"])

    staged_files = records.select(F.col("record").cast("binary")).mapInArrow(
        write_partition, "draft string, archive_path string"
    )
    return materialize(
        materialize(staged_files).mapInArrow(commit_files, "archive_path string")
    )
