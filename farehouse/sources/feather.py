"""Feather (Arrow IPC) files, for exchanging tables with single-machine dataframe tools.

Spark has no Feather data source, so tasks read and write the files with Arrow, one record batch at a time. The folder
must be on a file system that Arrow can access from every executor: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, lit, replace, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.sources.files import ARROW_S3, HADOOP_S3, Folder

BYTES_PER_TASK = 256 * 2**20

Batches = Iterator[pa.RecordBatch]


def write_feather(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new folder as one LZ4-compressed file per partition, then add a ``_SUCCESS`` marker.

    Each task attempt writes its own hidden temp file and renames it on completion, so retries create no duplicates.
    """
    folder = Folder(rows.sparkSession, path)
    if folder.names():
        raise FileExistsError(
            f"{path} is not empty; Feather files are only written to a new folder."
        )
    uri = folder.arrow_uri
    schema = to_arrow_schema(rows.schema)

    def write_partition(batches: Batches) -> Batches:
        task_context, (fs, base_path) = TaskContext.get(), FileSystem.from_uri(uri)
        file_name = f"part-{task_context.partitionId():05d}.feather"
        temp_path = f"{base_path}/_{file_name}.attempt-{task_context.taskAttemptId()}"
        fs.create_dir(base_path)
        options = pa.ipc.IpcWriteOptions(compression="lz4")
        with fs.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, schema, options=options
        ) as writer:
            for batch in batches:
                writer.write_batch(batch.cast(schema))
        fs.move(temp_path, f"{base_path}/{file_name}")
        yield pa.record_batch({"file": [file_name]})

    rows.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "overwrite"
    ).save()
    folder.write("_SUCCESS")


def read_feather(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_task: int = BYTES_PER_TASK,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` from a Feather file or folder, cast to the declared types.

    Column names are matched case-insensitively, and a missing column falls back to its entry in ``aliases``. Other
    columns are not decoded. The record batches of a large file are distributed round-robin across several tasks.
    """
    splits_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            replace("_metadata.file_path", lit(HADOOP_S3), lit(ARROW_S3)).alias("uri"),
            ceil(col("length") / bytes_per_task).alias("shares"),
        )
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
    )
    target_schema = to_arrow_schema(schema)

    def read_split(uri: str, shares: int, share: int) -> Batches:
        fs, file_path = FileSystem.from_uri(uri)
        with fs.open_input_file(file_path) as file:
            file_columns = pa.ipc.open_file(file).schema.names
            index_by_name = {column.lower(): i for i, column in enumerate(file_columns)}
            source_columns = [
                (
                    name
                    if name.lower() in index_by_name
                    else (aliases or {}).get(name, name)
                )
                for name in target_schema.names
            ]
            if missing := [
                column
                for column in source_columns
                if column.lower() not in index_by_name
            ]:
                raise ValueError(f"{uri} lacks the columns {missing}.")
            column_indices = [
                index_by_name[column.lower()] for column in source_columns
            ]
            reader = pa.ipc.open_file(
                file, options=pa.ipc.IpcReadOptions(included_fields=column_indices)
            )
            for batch_index in range(share, reader.num_record_batches, shares):
                batch = reader.get_batch(batch_index).select(
                    [file_columns[i] for i in column_indices]
                )
                yield batch.rename_columns(target_schema.names).cast(target_schema)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for split in batch.to_pylist():
                yield from read_split(**split)

    return splits_df.repartition(max(splits_df.count(), 1)).mapInArrow(
        read_partition, schema
    )
