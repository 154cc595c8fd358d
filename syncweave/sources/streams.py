"""Streaming sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncweave.sources.tables import read_table, table_path


def folder_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``folder`` (optionally only those matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of a folder read as a stream, with the schema of its stored files.

    A table is one file or a folder of files.  A stream takes a single file only by
    a pattern, which matches just that file, whatever lies beside it.
    """
    schema, path = read_table(spark, folder, name).schema, table_path(folder, name)
    if not is_folder(spark, path):
        path = table_path(folder, f"{{{name}}}")
    return folder_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
