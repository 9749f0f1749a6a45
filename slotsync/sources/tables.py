"""Read input tables from a data directory using their declared schemas.

Table ``name`` is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from slotsync.files import first_file_has
from slotsync.schema import TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table using its declared schema.

    Declared columns missing from every file are dropped, so a job that requires them fails instead
    of silently reading nulls.
    """
    path = table_path(data_dir, name)
    declared_schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(to_ddl(declared_schema)).parquet(path)
    if first_file_has(df, declared_schema):
        return df
    stored_columns = spark.read.parquet(path, mergeSchema=True).columns
    return df.drop(
        *(column for column in declared_schema if column not in stored_columns)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the table as a file stream, oldest files first, including files added later."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark can stream a single file only if its path is a glob pattern.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
