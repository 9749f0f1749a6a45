"""Parquet directories that are hash-bucketed by a key, so that joins on it avoid a shuffle.

Spark keeps bucketing metadata only in its catalog. Each call therefore registers the directory as
an external table and then drops the table, which leaves the data files intact.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slotsync.functions.sql import literal, quoted
from slotsync.schema import Columns, to_ddl


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new bucketed directory. Input partitioned to match yields one file per bucket."""
    with _temporary_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: Columns, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed directory with one partition per bucket."""
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(schema)}) USING parquet
            CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS LOCATION {literal(path)}"""
        )
        # The metadata keeps a projection above the scan. In Spark 4.1, a union of bare bucketed
        # scans reports bucketed output without merging its buckets, which gives wrong results.
        return spark.table(table_name).withMetadata(key, {"buckets": num_buckets})


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"slotsync_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
