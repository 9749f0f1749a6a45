"""Publish rows as a standard catalog table that other tools can read without this library."""

from pyspark.sql import DataFrame, SparkSession

from slotsync.functions.sql import literal, quoted
from slotsync.schema import to_ddl
from slotsync.sinks.versions import VersionLog
from slotsync.sinks.warehouse import validate_identifier


class ExternalTable:
    """An external Parquet table with a stable ``name`` and data files under ``path``.

    Each publish writes to a new directory, then switches the table location in a single catalog
    operation. Readers see either the old or the new rows, and a failed write leaves the table
    unchanged. Other applications can query it if the session's catalog is a shared metastore.
    """

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.spark = spark
        self.name = ".".join(
            quoted(validate_identifier(part)) for part in name.split(".")
        )
        self._folders = VersionLog(spark, str(path))

    def publish(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df`` and delete older data written by this process.

        Raises:
            ValueError: The table already exists with a different schema or with files elsewhere.
        """
        previous_location = self._location()
        if previous_location and previous_location not in self._folders.data_paths():
            raise ValueError(
                f"The table {self.name} was not published from this folder"
            )
        if previous_location and self.spark.table(self.name).dtypes != df.dtypes:
            raise ValueError(f"The table {self.name} has other columns")

        new_location = self._folders.new_data_path()
        df.write.parquet(new_location)
        create_ddl = (
            f"CREATE TABLE {self.name} ({to_ddl(dict(df.dtypes))}) USING parquet"
        )
        ddl = f"ALTER TABLE {self.name} SET" if previous_location else create_ddl
        self.spark.sql(f"{ddl} LOCATION {literal(new_location)}")
        self._folders.remove_own(self.unused_paths())

    def unused_paths(self) -> list[str]:
        """List directories of superseded or incomplete writes for a retention policy to delete."""
        current_location = self._location()
        return [path for path in self._folders.data_paths() if path != current_location]

    def _location(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in details}.get(
            "Location", self.name
        )
