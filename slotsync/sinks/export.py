"""Export tables as CSV for spreadsheet users."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from slotsync.operators.columns import (
    aggregate,
    cast_to_strings,
    create_literal_df,
    with_column_exprs,
    select_columns,
)
from slotsync.operators.numbering import add_row_numbers
from slotsync.schema import to_ddl, string_schema
from slotsync.sinks.versions import VersionLog
from slotsync.sources.sheets import CSV_DIALECT

DEFAULT_CHUNK_ROWS = 500


class TextExport:
    """A versioned CSV sink that exposes one export at a time.

    Each export is written to a new directory and then atomically replaces the previous one, so
    readers never see mixed versions or partial files. Earlier exports written by this process
    are then deleted. Exports from earlier runs are kept and listed by ``unused_paths``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._versions = VersionLog(spark, self.path)

    @property
    def folder(self) -> str:
        """The directory containing the current export's files."""
        return self._current()["folder"]

    def write(self, df: DataFrame, header: bool = True) -> None:
        """Write one CSV file per partition, each with a header unless ``header`` is false."""
        self._publish(
            _csv_writer(cast_to_strings(df)).option("header", header),
            df.columns,
            header,
            None,
        )

    def write_ordered(
        self, df: DataFrame, order: str, files: int | None = None, header: bool = True
    ) -> None:
        """Export rows sorted by ``order``, dropping that column. File names follow sort order."""
        partitioned_df = (
            df.repartitionByRange(files, order)
            if files
            else df.repartitionByRange(order)
        )
        self.write(partitioned_df.sortWithinPartitions(order).drop(order), header)

    def write_chunks(
        self,
        df: DataFrame,
        order: str,
        chunk_rows: int = DEFAULT_CHUNK_ROWS,
        header: bool = True,
    ) -> None:
        """Export chunks of ``chunk_rows`` rows, sorted by the unique numeric column ``order``.

        Chunk ``n`` is the single file in the partition directory ``chunk_num=n``. Only the first
        chunk has a header, so the chunks can be appended to a sheet in sequence.
        """
        if chunk_rows < 1:
            raise ValueError(f"chunk_rows must be at least 1, not {chunk_rows}")
        lines_df = cast_to_strings(
            add_row_numbers(df, order, "_line", start=0), keep=["_line"]
        )
        if header:
            lines_df = lines_df.union(
                create_literal_df(
                    self.spark, dict(lines_df.dtypes), [[*df.columns, -1]]
                )
            )
        chunks_df = (
            with_column_exprs(
                lines_df, chunk_num=f"greatest(_line, 0) DIV {chunk_rows} + 1"
            )
            .repartition("chunk_num")
            .sortWithinPartitions("chunk_num", "_line")
            .drop("_line")
        )
        self._publish(
            _csv_writer(chunks_df).partitionBy("chunk_num"),
            df.columns,
            header,
            chunk_rows,
        )

    def read(self) -> DataFrame:
        """Read the current export's data rows as strings; chunked exports include ``chunk_num``."""
        manifest = self._current()
        schema = string_schema(manifest["columns"])
        reader = self.spark.read.options(**CSV_DIALECT, lineSep="\n")
        if not manifest["chunk_rows"]:
            return cast_to_strings(
                reader.schema(to_ddl(schema)).csv(
                    self.folder, header=manifest["header"]
                )
            )
        lines_df = reader.schema(to_ddl({**schema, "chunk_num": "bigint"})).csv(
            self.folder
        )
        if manifest["header"]:
            # The sort column is numeric, so no data row can match the header in the anti join.
            header_df = create_literal_df(self.spark, schema, [manifest["columns"]])
            lines_df = lines_df.join(header_df, manifest["columns"], "left_anti")
        return cast_to_strings(lines_df, keep=["chunk_num"])

    def describe_chunks(self, order: str) -> DataFrame:
        """Return each chunk's starting sheet row, row count and min and max ``order`` values."""
        manifest = self._current()
        first_data_row = 2 if manifest["header"] else 1
        bound_exprs = {
            f"first_{order}": f"min(bigint({order}))",
            f"last_{order}": f"max(bigint({order}))",
        }
        chunk_stats_df = aggregate(
            self.read(), ["chunk_num"], row_count="count(1)", **bound_exprs
        )
        start_row_expr = f"if(chunk_num = 1, 1, (chunk_num - 1) * {manifest['chunk_rows']} + {first_data_row})"
        return select_columns(
            with_column_exprs(chunk_stats_df, start_row=start_row_expr),
            "chunk_num",
            "start_row",
            "row_count",
            *bound_exprs,
        )

    def unused_paths(self) -> list[str]:
        """List directories of superseded or incomplete exports, for retention cleanup."""
        current_path = self._versions.latest().get("folder")
        return [path for path in self._versions.data_paths() if path != current_path]

    def _current(self) -> dict:
        manifest = self._versions.latest()
        if not manifest["version"]:
            raise FileNotFoundError(f"There is no export at {self.path}")
        return manifest

    def _publish(
        self,
        writer: DataFrameWriter,
        columns: list[str],
        header: bool,
        chunk_rows: int | None,
    ) -> None:
        version = self._versions.latest()["version"] + 1
        data_path = self._versions.new_data_path()
        writer.csv(data_path)
        layout = {"columns": columns, "header": header, "chunk_rows": chunk_rows}
        self._versions.publish({"version": version, "folder": data_path, **layout})
        self._versions.remove_own(self.unused_paths())


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**CSV_DIALECT, quoteAll=True, lineSep="\n")
