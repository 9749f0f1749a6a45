"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotsync.files import TempFolder


class MaterializedResult(NamedTuple):
    """A DataFrame read back from a workspace, with the metrics observed during the write."""

    rows: DataFrame
    figures: dict[str, Any]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, local mode falls back to the system temp directory. On a cluster this
    raises ``RuntimeError``, because executors cannot read each other's local files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def observe_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports a ``rows`` count and the given metrics after a write."""
    observation = Observation()
    all_exprs = {"rows": "count(1)", **metric_exprs}
    columns = [F.expr(f"{sql} AS {name}") for name, sql in all_exprs.items()]
    return rows.observe(observation, *columns), observation


class Workspace:
    """A per-job scratch directory under the shared checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it lasts for the lifetime of
    the application, so that returned DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self._folder = TempFolder(spark, get_checkpoint_dir(spark), f"slotsync-{label}")

    def path(self, name: str | None = None) -> str:
        """Return a path inside the workspace, generating a unique name if none is given."""
        return f"{self._folder.path}/{name or uuid4().hex}"

    def save(self, rows: DataFrame, **metric_exprs: str) -> MaterializedResult:
        """Materialize ``rows`` to Parquet and truncate lineage, for results that are reused."""
        path = self.path()
        observed_df, observation = observe_metrics(rows, **metric_exprs)
        observed_df.write.parquet(path)
        return MaterializedResult(
            self.spark.read.schema(rows.schema).parquet(path), observation.get
        )

    def remove(self) -> None:
        """Delete the workspace and all its contents immediately."""
        self._folder.remove()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
