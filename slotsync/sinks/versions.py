"""Versioned manifests that atomically switch readers from one set of data files to the next."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

from slotsync.files import Folder


class VersionLog:
    """A destination's log of numbered manifests. The latest one defines the current snapshot.

    Data is stored in ``<path>/data`` and manifests in ``<path>/versions``. Only one writer at a
    time is supported; a second attempt to commit the same version is rejected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._data = Folder(spark, f"{path}/data")
        self._manifests = Folder(spark, f"{path}/versions")
        self._latest: dict[str, Any] = {"version": 0}

    def latest(self) -> dict[str, Any]:
        """Return the latest manifest. Its ``version`` is 0 if nothing has been committed."""
        # Exponential search avoids listing a directory that grows with every write.
        version, step = self._latest["version"], 1
        while step:
            if self._manifests.has(_manifest_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._latest["version"]:
            self._latest = json.loads(
                self._manifests.read_text(_manifest_file_name(version))
            )
        return self._latest

    def publish(self, manifest: dict[str, Any]) -> None:
        """Commit the manifest. Its ``version`` must directly follow the version it was based on."""
        self._manifests.create_text(
            _manifest_file_name(manifest["version"]), json.dumps(manifest, indent=1)
        )
        self._latest = manifest

    def new_data_path(self) -> str:
        """Return an unused data path for a new write."""
        return self._data.new_path()

    def data_paths(self) -> list[str]:
        """List the data paths of all writes, committed or not."""
        return [f"{self._data.path}/{name}" for name in self._data.names()]

    def remove_own(self, paths: Iterable[str]) -> list[str]:
        """Delete any of ``paths`` written by this process and return the deleted paths."""
        return [path for path in paths if self._data.remove_own(path)]


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
