"""Table metadata that is updated atomically and persists across sessions."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from broadsheet.sources import files


@dataclass(frozen=True)
class JsonStateStore:
    """A single-writer JSON state store. Each update writes a new versioned file, and the latest version is current."""

    spark: SparkSession
    path: str

    def read(self) -> dict:
        """Return the current state, or an empty dict before the first update."""
        return self._read(self._newest())

    def update(self, **changes: object) -> None:
        """Merge ``changes`` into the state by writing a temporary file and renaming it to the next version."""
        version = self._newest()
        file_system, temp_path = files.resolve_hadoop_path(
            self.spark, f"{self.path}/_draft_{uuid.uuid4().hex}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(self._read(version) | changes).encode())
        finally:
            stream.close()
        if not file_system.rename(
            temp_path, files.resolve_hadoop_path(self.spark, self._file(version + 1))[1]
        ):
            raise OSError(f"another writer changed {self.path}")

    def _file(self, version: int) -> str:
        return f"{self.path}/{version}.json"

    def _newest(self) -> int:
        """Return the latest version. Versions are contiguous, so an exponential search avoids listing every file."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read(self, version: int) -> dict:
        if not version:
            return {}
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.spark, self._file(version)
        )
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
