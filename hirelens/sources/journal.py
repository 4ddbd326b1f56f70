"""A durable log of a job's completed steps, so that a later run can resume after them."""

import json

from pyspark.sql import SparkSession

from hirelens.sources.files import FileSystemClient


class Journal:
    """A directory of numbered JSON entries. Each entry is written only after its step's output is complete."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystemClient(spark)
        self._folder = folder

    def entries(self) -> list[dict]:
        return [json.loads(self._files.read_text(path)) for path in self._paths()]

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        paths = self._paths()
        return json.loads(self._files.read_text(paths[-1])) if paths else {}

    def record(self, **entry) -> None:
        self._files.create(
            f"{self._folder}/{len(self._paths()):08d}.json", json.dumps(entry)
        )

    def _paths(self) -> list[str]:
        return self._files.paths(f"{self._folder}/*.json")
