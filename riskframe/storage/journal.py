"""A commit log of small JSON entries, where writers register their data once it is written."""

import json
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession

from riskframe.storage import filesystem


class Journal:
    """An append-only log of atomically written entries, indexed from 0. Supports a single writer.

    The end is found by exponential search from the last known entry, avoiding directory listings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0

    def _path(self, index: int) -> str:
        return filesystem.join(self._folder, f"{index}.json")

    def _lacks(self, index: int) -> bool:
        return not filesystem.is_file(self._spark, self._path(index))

    def __len__(self) -> int:
        low, step = self._known, 1
        while not self._lacks(low + step - 1):
            low, step = low + step, 2 * step
        self._known = low + bisect_left(
            range(low, low + step - 1), True, key=self._lacks
        )
        return self._known

    def __getitem__(self, index: int) -> dict:
        return json.loads(filesystem.read_text(self._spark, self._path(index)))

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        return next(reversed(self), {})

    def append(self, entry: dict) -> None:
        """Append an entry by writing a temporary file and renaming it."""
        temp_path = filesystem.join(self._folder, f".{uuid4().hex}")
        filesystem.write_text(self._spark, temp_path, json.dumps(entry, indent=1))
        filesystem.rename(self._spark, temp_path, self._path(len(self)))
