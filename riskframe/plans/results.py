"""Versioned storage for the datasets that a run publishes."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.functions.text import or_empty
from riskframe.operators.search import MONTH_COLUMN, SEARCH_KEYS, with_search_keys
from riskframe.storage import files, filesystem
from riskframe.storage.journal import Journal

_PROGRESS_FILE = "progress.json"
_PROFILE_CSV_SCHEMA = schemas.PROFILE.replace("array<string>", "string")


class IncompleteResults(FileNotFoundError):
    """Raised when a dataset write was started but no complete generation is available."""


def _prepend_id_columns(id_schema: str, schema: str) -> str:
    return f"{id_schema}, {schema}" if id_schema else schema


class ResultStore:
    """Writes and reads the datasets in an output folder, with one subfolder per dataset.

    Each write creates a new generation of the dataset, which is visible to readers only once it is
    complete, so a failed write leaves the previous results intact. Events retain their id columns;
    to read these back, pass their DDL as ``id_schema``, such as ``'record_id bigint'``.
    """

    def __init__(self, spark: SparkSession, folder: str, event_format: str = "parquet"):
        self.spark = spark
        self._folder = folder
        self._event_format = event_format
        self._published = Journal(spark, filesystem.join(folder, "_published"))
        self._held_back: dict[str, str] | None = None
        self._switching = Lock()

    def path(self, name: str) -> str:
        """Return the path of a dataset's current generation, or its subfolder if it has none."""
        return filesystem.join(self._folder, self._generations().get(name, name))

    def is_complete(self, *names: str) -> bool:
        """Return whether all of the named datasets were fully written."""
        return all(files.is_complete(self.spark, self.path(name)) for name in names)

    def superseded(self) -> list[str]:
        """List the folders of old and failed generations, safe to delete when no job is writing."""
        current_generations = tuple(self._generations().values())
        generation_paths = filesystem.glob_paths(
            self.spark, filesystem.join(self._folder, "*", "*T*Z-*")
        )
        return [
            path for path in generation_paths if not path.endswith(current_generations)
        ]

    @contextmanager
    def together(self) -> Iterator[None]:
        """Stage the writes in the ``with`` block and publish them to other readers atomically."""
        outer_staged = self._held_back
        self._held_back = staged = dict(outer_staged or {})
        try:
            yield
        finally:
            self._held_back = outer_staged
        self._switch_to(staged)

    def write_rejects(self, rejects: DataFrame) -> None:
        """Write rejected records as JSON, including null fields."""
        self._write("rejects", partial(files.write, rejects, file_format="json"))

    def rejects(self, id_schema: str = "") -> DataFrame:
        """Read the rejected records."""
        return self._read(
            "rejects", "json", _prepend_id_columns(id_schema, schemas.REJECTED_EVENT)
        )

    def write_clean_events(self, events: DataFrame) -> None:
        """Write the validated, deduplicated events."""
        self._write(
            "clean_events", partial(files.write, events, file_format=self._event_format)
        )

    def clean_events(self, id_schema: str = "") -> DataFrame:
        """Read the clean events. Raises if they are missing or incomplete, as scoring needs them."""
        if not self.is_complete("clean_events"):
            raise FileNotFoundError(
                f"no complete clean events in {self._folder}; ingest first"
            )
        return self._read(
            "clean_events",
            self._event_format,
            _prepend_id_columns(id_schema, schemas.CLEAN_EVENT),
        )

    def write_scored_events(self, scored_events: DataFrame) -> None:
        """Write scored events, using a search-optimized layout for Parquet.

        Parquet output is partitioned by publication month, with files holding sorted company ranges.
        Searches can prune other months and skip other companies, and the file count scales with size.
        """
        write_fn = partial(files.write, file_format=self._event_format)
        if self._event_format == "parquet":
            sort_columns = (MONTH_COLUMN, "company_key", "published_at")
            repartitioned = with_search_keys(scored_events).repartitionByRange(
                *sort_columns
            )
            scored_events = repartitioned.sortWithinPartitions(*sort_columns)
            write_fn = partial(write_fn, partition_by=MONTH_COLUMN)
        self._write("scored_events", partial(write_fn, scored_events))

    def write_scored_event_arrays(
        self, scored_events: DataFrame, id_column: str
    ) -> None:
        """Write scored events as JSON arrays. The event format must be JSON."""
        if self._event_format != "json":
            raise ValueError("events in JSON arrays need the event format 'json'")
        self._write(
            "scored_events",
            partial(files.write_json_arrays, scored_events, key=id_column),
        )

    def scored_events(self, id_schema: str = "") -> DataFrame:
        """Read the scored events with their search keys. JSON may be JSON Lines or arrays."""
        schema = _prepend_id_columns(id_schema, schemas.SCORED_EVENT)
        if self._event_format == "json":
            return with_search_keys(self._read("scored_events", "json", schema))
        key_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SEARCH_KEYS.items()
        )
        return self._read(
            "scored_events", self._event_format, f"{schema}, {key_schema}"
        )

    def write_profiles(self, profiles: DataFrame) -> DataFrame:
        """Write profiles as JSON Lines and read them back."""
        self._write("profiles", partial(files.write, profiles, file_format="json"))
        return files.read(self.spark, self.path("profiles"), "json", schemas.PROFILE)

    def write_profile_arrays(self, profiles: DataFrame) -> None:
        """Write profiles as JSON arrays."""
        self._write(
            "profiles", partial(files.write_json_arrays, profiles, key="company_name")
        )

    def profiles(self) -> DataFrame:
        """Read the profiles from either JSON Lines or JSON arrays."""
        return self._read("profiles", "json", schemas.PROFILE)

    def write_profiles_csv(self, profiles: DataFrame) -> None:
        """Export profiles as CSV, with categories formatted as ``['financial', 'leadership']``."""
        categories_text = F.format_string(
            "['%s']", F.array_join("top_categories", "', '")
        )
        export = profiles.select(*schemas.PROFILE_FIELDS).withColumn(
            "top_categories", categories_text
        )
        self._write("profiles_csv", partial(files.write, export, file_format="csv"))

    def profiles_csv(self) -> DataFrame:
        """Read the CSV export, with the categories as a string."""
        export = self._read("profiles_csv", "csv", _PROFILE_CSV_SCHEMA)
        return export.withColumn("company_name", or_empty("company_name"))

    def write_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a report as JSON and read it back."""
        self._write(name, partial(files.write, report, file_format="json"))
        return files.read(self.spark, self.path(name), "json", report.schema)

    def report(self, name: str, schema: str) -> DataFrame:
        """Read the named report."""
        return self._read(name, "json", schema)

    def write_progress(self, progress: Mapping[str, object]) -> None:
        """Write the run's progress file."""
        path = filesystem.join(self._folder, _PROGRESS_FILE)
        filesystem.write_text(self.spark, path, json.dumps(progress, indent=2))

    def progress(self) -> dict:
        """Return the last run's progress, or an empty dict if the file is missing or corrupt."""
        path = filesystem.join(self._folder, _PROGRESS_FILE)
        if not filesystem.exists(self.spark, path):
            return {}
        try:
            return json.loads(filesystem.read_text(self.spark, path))
        except ValueError:
            return {}

    def _generations(self) -> dict[str, str]:
        return self._published.latest() | (self._held_back or {})

    def _switch_to(self, generations: dict[str, str]) -> None:
        with self._switching:
            if self._held_back is None:
                self._published.append(self._published.latest() | generations)
            else:
                self._held_back.update(generations)

    def _write(self, name: str, write_fn: Callable[[str], None]) -> None:
        generation = (
            f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
        )
        write_fn(filesystem.join(self._folder, generation))
        self._switch_to({name: generation})

    def _read(self, name: str, file_format: str, schema: str) -> DataFrame:
        """Read a dataset. Returns no rows if it was never written and raises if it is incomplete."""
        path = self.path(name)
        if not files.is_complete(self.spark, path):
            if name in self._generations() or filesystem.exists(self.spark, path):
                raise IncompleteResults(
                    f"{path} is not marked as complete; publish it again"
                )
            return files.create_empty_df(self.spark, schema)
        if file_format == "json":
            return files.read_any_json(self.spark, path, schema)
        return files.read(self.spark, path, file_format, schema)
