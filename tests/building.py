"""Builders for small test inputs. All companies and events in the tests are fictional."""

import json
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.schemas import TABLES
from tests.comparing import collect_rows

AS_OF = date(2026, 7, 24)
NOON = datetime(2026, 7, 24, 12)

RAW_DEFAULTS = {
    "event_id": "E-1",
    "company_name": "Orla Gas",
    "category": "financial",
    "severity": "3",
    "confidence": "0.5",
    "published_at": "2026-07-24T12:00:00Z",
    "country": "India",
    "source": "Wire",
    "description": "A loan was called in.",
}
CLEAN_DEFAULTS = {
    **RAW_DEFAULTS,
    "severity": 3,
    "confidence": 0.5,
    "published_at": NOON,
}


def days_ago(days: float) -> datetime:
    return NOON - timedelta(days)


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows. Naive timestamps are UTC, and missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(schema: str, rows: Iterable[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_input_table(name: str, rows: Iterable[dict], **defaults) -> DataFrame:
    """Build the named input table, defaulting each id to its 1-based row number."""
    id_column = TABLES[name].split()[0]
    return make_df(
        TABLES[name],
        ({id_column: n, **defaults, **row} for n, row in enumerate(rows, 1)),
    )


def make_raw_records(*overrides: dict) -> DataFrame:
    """Build one raw record per dict of overrides, starting from valid defaults."""
    return make_input_table(
        "raw_events", overrides, channel="API", received_at=NOON, **RAW_DEFAULTS
    )


def stored_events(*overrides: dict) -> DataFrame:
    """Build one stored event per dict of overrides, starting from defaults that score 30."""
    return make_input_table("stored_events", overrides, **CLEAN_DEFAULTS)


def overrides_for_score(score: float, **overrides) -> dict:
    """Return the field overrides that give a stored event the requested score."""
    return {"severity": 5, "confidence": round(score / 100, 4), **overrides}


def make_page_body(*event_ids: str, **envelope) -> str:
    results = [{**RAW_DEFAULTS, "event_id": event_id} for event_id in event_ids]
    return json.dumps({**envelope, "results": results})


def evaluate_column_function(
    function: Callable[[Column], Column], values: Iterable, data_type: str = "string"
) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    input_df = make_df(f"value {data_type}", ({"value": value} for value in values))
    return dict(
        collect_rows(input_df.select("value", function(F.col("value")).alias("result")))
    )
