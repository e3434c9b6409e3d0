"""Write results as directories of JSON, CSV or Parquet files, and read them back.

All writers overwrite any previous output in the target directory.
"""

from concurrent.futures import ThreadPoolExecutor
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.storage import filesystem

Schema = StructType | str

SUCCESS_MARKER = "_SUCCESS"
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,.spark-staging-*,part-*,*=*}"

# Set explicitly on every write because cluster defaults may differ.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_CONCURRENT_REQUESTS = 16

_ISO_UTC_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}
JSON_OPTIONS = {**_ISO_UTC_OPTIONS, "ignoreNullFields": "false"}

# Options that let values round-trip. JSON and CSV timestamps are truncated to seconds.
_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": JSON_OPTIONS,
    "csv": {
        **_ISO_UTC_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains data but does not look like Spark output."""
    if not filesystem.exists(spark, path) or not filesystem.size_in_bytes(spark, path):
        return
    if not filesystem.exists(spark, filesystem.join(path, _SPARK_OUTPUT_GLOB)):
        raise FileExistsError(
            f"{path} holds files that are no earlier output; not replacing them"
        )


def write(
    frame: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    **options: object,
) -> None:
    """Write a DataFrame as ``'parquet'``, ``'json'`` (JSON Lines), ``'csv'`` or ``'text'``."""
    _check_replaceable(frame.sparkSession, path)
    options = {**_OVERWRITE_OPTIONS, **_FORMAT_OPTIONS[file_format], **options}
    frame.write.save(str(path), file_format, "overwrite", partition_by, **options)


def read(spark: SparkSession, path: str, file_format: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`write`. Fails on a missing path or a malformed file."""
    return spark.read.load(
        str(path), file_format, schema, mode="FAILFAST", **_FORMAT_OPTIONS[file_format]
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return filesystem.exists(spark, filesystem.join(path, SUCCESS_MARKER))


def write_json_arrays(
    frame: DataFrame, path: str, key: str, rows_per_file: int = 10_000
) -> None:
    """Write a DataFrame as one JSON array per file, for tools that cannot read JSON Lines.

    Rows are hash-partitioned by their unique ``key`` into files of about ``rows_per_file`` rows.
    """
    file_count = max(1, ceil(frame.count() / rows_per_file))
    rows = F.collect_list(
        F.to_json(F.struct(*frame.columns), {**JSON_OPTIONS, "pretty": "true"})
    )
    arrays = frame.groupBy(F.pmod(F.xxhash64(key), F.lit(file_count))).agg(
        F.concat(F.lit("[\n"), F.array_join(rows, ",\n"), F.lit("\n]")).alias("text")
    )
    write(arrays.select("text"), path, "text", maxRecordsPerFile=1)


def read_any_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON array and JSON Lines files. Return an empty DataFrame if the path is missing.

    The layout is detected by reading only the start of each file: it is an array if the first
    non-whitespace character is ``[``, otherwise JSON Lines. Fails on truncated or malformed files.
    """
    df = create_empty_df(spark, schema)
    if not filesystem.exists(spark, path):
        return df

    uris = spark.read.text(str(path), recursiveFileLookup=True).inputFiles()
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        first_bytes = pool.map(
            lambda uri: filesystem.read_first_non_whitespace_byte(spark, unquote(uri)),
            uris,
        )
    paths_by_layout: dict[bool, list[str]] = {}
    for uri, first_byte in zip(uris, first_bytes):
        paths_by_layout.setdefault(first_byte == b"[", []).append(
            filesystem.uri_to_path(uri)
        )

    for is_array, file_paths in paths_by_layout.items():
        reader = spark.read.schema(schema).options(timeZone="UTC", mode="FAILFAST")
        df = df.union(reader.json(file_paths, multiLine=is_array))
    return df
