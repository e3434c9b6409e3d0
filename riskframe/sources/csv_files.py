"""Parse delivered CSV files from disk or from a table of file contents.

Validation distinguishes empty fields from missing ones, deduplication needs each record's position
in its file, and every file has its own header. Spark's CSV reader supports none of this, so records
are parsed with regular expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.functions.reuse import let
from riskframe.operators.skew import join_skewed, sum_preceding
from riskframe.schemas import EVENT_FIELDS, RAW_EVENT
from riskframe.session import settings
from riskframe.sources.deliveries import as_lines, filter_existing_paths
from riskframe.storage.files import create_empty_df
from riskframe.storage.scratch import frees_scratch, materialize, materialized_bytes

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}[^,\n]*+"
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_QUOTED_PATTERN}(?!")[^,]*+,)*+{_QUOTED_PATTERN}"'

# Allowing more concurrent writers than partition values lets tasks skip the sort before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 3}
# Write one file of the blocks table per this many bytes of line data. Many small files would
# inflate the table's size estimate and prevent a broadcast join.
_LINE_BYTES_PER_FILE_OF_BLOCKS = 2**30


def _split(record: Column | str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def _header_positions(header: Column | str) -> Column:
    """Return each event field's index in the header: the last if duplicated, null if missing."""

    def last_index(names: Column, name: str) -> Column:
        return F.size(names) - F.nullif(F.array_position(names, name), F.lit(0)).cast(
            "int"
        )

    reversed_names = F.reverse(F.transform(_split(header), _unquote))
    return let(
        reversed_names,
        lambda names: F.array([last_index(names, name) for name in EVENT_FIELDS]),
    )


def _parse_fields(records: DataFrame) -> DataFrame:
    """Parse each non-header ``record`` into event fields, using the indexes in ``places``."""
    fields = (
        _unquote(F.get("fields", F.col("places")[index])).alias(name)
        for index, name in enumerate(EVENT_FIELDS)
    )
    tokenized = records.filter("record_no > 0").withColumn("fields", _split("record"))
    return tokenized.select("file_id", "record_no", *fields)


def csv_records(csv_files: DataFrame) -> DataFrame:
    """Parse each CSV ``body`` into raw records, numbered from 1 and excluding the header.

    Line endings are normalized to LF and empty lines are skipped. Columns are matched by exact
    header name, and unknown columns are dropped. Empty fields are ``''``; fields missing from the
    header or from a short record are null. An unclosed quote is treated as a literal character.
    """
    text = F.replace(
        F.replace("body", F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    records = F.regexp_extract_all(
        text, F.lit(rf"(?!\A{_BYTE_ORDER_MARK}){_RECORD_PATTERN}"), 0
    )
    return _parse_fields(
        csv_files.select("file_id", records.alias("records"))
        .withColumn("places", _header_positions(F.get("records", 0)))
        .select(
            "file_id",
            "places",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
    )


def _with_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``open_before`` and ``open_after``: whether each text segment starts and ends in quotes.

    Both are pairs, indexed by whether the window starts outside (0) or inside (1) quotes. The input
    ``leaves_open`` is the same kind of pair for the segment alone. Each segment either resets the
    quote state to a fixed value, toggles it or leaves it unchanged.
    """
    from_outside = F.col("leaves_open")[0]
    from_inside = F.col("leaves_open")[1]
    flipped = F.col("flipped")
    initial_states = [F.lit(False), F.lit(True)]
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    )
    open_after = [
        F.coalesce(last_reset.over(window), state) != flipped
        for state in initial_states
    ]
    open_before = F.coalesce(F.lag("open_after").over(window), F.array(initial_states))
    return (
        segments.withColumn(
            "flips", F.count_if(from_outside & ~from_inside).over(window)
        )
        .withColumn("flipped", F.col("flips") % 2 == 1)
        .withColumn("open_after", F.array(open_after))
        .withColumn("open_before", open_before)
        .drop("flips", "flipped", "leaves_open")
    )


def _count_records_in_blocks(lines: DataFrame) -> DataFrame:
    """Add running counts of record starts within each block, for both initial quote states.

    ``begun`` applies if a later block contains a quote; otherwise ``begun_if_last`` applies.
    """
    window = Window.partitionBy("file_id", "block").orderBy("serial")
    full_block = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line, line_id = F.col("line"), F.col("serial")
    variants = (line, F.concat(F.lit('"'), line))
    annotated = lines.withColumns(
        {
            "serial": F.monotonically_increasing_id(),
            "leaves_open": F.array(
                [text.rlike(_UNCLOSED_QUOTE_PATTERN) for text in variants]
            ),
        }
    ).withColumns(
        {
            "last_quote": F.max(F.when(line.contains('"'), line_id).otherwise(-1)).over(
                full_block
            ),
            "ends_block": line_id == F.max(line_id).over(full_block),
        }
    )

    def count_starts(can_close: Column) -> Column:
        is_start = (
            (line != "") & ~(F.col("open_before")[state] & can_close)
            for state in (0, 1)
        )
        return F.array([F.count_if(condition).over(window) for condition in is_start])

    counts = {
        "begun": count_starts(F.lit(True)),
        "begun_if_last": count_starts(line_id <= F.col("last_quote")),
    }
    return _with_quote_state(annotated, window).withColumns(counts)


def _is_single_line_record(state: Column | int) -> Column:
    """Check whether a line is a complete record, given its block's initial quote state."""
    return (
        (F.col("line") != "")
        & ~F.col("open_before")[state]
        & ~F.col("open_after")[state]
    )


def _materialize_lines(counted_lines: DataFrame) -> DataFrame:
    """Materialize the counted lines to a scratch table partitioned by ``plain``.

    A plain line is a complete record in any initial quote state, and is neither its block's first
    record nor its last line. Only non-plain lines are needed to resolve block states and headers.
    """
    is_complete = _is_single_line_record(0) & (
        _is_single_line_record(1) | (F.col("block") == 0)
    )
    is_plain = is_complete & (F.col("begun")[0] > 1) & ~F.col("ends_block")
    with settings(counted_lines.sparkSession, _UNSORTED_WRITE_CONF):
        return materialize(
            counted_lines.withColumn("plain", is_plain), partition_by="plain"
        )


def _records_started_in_block() -> Column:
    """Return the running count of record starts for the block's resolved initial quote state."""
    return F.get(F.expr("if(quote_follows, begun, begun_if_last)"), "state")


def _resolve_block_starts(last_lines: DataFrame) -> DataFrame:
    """Resolve each block's initial quote ``state`` and record offset (``earlier``).

    Only the last line of each block needs to be shuffled.
    """
    file_window = Window.partitionBy("file_id")
    block_ends = last_lines.selectExpr(
        "file_id",
        "block",
        "open_after AS leaves_open",
        "begun",
        "begun_if_last",
        "last_quote",
    )
    last_quoted_block = F.max(
        F.when(F.col("last_quote") >= 0, F.col("block")).otherwise(-1)
    )
    return (
        _with_quote_state(block_ends, file_window.orderBy("block"))
        .withColumn("state", F.col("open_before")[0].cast("int"))
        .withColumn(
            "quote_follows", F.col("block") < last_quoted_block.over(file_window)
        )
        .withColumn(
            "earlier", sum_preceding(_records_started_in_block(), ["file_id"], "block")
        )
        .select("file_id", "block", "state", "quote_follows", "earlier")
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` to lines joined to their block starts; drop lines outside any record."""
    in_record = (
        "line != '' OR open_before[state] AND (quote_follows OR serial <= last_quote)"
    )
    record_no = (F.col("earlier") + _records_started_in_block() - 1).cast("int")
    return lines.filter(in_record).withColumn("record_no", record_no)


def _assemble_records(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Concatenate each group of lines, in file order, into a single ``record``."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "serial", "line")))[
        "line"
    ]
    return lines.groupBy(*group_cols).agg(
        F.array_join(sorted_lines, "\n").alias("record")
    )


def _blocks_with_header_positions(staged_lines: DataFrame) -> DataFrame:
    """Join :func:`_resolve_block_starts` with the ``places`` from each file's header (record 0)."""
    lines = staged_lines.filter("NOT plain")
    blocks = _resolve_block_starts(lines.filter("ends_block"))
    candidates = lines.filter("begun[0] <= 1 OR begun[1] = 0").join(
        blocks, ["file_id", "block"]
    )
    headers = _assemble_records(
        _with_record_numbers(candidates).filter("record_no = 0"), "file_id"
    )
    positions = headers.select("file_id", _header_positions("record").alias("places"))
    file_count = 1 + materialized_bytes(staged_lines) // _LINE_BYTES_PER_FILE_OF_BLOCKS
    return blocks.join(positions, "file_id").repartition(file_count)


@frees_scratch
def records_of_lines(lines: DataFrame) -> DataFrame:
    """Parse ``as_lines`` output, taken directly from the file scan, like :func:`csv_records`.

    Files of any size are parsed with the scan's parallelism, and only individual records must fit
    in memory. Only multiline records are shuffled for reassembly.
    """
    staged = _materialize_lines(_count_records_in_blocks(lines))
    blocks = _blocks_with_header_positions(staged)
    numbered = _with_record_numbers(
        join_skewed(staged, blocks, ["file_id", "block"], spread_by="serial")
    )

    is_single_line = _is_single_line_record(F.col("state"))
    cols = ("file_id", "record_no", "places")
    single_line_records = numbered.filter(is_single_line).select(
        *cols, F.col("line").alias("record")
    )
    multiline_records = _assemble_records(
        numbered.filter(~F.col("plain") & ~is_single_line), *cols
    )
    return _parse_fields(single_line_records.union(multiline_records))


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read UTF-8 files using the parsing rules of :func:`csv_records`, skipping missing files."""
    existing_paths = filter_existing_paths(spark, paths)
    if not existing_paths:
        return create_empty_df(spark, f"file_id bigint, record_no int, {RAW_EVENT}")
    return records_of_lines(
        as_lines(spark.read.text(existing_paths, recursiveFileLookup=True))
    )
