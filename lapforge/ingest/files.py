"""Parse incoming CSV files with varying schemas into raw table rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    posexplode_outer,
    replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lapforge.functions import csv_lines
from lapforge.functions.formatting import MISSING_NUMBER, MISSING_TIME
from lapforge.ingest.feed import build_metadata_columns, filter_unloaded_rounds
from lapforge.operators.joins import join_lookup
from lapforge.schemas import FEED_LAPS, RACE_KEY, TIMING_COLUMNS

# Files are repartitioned in chunks of this many lines so that one large file doesn't cause task skew.
LINES_PER_CHUNK = 1000

_PLACEHOLDERS = [
    MISSING_TIME if FEED_LAPS[name] == "timestamp" else MISSING_NUMBER
    for name in TIMING_COLUMNS
]


def select_files_to_load(
    files: DataFrame, calendar: DataFrame, raw_laps: DataFrame
) -> DataFrame:
    """Return the ``file_id`` and ``event_name`` of the latest file per unloaded round, without reading file content."""
    latest_files = files.groupBy(*RACE_KEY).agg(
        max_by("file_id", struct("received_at", "file_id")).alias("file_id")
    )
    return join_lookup(
        filter_unloaded_rounds(latest_files, raw_laps),
        calendar.select(*RACE_KEY, "event_name"),
        RACE_KEY,
    ).drop(*RACE_KEY)


def split_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line with its parsed ``fields`` and a rejection ``reason`` (null for valid lines)."""
    rejection_reason = (
        when(isnull("width"), "broken_header")
        .when(isnull("fields"), "broken_quoting")
        .when(array_size("fields") != col("width"), "field_count")
    )
    return (
        _explode_data_lines(files)
        .repartition("file_id", floor(col("line_number") / LINES_PER_CHUNK))
        .withColumn("fields", csv_lines.split_fields(col("line")))
        .withColumn("reason", rejection_reason)
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that could not be parsed against their file's header."""
    return parsed_lines.where(isnotnull("reason")).select(
        "file_id", "line_number", "reason", "line"
    )


def as_raw_rows(parsed_lines: DataFrame, loaded_at: str) -> DataFrame:
    """Convert valid lines to raw table rows, filling columns missing from the file with placeholders."""
    values = zip_with(
        "places",
        lit(_PLACEHOLDERS),
        lambda position, placeholder: coalesce(
            csv_lines.unquoted(get("fields", position - 1)), placeholder
        ),
    )
    timing_cols = (
        get("values", index).alias(name) for index, name in enumerate(TIMING_COLUMNS)
    )
    return (
        parsed_lines.where(isnull("reason"))
        .withColumn("values", values)
        .select(*timing_cols, *build_metadata_columns(loaded_at))
    )


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per non-empty line after the header.

    Each row includes header metadata: the field count (``width``) and, for every timing column, the
    1-based position of the first field with that name (``places``, 0 if missing).
    """
    header_line_number = array_position(
        transform("lines", lambda line: line != ""), True
    ).cast("int")
    header_names = transform(
        csv_lines.split_fields(col("header")),
        lambda name: lower(csv_lines.unquoted(name)),
    )
    column_positions = transform(
        lit(list(TIMING_COLUMNS)),
        lambda name: array_position("names", name).cast("int"),
    )
    metadata_cols = ("file_id", *RACE_KEY, "event_name", "width", "places")
    return (
        files.withColumn(
            "lines", split(replace("content", lit("\r\n"), lit("\n")), "\n")
        )
        .withColumn("header_number", header_line_number)
        .withColumn("header", get("lines", col("header_number") - 1))
        .withColumn("names", header_names)
        .withColumns({"width": array_size("names"), "places": column_positions})
        .select(
            *metadata_cols,
            "header_number",
            posexplode_outer("lines").alias("index", "line")
        )
        .where((col("index") >= col("header_number")) & (col("line") != ""))
        .select(*metadata_cols, (col("index") + 1).alias("line_number"), "line")
    )
