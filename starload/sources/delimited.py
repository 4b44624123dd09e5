"""Lossless reading and writing of CSV dumps.

Files are UTF-8 with a header, whose line ending (LF or CRLF) applies to all records. Null is an
empty field and the empty string is ``""``. Quotes are escaped by doubling, and quoted fields may
span lines. Spark's multiline CSV reader would process each file in a single task, so files are
instead read as text in parallel splits and multiline records are reassembled afterwards. Spark's
CSV parser then extracts the fields. It tolerates malformed quoting, so each record's structure is
validated separately.
"""

import logging
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from starload.files import Folder
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns, union_by_name
from starload.scratch import materialize, materialize_with_metrics, temp_folder
from starload.session import get_shuffle_partitions
from starload.sources.operational import SourceError
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TEXT = "raw_text"

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# An opening quote counts only at the start of a field, so a stray one cannot corrupt later records.
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
# A line can continue a quoted field only if it closes it at a field boundary or leaves it open.
_CONTINUATION_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"(?:,|\r?\z))'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
# The CSV parser treats these two characters as end-of-input and end-of-line markers.
_RESERVED_CHARS = "\0\uffff"

# File splits are subdivided every 2 ** 16 lines, and each task sorts roughly _BYTES_PER_TASK bytes.
_SPLIT_BITS = 16
_BYTES_PER_TASK = 32 << 20
_ROW_OVERHEAD_BYTES = 128

_DATE_PATTERN = "[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6}0*)?",
    **dict.fromkeys(("byte", "short", "integer", "long"), "[+-]?[0-9]+"),
}


def write_delimited(
    df: DataFrame, path: str, records_per_file: int = 2_000_000
) -> None:
    """Write a DataFrame as CSV files in a new folder."""
    df.write.options(
        **_CSV_OPTIONS,
        header="true",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=records_per_file,
    ).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, folder: Folder
) -> DataFrame:
    """Read a CSV dump, staged in ``folder``. Malformed records keep their text in ``raw_text``.

    A value is valid only if it is complete and needs no rounding, so values are never silently
    altered. Raises ``SourceError`` if any file's header does not match the schema.
    """
    raw_text = F.col(RAW_TEXT)
    records_df = _read_raw_records(spark, path, ",".join(schema.names), folder).filter(
        raw_text != ""
    )
    is_well_formed = raw_text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    matches_schema = reduce(and_, map(_is_valid, schema), is_well_formed)
    typed_df = _parse_fields(records_df, schema.names).select(
        *(
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ),
        F.when(~matches_schema, raw_text).alias(RAW_TEXT),
    )
    return materialize(typed_df, folder)


def _read_raw_records(
    spark: SparkSession, path: str, header: str, folder: Folder
) -> DataFrame:
    """Return the raw text of each record, shuffling only splits that contain multiline records.

    The partition count scales with the size of those splits, and only the lines of multiline
    records are grouped, so per-task memory does not grow with the input.
    """
    lines_df = materialize(_read_lines(spark, path), folder)
    size_metrics = {
        "count": F.count("*"),
        "bytes": F.sum(F.when(~F.col("is_plain"), F.col("bytes"))),
    }
    splits_df, split_stats = materialize_with_metrics(
        _summarise_splits(lines_df), folder, **size_metrics
    )
    actual_header = F.lower(F.translate("first_text", '"\r', ""))
    if mismatch := splits_df.filter(
        F.col("has_header") & (actual_header != header.lower())
    ).first():
        raise SourceError(f"the header of {mismatch['file']} is not {header}")

    split_cols = (
        "has_header",
        "first_line",
        "is_plain",
        "starts_quoted",
        "next_ending",
        "is_crlf",
    )
    split_lookup = lookup_by_key(
        F.col("split"),
        splits_df,
        "split",
        dict.fromkeys(split_cols),
        split_stats["count"],
    )
    lines_df = attach(lines_df, split_lookup).filter(
        "NOT has_header OR line > first_line"
    )
    num_partitions = max(
        get_shuffle_partitions(spark), (split_stats["bytes"] or 0) // _BYTES_PER_TASK
    )
    multiline_df = lines_df.filter("NOT is_plain").repartition(num_partitions, "split")
    split_window = Window.partitionBy("split")
    multiline_df = _with_quote_state(
        multiline_df, split_window.orderBy("line"), "starts_quoted"
    )
    reverse_window = split_window.orderBy(F.desc("line"))
    next_close = F.min(_quote_terminator(F.col("quoted") == 0, F.lit(True))).over(
        reverse_window
    )
    first_break = F.min(_quote_terminator(F.col("breaks"), F.lit(False)))
    terminator = F.least(
        next_close,
        first_break.over(reverse_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    # If a quote is never properly closed, its lines are not merged: each becomes its own record.
    last_line = F.when(F.col("ending.closes"), F.col("ending.line")).otherwise(
        F.col("line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "line", RAW_TEXT)))
    previous_quote_state = F.lag("quoted").over(split_window.orderBy("line"))
    is_single_line = (F.coalesce("follows", "starts_quoted") == 0) & (
        last_line == F.col("line")
    )
    tagged_df = (
        multiline_df.withColumn("follows", previous_quote_state)
        .withColumn("ending", F.coalesce(terminator, "next_ending"))
        .select(
            RAW_TEXT,
            "is_crlf",
            "start",
            "line",
            F.when(~is_single_line, last_line).alias("record"),
        )
    )
    tagged_df = materialize(tagged_df, folder)
    reassembled_df = (
        tagged_df.filter("record IS NOT NULL")
        .groupBy("record", "is_crlf")
        .agg(F.array_join(sorted_lines[RAW_TEXT], "\n").alias(RAW_TEXT))
    )
    text = F.regexp_replace(RAW_TEXT, r"\r\z", "")
    text = F.when(F.col("is_crlf"), text).otherwise(F.col(RAW_TEXT)).alias(RAW_TEXT)
    record_dfs = (
        lines_df.filter("is_plain"),
        tagged_df.filter("record IS NULL"),
        reassembled_df,
    )
    return union_by_name(df.select(text) for df in record_dfs)


def _quote_terminator(is_terminator: Column, is_closed: Column) -> Column:
    """Return ``(line, closes)`` for a line that closes or aborts an open quoted field, or null."""
    return F.when(is_terminator, F.struct("line", is_closed.alias("closes")))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its position and its effect on the quote state (1 in quotes, else 0).

    A line either ``sets`` the state regardless of its previous value, ``flips`` it, or leaves it
    unchanged. ``breaks`` marks a line that cannot continue a quoted field: it aborts any open field
    and is parsed as the start of a new record.
    """
    text, file_path, block_start = map(
        F.col, ("value", "_metadata.file_path", "_metadata.file_block_start")
    )
    opens_quote = text.rlike(_ENDS_IN_QUOTES_PATTERN)
    stays_quoted = F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN)
    aborts_quote = ~text.rlike(_CONTINUATION_PATTERN)
    stays_quoted = F.when(aborts_quote, opens_quote).otherwise(stays_quoted)
    lines_df = spark.read.text(path, lineSep="\n").select(
        text.alias(RAW_TEXT),
        *alias_columns(file=file_path, start=block_start),
        *alias_columns(
            line=F.monotonically_increasing_id(),
            opens=opens_quote,
            stays=stays_quoted,
            breaks=aborts_quote,
        ),
        *alias_columns(
            sets=F.when(opens_quote == stays_quoted, opens_quote.cast("int")),
            flips=(opens_quote & ~stays_quoted).cast("int"),
        ),
    )
    return lines_df.withColumn(
        "split", F.xxhash64("file", "start", F.shiftright("line", _SPLIT_BITS))
    )


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state and the line that ends any quote it leaves open."""
    line = F.col("line")
    summaries_df = lines_df.groupBy("file", "start", "split").agg(
        *alias_columns(
            bytes=F.sum(F.octet_length(RAW_TEXT) + _ROW_OVERHEAD_BYTES),
            first_line=F.min(line),
            first_text=F.min_by(RAW_TEXT, line),
            opens=F.max("opens"),
            ending=F.min(
                _quote_terminator(F.col("breaks") | ~F.col("stays"), ~F.col("breaks"))
            ),
            last_set=F.max(F.when(F.isnotnull("sets"), F.struct(line, "sets"))),
            flipping=F.collect_list(F.when(F.col("flips") == 1, line)),
        )
    )
    flip_count = F.size(
        F.filter(
            "flipping", lambda line_id: line_id > F.coalesce("last_set.line", F.lit(-1))
        )
    )
    transitions_df = summaries_df.withColumns(
        {"sets": F.col("last_set.sets") + flip_count, "flips": flip_count}
    )
    file_window = Window.partitionBy("file").orderBy("start", "first_line")
    reverse_window = file_window.orderBy(F.desc("start"), F.desc("first_line"))
    later_splits_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _with_quote_state(transitions_df.drop("flipping"), file_window, F.lit(0))
        .withColumn(
            "has_header",
            (F.row_number().over(file_window) == 1) & (F.col("start") == 0),
        )
        .withColumn("starts_quoted", F.lag("quoted", 1, 0).over(file_window))
        .withColumn(
            "next_ending", F.last("ending", ignorenulls=True).over(later_splits_window)
        )
        .withColumn("is_crlf", F.first("first_text").over(file_window).endswith("\r"))
        .withColumn("is_plain", F.expr("starts_quoted = 0 AND NOT opens"))
    )


def _with_quote_state(
    df: DataFrame, running_window: WindowSpec, initial_state: Column | str
) -> DataFrame:
    """Add the quote state after each row: the last state set, toggled by each subsequent flip."""
    flip_counts_df = df.withColumn("flipped", F.sum("flips").over(running_window))
    base_state = F.last(F.col("sets") - F.col("flipped"), ignorenulls=True).over(
        running_window
    )
    return flip_counts_df.withColumn(
        "quoted", F.pmod(F.coalesce(base_state, initial_state) + F.col("flipped"), 2)
    )


def _parse_fields(records_df: DataFrame, col_names: list[str]) -> DataFrame:
    """Parse each record into string columns, keeping its raw text.

    A random sentinel is used as the parser's null value, which keeps nulls distinct from empty
    strings. It also escapes the reserved characters so that they survive parsing.
    """
    sentinel = uuid.uuid4().hex
    escapes = [
        (F.lit(character), F.lit(f"{sentinel}{i}"))
        for i, character in enumerate(_RESERVED_CHARS)
    ]

    def unescape_field(index: int) -> Column:
        field = F.col(f"_fields._{index}")
        return reduce(
            lambda text, escape: F.replace(text, *reversed(escape)), escapes, field
        )

    escaped_text = reduce(
        lambda text, escape: F.replace(text, *escape), escapes, F.col(RAW_TEXT)
    )
    string_schema = ", ".join(f"_{index} string" for index in range(len(col_names)))
    fields = F.from_csv(
        escaped_text,
        string_schema,
        {**_CSV_OPTIONS, "nullValue": sentinel, "emptyValue": ""},
    )
    string_cols = (
        unescape_field(index).alias(name) for index, name in enumerate(col_names)
    )
    return records_df.withColumn("_fields", fields).select(RAW_TEXT, *string_cols)


def _is_valid(field: StructField) -> Column:
    """Check that a field is null or casts losslessly to its data type.

    Casts are lenient (they round numbers and complete partial timestamps), so the text format is
    validated too.
    """
    text = F.col(field.name)
    pattern = _TYPE_PATTERNS.get(field.dataType.typeName())
    value = text.try_cast(field.dataType)
    is_exact = text.rlike(rf"\A{pattern}\z") if pattern else F.lit(True)
    if isinstance(field.dataType, DecimalType):
        is_exact = text.rlike(
            rf"\A[+-]?[0-9]*(\.[0-9]{{0,{field.dataType.scale}}}0*)?\z"
        )
        is_exact |= text.contains("E") & text.try_cast("double").eqNullSafe(
            value.cast("double")
        )
    return text.isNull() | (value.isNotNull() & is_exact)


def ingest_delimited(warehouse: Warehouse, table: Table, path: str) -> DataFrame:
    """Replace a table with the valid records of a CSV dump and return them.

    Malformed records are written to the table's rejects table.
    """
    spark = warehouse.spark
    is_readable = F.col(RAW_TEXT).isNull()
    with temp_folder(spark) as folder, warehouse.all_or_nothing() as transaction:
        records_df = read_delimited(spark, path, table.schema, folder)
        rejected_df = records_df.filter(~is_readable).selectExpr(
            "'unreadable' AS reason",
            "string(NULL) AS column_name",
            "bigint(NULL) AS date_key",
            f"{RAW_TEXT} AS record",
        )
        transaction.replace(table, records_df.filter(is_readable))
        transaction.replace(table.rejects, rejected_df)
    stored_count, rejected_count = (
        warehouse.contents(t).rows for t in (table, table.rejects)
    )
    log.info(
        "%s: %d records stored, %d unreadable", table.name, stored_count, rejected_count
    )
    return warehouse.read(table)
