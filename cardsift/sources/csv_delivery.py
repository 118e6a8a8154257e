"""CSV ingestion with line-level schema validation.

Spark's CSV reader assumes one column order for all files, converts empty strings to null and accepts
padded numbers. Column order varies between deliveries, and senders need to know which line failed
and why, so files are read as text, then parsed and cast with built-in expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DataType

from cardsift import schemas
from cardsift.operators.lookup import Lookup, lookup
from cardsift.sources import files
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import from_records, repartition_for_parsing

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Required format for each data type. Casting alone is too permissive.
VALUE_PATTERNS = {
    schemas.INT: _INTEGER_PATTERN,
    schemas.BIGINT: _INTEGER_PATTERN,
    schemas.DOUBLE: r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIME: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Line statuses. SKIPPED covers headers and empty lines; REFUSED covers data lines in a file with an invalid header.
LOADED = "loaded"
BAD_STRUCTURE = "bad_structure"
BAD_VALUE = "bad_value"
REFUSED = "refused"
SKIPPED = "skipped"

# Archived files above this line count are restored as multiple files, each with the same header.
LINES_PER_RESTORED_FILE = 1_000_000

# Matches a field and its trailing comma. Possessive quantifiers avoid a backtracking stack on long fields.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read plain or compressed files into ``file_name``, ``line_no`` and ``line_text`` columns.

    File names are relative to ``folder``. A file that yields no lines, because it is empty or Spark
    treats its path as hidden, gets an empty header so that it is reported as refused.

    Large files are read in splits, each with consecutive row IDs. The IDs are not stable across scans, so
    they are materialized with the text. Line numbers are then derived from the line count of each split.
    """
    relative_path = regexp_extract(
        "_metadata.file_path", _relative_path_pattern(files.depth(spark, folder)), 1
    )
    file_name = coalesce(nullif(relative_path, lit("")), "_metadata.file_name")
    lines_df = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            url_decode(replace(file_name, lit("+"), lit("%2B"))).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line_text"),
        )
    )
    # The window runs over the aggregated data, which has one row per file split.
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        coalesce(F.sum(count("*")).over(preceding_splits), lit(0)) + 1 - F.min("row_id")
    )
    offset_lookup = Lookup(
        lines_df.groupBy("file_name", "split").agg(offset.alias("offset")),
        ["file_name", "split"],
    )
    numbered_df = offset_lookup.join(lines_df).selectExpr(
        "file_name", "row_id + offset AS line_no", "line_text"
    )

    names = [
        name
        for name in files.list_files_recursive(spark, folder)
        if name.rpartition("/")[2] != "_SUCCESS"
    ]
    files_df = from_records(
        spark,
        [{"file_name": n, "line_no": 1, "line_text": ""} for n in names],
        schemas.CSV_LINES,
    )
    return numbered_df.unionByName(
        files_df.join(offset_lookup.table, "file_name", "anti")
    )


def restore_files(lines_df: DataFrame, folder: str) -> None:
    """Write a delivery's archived lines to a new folder as CSV files for re-ingestion."""
    chunk_index = floor(col("line_no") / LINES_PER_RESTORED_FILE)
    chunked_df = lines_df.withColumn(
        "file", concat_ws("-", md5("file_name"), chunk_index)
    )
    headers_df = lookup(
        chunked_df.select("file", "file_name").distinct(),
        lines_df.filter("line_no = 1"),
        ["file_name"],
    )
    # Headers get a null line number so they sort first. A file without a header starts with an empty line.
    header_lines_df = headers_df.select(
        "file", coalesce("line_text", lit("")).alias("line_text")
    )
    (
        chunked_df.filter("line_no != 1")
        .unionByName(header_lines_df, allowMissingColumns=True)
        .repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", "line_text")
        .write.partitionBy("file")
        .text(folder)
    )


def split_fields(line_column: str) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quotes are unbalanced."""
    text = col(line_column)
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    fields = transform(
        regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN), 1), unquote
    )
    return when(quote_count == 0, split(text, ",", -1)).when(
        quote_count.bitwiseAND(1) == 0, fields
    )


class CsvDelivery:
    """Parse delivered CSV lines once and expose valid rows, rejected lines and a per-file report.

    If a header (line 1) is missing a raw column, the entire file is refused. Columns are matched by name,
    extra columns are ignored, and empty lines are skipped. Empty fields become null, except in string
    columns. With ``check_only``, all fields are validated but ``rows`` returns only the label.
    """

    def __init__(self, lines_df: DataFrame, check_only: bool = False):
        self._headers = Lookup(_parse_header_layouts(lines_df), ["file_name"])
        validated_df = _validate_lines(
            self._headers.join(repartition_for_parsing(lines_df), keys_like=lines_df)
        )
        # Materialize before filtering; otherwise predicate pushdown would re-split the line for each field.
        self._lines = materialize(
            validated_df.select(
                "file_name",
                "line_no",
                "status",
                when(col("status") == BAD_VALUE, col("bad_columns")).alias(
                    "bad_columns"
                ),
                when(_is_rejected(), col("line_text")).alias("line_text"),
                struct(["is_fraud"] if check_only else schemas.RAW_COLUMNS).alias(
                    "row"
                ),
            )
        )

    def rows(self) -> DataFrame:
        """Return all valid lines as typed rows."""
        return self._lines.filter(col("status") == LOADED).select("row.*")

    def rejected_lines(self) -> DataFrame:
        """Return invalid lines from accepted files, with the ``reason`` and any ``bad_columns``."""
        return (
            self._lines.filter(_is_rejected())
            .drop("row")
            .withColumnRenamed("status", "reason")
        )

    def file_report(self) -> DataFrame:
        """Return each file's acceptance status, header mismatches, line counts and fraud rate."""
        is_loaded = col("status") == LOADED
        file_stats_df = self._lines.groupBy("file_name").agg(
            count_if(col("status") != SKIPPED).alias("data_lines"),
            count_if(is_loaded).alias("rows_loaded"),
            count_if(_is_rejected()).alias("rows_rejected"),
            (100 * avg(when(is_loaded, col("row.is_fraud")))).alias("fraud_rate_pct"),
        )
        header_defaults = {
            "missing_columns": ",".join(sorted(schemas.RAW_COLUMNS)),
            "extra_columns": 0,
        }
        report_df = file_stats_df.join(self._headers.table, "file_name", "left").fillna(
            header_defaults
        )
        is_accepted = (col("missing_columns") == "").alias("accepted")
        return report_df.select(
            "file_name", is_accepted, *header_defaults, *file_stats_df.columns[1:]
        )


def _relative_path_pattern(depth: int) -> str:
    """Build a regex that captures the rest of a URI after the scheme, host and first ``depth`` path segments."""
    return rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/(.+)"


def _parse_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Return missing columns, extra and total column counts, and raw column positions for each parseable header."""
    required_columns = lit(schemas.RAW_COLUMNS)
    header_columns = col("names")
    headers_df = lines_df.filter("line_no = 1").withColumn(
        "names", split_fields("line_text")
    )
    return headers_df.filter(header_columns.isNotNull()).select(
        "file_name",
        array_join(
            sort_array(array_except(required_columns, header_columns)), ","
        ).alias("missing_columns"),
        size(
            F.filter(
                header_columns, lambda name: ~array_contains(required_columns, name)
            )
        ).alias("extra_columns"),
        size(header_columns).alias("width"),
        transform(
            required_columns,
            lambda name: (array_position(header_columns, name) - 1).cast("int"),
        ).alias("positions"),
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines already joined to their header layout into typed raw columns, ``bad_columns`` and ``status``."""
    column_names = schemas.RAW_COLUMNS
    is_data = expr("line_no != 1 AND line_text != ''")
    is_accepted = expr("missing_columns <=> ''")
    fields_df = lines_df.withColumn(
        "fields", when(is_data & is_accepted, split_fields("line_text"))
    ).selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "missing_columns",
        "array_size(fields) <=> width AS well_formed",
        *(
            f"get(fields, positions[{position}]) AS `text_{name}`"
            for position, name in enumerate(column_names)
        ),
    )
    casts = {
        field.name: _cast_or_null(f"text_{field.name}", field.dataType)
        for field in schemas.RAW_TRANSACTIONS
    }
    columns_to_check = sorted(
        field.name
        for field in schemas.RAW_TRANSACTIONS
        if field.dataType in VALUE_PATTERNS
    )
    errors = [
        expr(f"IF(`text_{name}` != '' AND `{name}` IS NULL, '{name}', NULL)")
        for name in columns_to_check
    ]
    status = (
        when(~is_data, SKIPPED)
        .when(~is_accepted, REFUSED)
        .when(~col("well_formed"), BAD_STRUCTURE)
        .when(col("bad_columns") != "", BAD_VALUE)
        .otherwise(LOADED)
    )
    return (
        fields_df.withColumns(casts)
        .withColumn("bad_columns", concat_ws(",", *errors))
        .withColumn("status", status)
    )


def _is_rejected() -> Column:
    return col("status").isin(BAD_STRUCTURE, BAD_VALUE)


def _cast_or_null(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``. For non-string types, empty, malformed or out-of-range values are null."""
    text = col(column)
    if data_type == schemas.STRING:
        return text
    value = when(
        text.rlike(rf"\A(?:{VALUE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
    return (
        when(F.abs(value) < float("inf"), value)
        if data_type == schemas.DOUBLE
        else value
    )
