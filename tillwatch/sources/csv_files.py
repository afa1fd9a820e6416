"""Read and write CSV files with headers, using Spark's built-in CSV source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    call_function,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    regexp_count,
    repeat,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.sources.feeds import Feed
from tillwatch.storage import files
from tillwatch.storage.scratch import materialise

# A field either contains no double quotes, or is quoted with its inner quotes doubled.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Multiline CSV files are not splittable, so keep the output part files small.
ROWS_PER_PART = 500_000

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Validate the header of every file in a folder, rather than binding its columns by position.
    "enforceSchema": False,
    # With column pruning, the parser cannot detect lines with too few or too many fields.
    "columnPruning": False,
}


class MissingColumnsError(ValueError):
    """A CSV header does not contain each of the feed's columns exactly once."""


class BrokenQuotingError(ValueError):
    """A CSV input has an unclosed quote, or an unescaped quote inside a field."""


def has_valid_quoting(line: Column) -> Column:
    """Return whether a line consists of complete, correctly quoted fields."""
    return line.rlike(rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z")


def read_feed(
    spark: SparkSession, path: str, feed: Feed, multiline: bool = False
) -> DataFrame:
    """Read a feed's columns by name, as strings, from a CSV file or a folder with one schema.

    Quoting is validated eagerly; any other malformed line fails the job that reads it. Set
    ``multiline`` if quoted fields may contain line breaks. Spark then cannot split a file across
    tasks, so large inputs should arrive as multiple files.
    """
    raw_df = spark.read.options(
        **_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=multiline
    ).csv(path)
    missing_columns = [name for name in feed.fields if name not in raw_df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    _check_quoting(spark, path, multiline)
    return raw_df.select(*feed.fields)


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files with headers. Empty input writes one header-only file.

    Spark clears the target folder before computing the output. If a previous export exists,
    ``df`` is therefore materialised first, so that a failed computation leaves it intact.
    """
    if files.exists(df.sparkSession, folder):
        df = materialise(df)
    formatted_df = df.select(*(_format_plain_decimal(field) for field in df.schema))
    formatted_df.write.mode("overwrite").options(
        **_DIALECT_OPTIONS, maxRecordsPerFile=ROWS_PER_PART
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, validating every header against ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=True)
        .csv(folder)
    )


def _check_quoting(spark: SparkSession, path: str, multiline: bool) -> None:
    """Raise on invalid quoting. Spark accepts stray quotes and reads an unclosed one to EOF."""
    lines_df = spark.read.text(path).filter(col("value").contains('"'))
    lines_df = lines_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    invalid_path = (
        lines_df.filter(~has_valid_quoting(col("value")))
        .agg(F.min("file_path"))
        .first()[0]
    )
    if invalid_path and multiline:
        invalid_path = (
            _find_multiline_quoting_errors(lines_df).agg(F.min("file_path")).first()[0]
        )
    if invalid_path:
        raise BrokenQuotingError(
            f"Unescaped quote, or one that is never closed, in {invalid_path}"
        )


def _find_multiline_quoting_errors(lines_df: DataFrame) -> DataFrame:
    """Return the file splits whose quoting is invalid even when multiline fields are allowed.

    A line starts inside a quoted field if an odd number of quotes precedes it. Each split is
    validated for both starting states, so only the split summaries need sorting per file.
    """
    line = col("value")
    quote = lit('"')
    quote_count = col("quotes")
    split_keys = ["file_path", "file_block_start"]

    def all_lines_valid(quotes_before: Column) -> Column:
        opening, closing = (
            repeat(quote, n % 2) for n in (quotes_before, quotes_before + quote_count)
        )
        return bool_and(has_valid_quoting(concat(opening, line, closing)))

    split_window = Window.partitionBy(*split_keys).orderBy("order")
    splits_df = (
        lines_df.withColumn("order", monotonically_increasing_id())
        .withColumn("quotes", regexp_count(line, quote))
        .withColumn("before", F.sum(quote_count).over(split_window) - quote_count)
        .groupBy(*split_keys)
        .agg(
            F.sum(quote_count).alias("quotes"),
            array(
                all_lines_valid(col("before")), all_lines_valid(col("before") + 1)
            ).alias("sound"),
        )
    )
    file_window = Window.partitionBy("file_path")
    quotes_before_split = (
        F.sum(quote_count).over(file_window.orderBy("file_block_start")) - quote_count
    )
    quotes_balanced = F.sum(quote_count).over(file_window) % 2 == 0
    is_valid = quotes_balanced & get("sound", (quotes_before_split % 2).cast("int"))
    return splits_df.withColumn("sound", is_valid).filter("NOT sound")


def _format_plain_decimal(field: StructField) -> Column:
    """Format doubles without scientific notation: ``0.0005`` instead of ``5.0E-4``."""
    if not isinstance(field.dataType, DoubleType):
        return col(field.name)
    pattern = lit("0.0" + "#" * 40)
    return call_function("format_number", col(field.name), pattern).alias(field.name)
