"""Raw CSV trip files: line numbering, header binding by name, strict typed parsing.

Trip files arrive with differing headers (a byte-order mark, spaces after
commas, another column order), quoted US-style timestamps and damaged lines.
Spark's CSV reader binds fields by position and silently nulls what it cannot
parse, so this reader works on text lines instead:

1. The files are read as text, split into ordinary file blocks across tasks.
   Inside a task, lines of one block arrive in order with consecutive
   ``monotonically_increasing_id`` values.  No file is read whole by one task.
2. Line 1 of each file - the first line of its first block - is its header.
   Names are matched to the 19 trip columns ignoring a byte-order mark,
   surrounding spaces and case, giving each file its own column positions:
   one small row per file, broadcast when the number of files (known from
   the file listing) is within a bound, so the lines themselves never move.
3. Each other non-blank line is split at commas outside double quotes; a
   field loses its quotes, surrounding spaces and final carriage return, and
   an empty field is NULL.  A line is accepted when it has exactly 19 fields
   and every non-empty field is valid for its column type; everything else
   (wrong field count, text in a number, comment lines) is a bad line, kept
   with its file and line number.
4. Line numbers are only needed for bad lines, which are few.  The parsed
   lines are stored once, with their ids; from that stored result comes a
   per-block table (first id, lines in earlier blocks of the file), which is
   joined to the bad lines alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.schemas import RAW_COLUMNS, RAW_FIELDS
from faregrid.session import compilable_methods, scratch_folder

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
US_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]{1,6})? ([AaPp][Mm])$"
BYTE_ORDER_MARK = "\ufeff"


def _split_fields(line: Column) -> Column:
    """Fields of a line, split at the commas outside of double quotes.

    Every second piece between quotes, from the left, is outside.  There,
    commas become newlines, which no line contains.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    return F.split(F.array_join(pieces, '"'), "\n", -1)


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name") if "file_name" in text.columns else F.col("_metadata.file_name")
    return text.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    )


# Largest number of files whose header table is broadcast to every task.
MAX_BROADCAST_FILES = 200_000


def _block_offsets(lines: DataFrame) -> DataFrame:
    """One row per file block: its first row id and the number of lines in earlier blocks of the file."""
    blocks = lines.groupBy("__path", "__block").agg(
        F.min("__id").alias("__block_first_id"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "__path",
        "__block",
        "__block_first_id",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
    )


def _numbered(target: DataFrame, lines: DataFrame) -> DataFrame:
    """``target`` lines with their 1-based line number, from the offsets of all ``lines``."""
    numbered = target.join(_block_offsets(lines), ["__path", "__block"])
    line_no = (F.col("__before") + (F.col("__id") - F.col("__block_first_id")) + 1).cast("bigint")
    return numbered.withColumn("line_no", line_no)


def _file_headers(lines: DataFrame, n_files: int) -> DataFrame:
    """One row per file: the column positions of its header, the first line.

    Only first blocks are aggregated, combined map-side, so the shuffle
    carries one partial row per file and task.
    """
    headers = lines.filter(F.col("__block") == 0).groupBy("__path").agg(F.min_by("line", "__id").alias("__header"))
    headers = headers.select("__path", *header_positions(F.col("__header")))
    return F.broadcast(headers) if n_files <= MAX_BROADCAST_FILES else headers


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def _clean_field(c: Column) -> Column:
    """Field text without quotes and surrounding spaces; empty becomes NULL."""
    text = F.trim(F.regexp_replace(F.trim(c), '"', ""))
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def header_positions(header_line: Column) -> list[Column]:
    """The 1-based field position of each trip column in a header line, and whether it binds.

    Names match ignoring a byte-order mark, surrounding spaces and case; the
    header binds when it has 19 names and each trip column occurs once.
    """
    names = F.transform(
        F.split(F.regexp_replace(_strip_cr(header_line), f"^{BYTE_ORDER_MARK}", ""), ",", -1),
        lambda n: F.lower(F.trim(n)),
    )
    positions = [F.array_position(names, c.lower()).cast("int").alias(f"__pos_{c}") for c in RAW_COLUMNS]
    ok = F.size(names) == len(RAW_COLUMNS)
    for c in RAW_COLUMNS:
        # Each name occurs exactly once: removing it shortens the list by one.
        ok = ok & (F.size(F.array_remove(names, c.lower())) == F.size(names) - 1)
    return positions + [F.coalesce(ok, F.lit(False)).alias("__header_ok")]


def _parse(raw: Column, dtype: T.DataType) -> Column:
    """Typed value of a cleaned field, or NULL when the text is not valid for the type."""
    if isinstance(dtype, T.IntegerType):
        return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(raw.rlike(DOUBLE_PATTERN), raw.try_cast("double"))
    if isinstance(dtype, T.TimestampNTZType):
        # MM/DD/YYYY hh:mm:ss AM|PM: reorder to ISO with the 12-hour clock hour,
        # then shift by the AM/PM marker (zone-free arithmetic on timestamp_ntz).
        is_us = raw.rlike(US_TIME_PATTERN)
        us = F.regexp_replace(raw, US_TIME_PATTERN, "$3-$1-$2 $4:$5:$6$7").try_cast("timestamp_ntz")
        pm = F.upper(F.substring(raw, -2, 2)) == "PM"
        hour12 = F.hour(us)
        shift = F.when(pm & (hour12 < 12), 12).when(~pm & (hour12 == 12), -12).otherwise(0)
        us_value = F.when(hour12.between(1, 12), us + F.make_dt_interval(F.lit(0), shift))
        return F.when(raw.rlike(ISO_TIME_PATTERN), raw.try_cast("timestamp_ntz")).when(is_us, us_value)
    return raw


def parse_lines(spark: SparkSession, path) -> DataFrame:
    """Every line of the files under ``path`` (a folder or a list of files), with typed columns.

    ``__accepted`` marks trips; for other lines ``line`` has the text.
    """
    lines = _text_lines(spark, path)
    lines = lines.join(_file_headers(lines, len(lines.inputFiles())), "__path", "left")
    # All fields are cleaned by one higher-order function, so the cleaning
    # code exists once rather than once per column.
    fields = _split_fields(_strip_cr(F.col("line")))
    body = lines.withColumn("__fields", F.transform(fields, _clean_field))
    body = body.withColumns({f"__raw_{c}": F.try_element_at("__fields", F.col(f"__pos_{c}")) for c in RAW_COLUMNS})
    body = body.withColumns({c: _parse(F.col(f"__raw_{c}"), t) for c, t in RAW_FIELDS})
    accepted = F.coalesce(F.col("__header_ok"), F.lit(False)) & (F.size("__fields") == len(RAW_COLUMNS))
    for c in RAW_COLUMNS:
        accepted = accepted & (F.col(f"__raw_{c}").isNull() | F.col(c).isNotNull())
    # A header names its columns, so it never reads as a trip.
    return body.withColumn("__accepted", accepted).select(
        "__path", "__block", "__id", "file_name", "__accepted", F.when(~F.col("__accepted"), F.col("line")).alias("line"),
        *[F.col(c).cast(t).alias(c) for c, t in RAW_FIELDS],
    )


def _stored(parsed: DataFrame) -> DataFrame:
    """Parsed lines written to the shared scratch folder, so that their ids are those of one read."""
    folder = scratch_folder(parsed.sparkSession, "parsed-lines")
    with compilable_methods(parsed.sparkSession):
        parsed.write.parquet(folder)
    return parsed.sparkSession.read.parquet(folder)


def _rejected(stored: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of stored lines that are neither trips nor headers nor blank."""
    rejected = stored.filter(~F.col("__accepted") & (F.trim(_strip_cr(F.col("line"))) != ""))
    return _numbered(rejected, stored).filter("line_no > 1").select("file_name", "line_no", "line")


def parse_files(spark: SparkSession, path) -> tuple[DataFrame, DataFrame]:
    """Trip rows (the 19 raw columns and ``file_name``) and bad lines (``file_name, line_no, line``).

    The files are parsed once, into a stored result that both are read from.
    """
    stored = _stored(parse_lines(spark, path))
    return stored.filter("__accepted").select(*RAW_COLUMNS, "file_name"), _rejected(stored)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Trip rows of every accepted data line, with the 19 raw columns and types."""
    return parse_lines(spark, path).filter("__accepted").select(*RAW_COLUMNS)


def bad_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-header, non-blank lines that are not accepted, with file and line number."""
    return _rejected(_stored(parse_lines(spark, path).drop(*RAW_COLUMNS)))
