"""Parse raw CSV export files, landed as one row per text line, into typed events.

Input rows are ``(file_name, line_no, line)``.  Each file's first line is its
header; columns bind by header name, so shuffled columns and an extra
``category_id`` column read the same.  Fields split on commas outside double
quotes, and a doubled quote inside quotes is a literal quote.  Everything runs
as JVM-side column expressions; the only exchange is the join of each line to
its file's header, which is broadcast when the number of files is small.

Invalid lines are not dropped silently: they go to a quarantine table with
the reason, and a file whose header lacks a required column is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.functions.columns import parse_event_time
from carttrail.runtime import run_name
from carttrail.sources.tables import EVENT_FIELDS, SHOP_EVENTS_SCHEMA

MAX_BROADCAST_FILES = 200_000

# A CSV field: quoted (with "" escapes) or unquoted.  Possessive quantifiers
# keep long fields from backtracking.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = '[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
WELL_FORMED = f"\\A{_FIELD}(?:,{_FIELD})*+\\z"
FIELD_PATTERN = f",({_QUOTED}|{_PLAIN})"  # read with a comma put before the line

TIME_PATTERN = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\\z"
DECIMAL_PATTERN = "\\A[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)\\z"
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"

OUTPUT_COLUMNS = ["file_name", "line_no", *EVENT_FIELDS]


STORED = {
    "events": "file_name string, line_no long, " + ", ".join(
        f"{name} {SHOP_EVENTS_SCHEMA[name].dataType.simpleString()}" for name in EVENT_FIELDS),
    "quarantine": "file_name string, line_no long, line string, reason string",
    "files": "file_name string, missing array<string>",
}


def normalize_line(c: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(c, "\\A\\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\\r\\z", "")


def split_fields(c: Column) -> Column:
    """Array of field values: quotes removed, "" unescaped, empty fields as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.when(value != F.lit(""), value)

    return F.transform(raw, unquote)


def _field(values: Column, header: Column, name: str) -> Column:
    return F.try_element_at(values, F.array_position(header, F.lit(name)).cast("int"))


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(events, quarantine)`` for a table of raw export lines.

    ``events`` has file_name, line_no and the eight typed event fields
    (event_time in UTC).  ``quarantine`` has file_name, line_no, line and reason.
    Blank lines and repeated header lines are skipped.
    """
    checked = check_export_lines(lines)
    return valid_lines(checked), quarantined_lines(checked)


def valid_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)


def quarantined_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def check_export_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line parsed, with ``reason`` NULL when it is valid."""
    norm = lines.select("file_name", "line_no", normalize_line(F.col("line")).alias("text"),
                        F.col("line"))
    headers = (norm.filter(F.col("line_no") == 1)
               .select("file_name", F.col("text").alias("header_text"),
                       F.transform(split_fields(F.col("text")), lambda h: F.trim(h)).alias("header")))
    n_files = headers.count()
    headers = F.broadcast(headers) if n_files <= MAX_BROADCAST_FILES else headers
    body = norm.filter(F.col("line_no") > 1).join(headers, "file_name", "left")

    skip = (F.trim("text") == F.lit("")) | (F.col("text") == F.col("header_text"))
    body = body.filter(~F.coalesce(skip, F.lit(False)))

    header = F.col("header")
    missing = F.lit(False)
    for name in EVENT_FIELDS:
        missing = missing | ~F.coalesce(F.array_contains(header, F.lit(name)), F.lit(False))

    values = split_fields(F.col("text"))
    parsed = body.select(
        "file_name", "line_no", "line", "text", header.alias("header"),
        missing.alias("_missing"),
        F.col("text").rlike(WELL_FORMED).alias("_well_formed"),
        values.alias("_values"))

    v, h = F.col("_values"), F.col("header")
    t_text = _field(v, h, "event_time")
    price_text = _field(v, h, "price")
    product_text = _field(v, h, "product_id")
    user_text = _field(v, h, "user_id")
    event_time = parse_event_time(t_text)

    def int_ok(t: Column) -> Column:
        return t.isNull() | (t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull())

    reason = (F.when(F.col("_missing"), F.lit("header lacks a required column"))
              .when(~F.col("_well_formed"), F.lit("malformed quoting"))
              .when(F.size(v) != F.size(h), F.lit("field count differs from header"))
              .when(t_text.isNull() | ~t_text.rlike(TIME_PATTERN) | event_time.isNull(),
                    F.lit("bad event_time"))
              .when(price_text.isNotNull() & ~price_text.rlike(DECIMAL_PATTERN), F.lit("bad price"))
              .when(~int_ok(product_text), F.lit("bad product_id"))
              .when(~int_ok(user_text), F.lit("bad user_id")))

    checked = parsed.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        event_time.alias("event_time"),
        _field(v, h, "event_type").alias("event_type"),
        product_text.try_cast("bigint").alias("product_id"),
        _field(v, h, "category_code").alias("category_code"),
        _field(v, h, "brand").alias("brand"),
        price_text.try_cast("double").alias("price"),
        user_text.try_cast("bigint").alias("user_id"),
        _field(v, h, "user_session").alias("user_session"))
    return checked


def missing_columns(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and ``missing``, the required columns that its header lacks."""
    header = F.transform(split_fields(normalize_line(F.col("line"))), lambda h: F.trim(h))
    named = (lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("line"))
             .select("file_name", F.coalesce(header, F.array().cast("array<string>")).alias("header")))
    return named.select("file_name", F.array_except(
        F.array(*[F.lit(name) for name in EVENT_FIELDS]), "header").alias("missing"))


def write_ingested(files: DataFrame, events: DataFrame, quarantine: DataFrame, output: str) -> None:
    """Write one run: its events, its quarantined lines and, last, the list of its files.

    A run counts only once its list is written.  From then on it replaces every earlier run of the
    same files, also of those that now have no valid line.
    """
    run = run_name()
    for table, name in ((events, "events"), (quarantine, "quarantine"), (files, "files")):
        table.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{output}/{name}")


def read_ingested(spark: SparkSession, output: str, name: str = "events") -> DataFrame:
    """The ``events``, ``quarantine`` or ``files`` of every file, each from the newest run that read it."""
    # with a schema, a table that has no row yet can be read too
    stored = lambda table: spark.read.schema(f"{STORED[table]}, run string").parquet(f"{output}/{table}")
    newest = stored("files").groupBy("file_name").agg(F.max("run").alias("run"))
    return stored(name).join(newest, ["file_name", "run"], "left_semi").drop("run")


def failed_files(spark: SparkSession, output: str) -> DataFrame:
    """The files that were rejected whole, with the columns that their headers lack."""
    return read_ingested(spark, output, "files").where(F.size("missing") > 0)


def read_export_files(spark, path: str) -> DataFrame:
    """Land raw CSV files as ``(file_name, line_no, line)`` rows, numbering lines exactly.

    Files are read as text and may be split across tasks.  Each split knows its
    file and start offset; rows keep file order inside a split, so a line's
    number is the line count of the earlier splits of its file (one small row
    per split) plus its position in its own split.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first"))
    # One row per file split, so this window is small.
    before = F.sum("_n").over(Window.partitionBy("file_name").orderBy("_block")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("file_name", "_block", "_first",
                            F.coalesce(before, F.lit(0)).alias("_before"))
    n_blocks = blocks.count()
    small = F.broadcast(offsets) if n_blocks <= MAX_BROADCAST_FILES else offsets
    numbered = raw.withColumn("_local", local).join(small, ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1)).alias("line_no"),
        "line")
