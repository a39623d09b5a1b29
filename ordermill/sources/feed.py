"""Landed delta files: physical lines to typed bronze rows.

Input is one row per physical line (``file_name``, ``landed_at``, ``line_no``,
``line``), as the landing table holds them or as the streaming reader
produces them from the files themselves.  Line 1 of each file is its header;
data fields are matched to columns by header name, so files may order their
columns differently or pad header names with blanks.

Each line is split on commas outside double quotes by one regular
expression (quoted fields keep their commas, ``""`` is a quote, an unclosed
quote runs to the end of the line), so parsing is a per-row expression that
stays in the JVM.  The header of a file reaches its data lines through a join
with one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import is_day_first_date, parse_day_first, unix_date_utc
from ordermill.schemas import SOURCE_COLUMNS, SOURCE_HEADERS

# A quoted stretch: up to its closing quote, or to the end of the line.
QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)(?:"|\z)'

# One field per match, with the comma before it.  Commas within quoted stretches
# belong to the field.  Possessive quantifiers keep matching linear in the length.
FIELD_PATTERN = rf',([^",]*+(?:{QUOTED_PATTERN}[^",]*+)*+)'

# Validity rules, in the order a rejected line reports the first it breaks.
REJECT_REASONS = ["field_count", "row_id", "date", "postal_code", "sales"]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def raw_fields(line: Column) -> Column:
    """The line's fields as written, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field's value: the quotes around quoted stretches are dropped, and
    ``""`` within them is read as ``"``."""
    bare = F.regexp_replace(F.regexp_replace(field, QUOTED_PATTERN, "$1"), '""', '"')
    return F.when(field.contains('"'), bare).otherwise(field)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (values, unquoted) and ``raw`` (as written) to each line,
    and ``kind``: 'header' for line 1, 'skipped' for lines with no non-empty
    field, 'data' otherwise."""
    df = lines.withColumn("raw", raw_fields(F.col("line")))
    df = df.withColumn("fields", F.transform("raw", unquote))
    blank = F.forall("fields", lambda f: f == F.lit(""))
    kind = F.when(F.col("line_no") == 1, "header").when(blank, "skipped").otherwise("data")
    return df.withColumn("kind", kind)


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file: for each of the 18 columns, the 1-based position of
    its header field (names trimmed, lower-cased, blanks and hyphens as '_'),
    or 0 when the header lacks it.  Only line 1 of each file is parsed."""
    headers = split_lines(lines.filter(F.col("line_no") == 1)).select(
        "file_name",
        F.transform("fields", lambda f: F.lower(F.regexp_replace(F.trim(f), "[ -]", "_"))).alias("__names"),
    )
    return headers.select(
        "file_name", *[F.array_position("__names", c).cast("int").alias(f"__pos_{c}") for c in SOURCE_COLUMNS]
    )


def header_mapping(lines: DataFrame) -> DataFrame:
    """Each file's header fields: position, raw text, trimmed name and whether
    the name is one of the 18 source headers exactly."""
    split = split_lines(lines.filter(F.col("line_no") == 1))
    known = F.array(*[F.lit(h) for h in SOURCE_HEADERS])
    exploded = split.select("file_name", F.posexplode("raw").alias("__p", "header"))
    return exploded.select(
        "file_name",
        (F.col("__p") + 1).cast("int").alias("position"),
        "header",
        F.trim(F.col("header")).alias("column_name"),
        F.array_contains(known, F.trim(F.col("header"))).alias("known"),
    )


def _value(c: str) -> Column:
    pos = F.col(f"__pos_{c}")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def reject_reason(vals: dict[str, Column]) -> Column:
    """The first rule that a line with these 18 column values breaks, or NULL.  The
    number of its fields is in the column ``fields``."""
    def empty(v: Column) -> Column:
        return v.isNull() | (v == "")

    def bad_date(v: Column) -> Column:
        return ~empty(v) & ~F.coalesce(is_day_first_date(v), F.lit(False))

    return (
        F.when(F.size("fields") != len(SOURCE_COLUMNS), "field_count")
        .when(~F.coalesce(vals["row_id"].rlike(INTEGER_PATTERN), F.lit(False)) | vals["row_id"].try_cast("long").isNull(), "row_id")
        .when(bad_date(vals["order_date"]) | bad_date(vals["ship_date"]), "date")
        .when(~empty(vals["postal_code"]) & ~vals["postal_code"].rlike(DIGITS_PATTERN), "postal_code")
        .when(~empty(vals["sales"]) & ~vals["sales"].rlike(DECIMAL_PATTERN), "sales")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its 18 raw column values (by header name),
    ``kind`` ('skipped' or 'data') and ``reason``: NULL for a loadable line,
    otherwise the first broken rule."""
    split = split_lines(lines)
    positions = header_positions(lines)
    data = split.filter(F.col("kind") != "header").join(positions, "file_name", "left")
    vals = {c: _value(c) for c in SOURCE_COLUMNS}
    return data.select(
        "file_name", "line_no", "landed_at", "line", "kind",
        F.when(F.col("kind") == "data", reject_reason(vals)).alias("reason"),
        *[vals[c].alias(f"__v_{c}") for c in SOURCE_COLUMNS],
    )


def repaired_value(column: str, value: Column) -> Column:
    """``value`` with the faults mended that can only be meant one way: a date
    written year first, an amount with a dollar sign or a decimal comma."""
    if column in ("order_date", "ship_date"):
        return F.regexp_replace(value, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", "$3/$2/$1")
    if column == "sales":
        amount = F.regexp_replace(value, r"^\$", "")
        return F.regexp_replace(amount, r"^([^,.]*),([0-9]{1,2})$", "$1.$2")
    return value


def repaired_rows(rejected: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``rejected`` lines that are valid once repaired, as bronze rows with their
    former ``reason``.  ``lines`` has at least the header of each of their files."""
    data = split_lines(rejected).join(header_positions(lines), "file_name", "left").where(F.size("fields") == len(SOURCE_COLUMNS))
    values = data.select("*", *[repaired_value(c, _value(c)).alias(f"__v_{c}") for c in SOURCE_COLUMNS])
    valid = values.where(reject_reason({c: F.col(f"__v_{c}") for c in SOURCE_COLUMNS}).isNull())
    return valid.select(*typed_columns(), "file_name", "line_no", "landed_at", "reason")


def typed_columns() -> list[Column]:
    """The 18 columns typed as in the extract; empty text becomes NULL."""
    cols = []
    for c in SOURCE_COLUMNS:
        v = F.col(f"__v_{c}")
        v = F.when(v != "", v)
        if c == "row_id":
            v = v.cast("long")
        elif c in ("postal_code", "sales"):
            v = v.cast("double")
        cols.append(v.alias(c))
    return cols


def typed_rows(classified: DataFrame) -> DataFrame:
    """Loadable lines as bronze rows: the 18 columns typed as in the extract
    (empty text becomes NULL), plus file_name, line_no and landed_at."""
    ok = classified.filter((F.col("kind") == "data") & F.col("reason").isNull())
    return ok.select(*typed_columns(), "file_name", "line_no", "landed_at")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, with the first rule each breaks."""
    bad = classified.filter((F.col("kind") == "data") & F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "landed_at", "line", "reason")


def file_summary(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: landed_at, data lines, and how many were loaded, rejected and
    skipped.  Files with only a header still get a row."""
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNull()).alias("loaded"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("kind") == "skipped").alias("skipped"),
    )
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    out = files.join(counts, "file_name", "left")
    return out.select(
        "file_name", "landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["data_lines", "loaded", "rejected", "skipped"]],
    )


def resent_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not headers, not empty) sent two or more times in total,
    compared byte for byte, with where they first and last arrived."""
    data = lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    out = data.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_name").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return out.filter(F.col("copies") >= 2)


def late_rows(rows: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Loaded feed rows whose order date lies more than ``max_lag_days`` before
    the (UTC) calendar date the file landed."""
    od = parse_day_first("order_date", strict=False)
    lag = F.datediff(unix_date_utc("landed_at"), od)
    out = rows.select("file_name", "line_no", "order_id", "product_id", od.alias("order_date"), "landed_at", lag.cast("int").alias("lag_days"))
    return out.filter(F.col("order_date").isNotNull() & (F.col("lag_days") > max_lag_days))
