"""Column expressions shared by the cleaning, profiling and pricing jobs.

Every function here returns a ``Column`` built from Spark's own functions, so
it stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a customer as test data, in the order a drop reason reports them.
TEST_CUSTOMER_WORDS = ["test", "sample", "demo", "example"]

# Day-first dates as the source system writes them: one- or two-digit day and
# month, four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c) -> Column:
    """Round money to cents the way the warehouse always has: scale by 100,
    round half away from zero to a whole number, scale back, all in doubles.

    ``round(x, 2)`` is not the same: it rounds the decimal text of ``x``, so
    1.005 would give 1.01 where the scaled formula gives 1.0.
    """
    return F.round(_col(c) * F.lit(100.0), 0) / F.lit(100.0)


def postal_code_text(c, fill: str = "N/A") -> Column:
    """Postal code as integer text (leading zeros are lost), ``fill`` when NULL."""
    return F.coalesce(_col(c).cast("double").cast("long").cast("string"), F.lit(fill))


def replace_prefix(c, old: str = "CA", new: str = "US") -> Column:
    """Rewrite a leading ``old`` to ``new``; the text elsewhere is untouched."""
    col = _col(c)
    return F.when(col.startswith(old), F.concat(F.lit(new), col.substr(len(old) + 1, 1 << 30))).otherwise(col)


def is_day_first_date(c) -> Column:
    """True when the text is a real day/month/year date."""
    return parse_day_first(c, strict=False).isNotNull()


def parse_day_first(c, strict: bool = True) -> Column:
    """Parse ``d/m/yyyy`` text (one- or two-digit day and month) to a date.

    With ``strict`` a non-NULL text that is not a real date fails the job;
    otherwise it becomes NULL.  The parts are put in year-month-day order and
    cast, which is several times faster than parsing by a format.
    """
    col = _col(c)
    month = F.substring_index(F.substring_index(col, "/", 2), "/", -1)
    year_first = F.concat_ws("-", F.substring_index(col, "/", -1), month, F.substring_index(col, "/", 1))
    parsed = F.when(col.rlike(DAY_FIRST_PATTERN), year_first.try_cast("date"))
    if not strict:
        return parsed
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable day/month/year date: "), col)),
    ).otherwise(parsed).cast("date")


def name_initials(c) -> Column:
    """First character of the first and of the last space-separated token.

    No trimming: a leading space gives an empty first initial, a trailing one an
    empty last initial, and a one-word name repeats its initial.
    """
    col = _col(c)
    first = F.substring(F.substring_index(col, " ", 1), 1, 1)
    last = F.substring(F.substring_index(col, " ", -1), 1, 1)
    return F.concat(first, last)


def id_prefix(c, sep: str = "-") -> Column:
    """Text before the first ``sep``, or the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def customer_drop_reason(c, words=TEST_CUSTOMER_WORDS) -> Column:
    """Why a customer name marks test data: 'null_name', the first keyword it
    contains (lower-cased, even inside a word), or NULL for a real customer."""
    col = _col(c)
    lowered = F.lower(col)
    expr = F.when(col.isNull(), F.lit("null_name"))
    for w in words:
        expr = expr.when(lowered.contains(w), F.lit(w))
    return expr


def is_test_customer(c, words=TEST_CUSTOMER_WORDS) -> Column:
    """True for a NULL name or one containing a test keyword."""
    return customer_drop_reason(c, words).isNotNull()


def double_text(c) -> Column:
    """A double as its shortest round-trip decimal text: '.0' for whole values,
    never scientific notation.

    Spark writes doubles the way Java does, switching to ``d.dddE±n`` below
    1e-3 and from 1e7 on; those are expanded back to plain decimals here.
    """
    # Adding 0.0 turns -0.0 into 0.0, so zero has one spelling.
    s = (_col(c).cast("double") + F.lit(0.0)).cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mant = F.regexp_extract(body, r"^([0-9.]+)E", 1)
    exp = F.regexp_extract(body, r"E(-?[0-9]+)$", 1).cast("int")
    int_part = F.regexp_extract(mant, r"^([0-9]+)", 1)
    frac_part = F.regexp_replace(F.regexp_extract(mant, r"\.([0-9]*)$", 1), "0+$", "")
    digits = F.concat(int_part, frac_part)
    n_int = F.length(int_part)
    # Negative exponent: 0.000ddd
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), F.regexp_replace(digits, "0+$", ""))
    # Positive exponent: move the point right, padding with zeros.
    point = n_int + exp
    padded = F.rpad(digits, F.greatest(point, F.length(digits)), "0")
    head = F.substring(padded, F.lit(1), point)
    rest = F.regexp_replace(F.substring(padded, point + 1, F.lit(1 << 30)), "0+$", "")
    large = F.concat(head, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    expanded = F.when(exp < 0, small).otherwise(large)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(
        body.contains("E"), F.concat(sign, expanded)
    ).otherwise(s)


def unix_date_utc(c) -> Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))
