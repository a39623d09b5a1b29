"""Rule checks over order lines: missing values, ID formats, test customers,
conflicting attributes and the invariants silver promises."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import id_prefix, is_test_customer, name_initials, parse_day_first, customer_drop_reason
from ordermill.operators.joins import null_safe_join
from ordermill.schemas import GOLD_RULES, ORDER_LINE_KEY, PRODUCT_MAX_LENGTHS

PLACE_COLUMNS = ["customer_id", "customer_name", "country", "city", "state", "region", "postal_code"]


def postal_code_null_rows(df: DataFrame) -> DataFrame:
    """Customer and place of every row without a postal code."""
    return df.filter(F.col("postal_code").isNull()).select(*PLACE_COLUMNS)


def location_lookup_rows(df: DataFrame, city: str, state: str, region: str) -> DataFrame:
    """Customer and place of the rows at one city, state and region (exact
    match; NULL never matches)."""
    cond = (F.col("city") == city) & (F.col("state") == state) & (F.col("region") == region)
    return df.filter(cond).select(*PLACE_COLUMNS)


def shipped_before_ordered_count(df: DataFrame) -> DataFrame:
    """Rows whose ship date is strictly before the order date (dates parsed
    day-first; rows with a NULL or unparseable date do not count)."""
    order = parse_day_first("order_date", strict=False)
    ship = parse_day_first("ship_date", strict=False)
    return df.agg(F.count_if(ship < order).cast("long").alias("inversions"))


def rows_with_prefix(df: DataFrame, col: str = "order_id", prefix: str = "CA") -> DataFrame:
    """Rows whose ``col`` starts with ``prefix`` (case-sensitive)."""
    return df.filter(F.col(col).startswith(prefix))


def distinct_prefixes(df: DataFrame, col: str = "order_id", sep: str = "-") -> DataFrame:
    """Distinct text before the first ``sep``; a NULL ID gives one NULL prefix."""
    return df.select(id_prefix(col, sep).alias("prefix")).distinct()


def has_other_initials(customer_id: Column | str) -> Column:
    """Whether an ID's prefix differs from the initials of ``customer_name``;
    NULL where either is missing."""
    return id_prefix(customer_id) != name_initials("customer_name")


def customer_initials_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose customer-ID prefix differs from the name's initials
    (case-sensitive; repeats kept; NULL IDs and names excluded)."""
    return df.filter(has_other_initials("customer_id")).select("customer_id", "customer_name")


def customer_name_initials(df: DataFrame) -> DataFrame:
    """Initials of every distinct non-NULL customer name."""
    names = df.select("customer_name").filter(F.col("customer_name").isNotNull()).distinct()
    return names.select("customer_name", name_initials("customer_name").alias("initials"))


def repaired_customer_id(id_col: str = "customer_id", name_col: str = "customer_name"):
    """The ID with its text before the first '-' replaced by the name's
    initials; everything from the first '-' on is kept.  Built by
    concatenation, so '$' or a backslash in a name is taken literally."""
    cid = F.col(id_col)
    hyphen = F.instr(cid, "-")
    rest = F.when(hyphen > 0, F.expr(f"substring({id_col}, instr({id_col}, '-'))")).otherwise(F.lit(""))
    return F.concat(name_initials(name_col), rest)


def customer_id_prefix_repair(mismatches: DataFrame) -> DataFrame:
    """One proposed ID per distinct (customer_id, customer_name) mismatch."""
    pairs = mismatches.select("customer_id", "customer_name").distinct()
    return pairs.select("customer_id", "customer_name", repaired_customer_id().alias("repaired_id"))


def test_customer_rows(df: DataFrame) -> DataFrame:
    """Rows the silver build drops as test data, with the reason."""
    reason = customer_drop_reason("customer_name")
    return df.select("row_id", "customer_id", "customer_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def order_prefix_merges(df: DataFrame) -> DataFrame:
    """Orders seen under both country prefixes: per order rest (the ID after
    its first two characters), rows under 'CA' and under 'US'."""
    oid = F.col("order_id")
    tagged = df.filter(oid.startswith("CA") | oid.startswith("US")).select(
        F.expr("substring(order_id, 3)").alias("__rest"), oid.startswith("CA").alias("__ca")
    )
    counts = tagged.groupBy("__rest").agg(
        F.count_if(F.col("__ca")).cast("long").alias("ca_rows"),
        F.count_if(~F.col("__ca")).cast("long").alias("us_rows"),
    )
    return counts.filter((F.col("ca_rows") > 0) & (F.col("us_rows") > 0)).select(
        F.concat(F.lit("US"), F.col("__rest")).alias("merged_id"), "ca_rows", "us_rows"
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ORDER_LINE_KEY) -> DataFrame:
    """Key tuples occurring in two or more rows (NULL equal to NULL), with ``count``."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def attribute_conflicts(
    df: DataFrame,
    key: str,
    attrs: Sequence[str],
    extra_aggs: dict | None = None,
    skip_null_key: bool = False,
) -> DataFrame:
    """Distinct (key, attrs...) tuples, with ``line_count``, for every key that
    has two or more such tuples (NULL equal to NULL; text compared exactly).

    Rows are first reduced to one per tuple; the tuples of each key are then
    counted, and the keys with several are joined back.
    """
    src = df.filter(F.col(key).isNotNull()) if skip_null_key else df
    aggs = [F.count(F.lit(1)).alias("line_count")]
    for name, agg in (extra_aggs or {}).items():
        aggs.append(agg.alias(name))
    tuples = src.groupBy(key, *attrs).agg(*aggs)
    several = tuples.groupBy(key).agg(F.count(F.lit(1)).alias("__tuples")).filter("__tuples > 1").drop("__tuples")
    return null_safe_join(tuples, several, [key], "inner")


def product_name_conflicts(silver: DataFrame) -> DataFrame:
    """Non-NULL product IDs with more than one (name, category, sub-category)."""
    return attribute_conflicts(silver, "product_id", ["product_name", "category", "sub_category"], skip_null_key=True)


def customer_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Customer IDs (NULL included) with more than one (name, segment)."""
    return attribute_conflicts(
        silver, "customer_id", ["customer_name", "segment"], {"last_order_date": F.max("order_date")}
    )


def product_constraint_violations(candidates: DataFrame, max_lengths: dict[str, int] = PRODUCT_MAX_LENGTHS) -> DataFrame:
    """Rows of the product dimension that would break its rules: a non-NULL
    product_id with more than one candidate tuple ('duplicate_key'), or a
    text longer than its column allows ('too_long', lengths in characters)."""
    dup = (
        candidates.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter("__n > 1")
        .select("product_id", F.lit("duplicate_key").alias("rule"), F.lit("product_id").alias("column_name"))
    )
    checks = [
        F.when(F.length(F.col(c)) > n, F.lit(c)) for c, n in max_lengths.items()
    ]
    long_ = (
        candidates.select("product_id", F.explode(F.array(*checks)).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
        .select("product_id", F.lit("too_long").alias("rule"), "column_name")
        .distinct()
    )
    return dup.unionByName(long_)


def dimension_violations(candidates: dict[str, DataFrame]) -> DataFrame:
    """Values that break a rule of the gold dimension they are meant for: one
    row per table_name, column_name, rule ('too_long' or 'not_unique') and
    value, with the number of candidates that have it.  NULL breaks none."""
    found = []
    for table, rows in candidates.items():
        unique, most = GOLD_RULES[table]
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(n).alias("most"), F.lit(c == unique).alias("unique"))
            for c, n in most.items()
        ])
        counted = (
            rows.select(F.explode(cells).alias("cell")).select("cell.*").where("value is not null")
            .groupBy("column_name", "value", "most", "unique").agg(F.count(F.lit(1)).alias("candidates"))
        )
        broken = F.array_compact(F.array(
            F.when(F.char_length("value") > F.col("most"), F.lit("too_long")),
            F.when(F.col("unique") & (F.col("candidates") > 1), F.lit("not_unique")),
        ))
        found.append(counted.select(F.lit(table).alias("table_name"), "column_name", F.explode(broken).alias("rule"), "value", "candidates"))
    return reduce(DataFrame.unionByName, found)


def silver_quality_checks(silver: DataFrame) -> DataFrame:
    """The invariants silver promises, one row per check with its violation
    count and whether it passed ('shipped_before_ordered' is informational)."""
    source_cols = [
        c for c in silver.columns
        if not c.startswith("data_ingestion_timestamp") and not c.startswith("potential_")
    ]
    blank = F.lit(True)
    for c in source_cols:
        blank = blank & F.col(c).isNull()
    one_pass = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("blank_rows"),
        F.count_if(F.col("postal_code").isNull()).alias("postal_code_null"),
        F.count_if(F.col("order_id").startswith("CA")).alias("ca_prefix"),
        F.count_if(is_test_customer("customer_name")).alias("test_customer"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("shipped_before_ordered"),
    )
    data_cols = [c for c in silver.columns if not c.startswith("data_ingestion_timestamp")]

    def surplus(cols):
        # Rows beyond the first of each group: rows minus distinct tuples.
        groups = silver.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("v"))

    def checks_of(frame, names):
        pairs = [
            F.struct(
                F.lit(n).alias("check"),
                F.col(n).cast("long").alias("violations"),
                (F.lit(True) if n == "shipped_before_ordered" else (F.col(n) == 0)).alias("passed"),
            )
            for n in names
        ]
        return frame.select(F.explode(F.array(*pairs)).alias("__c")).select("__c.*")

    parts = [
        checks_of(one_pass, ["blank_rows", "postal_code_null", "ca_prefix", "test_customer", "shipped_before_ordered"]),
        checks_of(surplus(data_cols).withColumnRenamed("v", "duplicate_rows"), ["duplicate_rows"]),
        checks_of(surplus(ORDER_LINE_KEY).withColumnRenamed("v", "duplicate_key"), ["duplicate_key"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correction_diffs(rows: DataFrame) -> DataFrame:
    """Order lines whose sales or order date the delta files changed (NULL equal
    to NULL), with the old and new values.

    ``rows`` are cleaned rows of the extract and of the delta files, which
    ``landed`` tells apart.  One aggregation finds each line's latest row of the
    extract and of both; lines that only the delta files have are left out.
    """
    rest = [c for c in rows.columns if c not in (*ORDER_LINE_KEY, "landed")]
    row = F.struct(*[F.col(c).alias(f"by_{c}") for c in ("order_date", "landed_at", "row_id")], *rest)
    latest = rows.groupBy(*ORDER_LINE_KEY).agg(F.max(F.when(~F.col("landed"), row)).alias("old"), F.max(row).alias("new"))
    same = F.col("old.sales").eqNullSafe(F.col("new.sales")) & F.col("old.order_date").eqNullSafe(F.col("new.order_date"))
    return latest.where(F.col("old").isNotNull() & ~same).select(
        *ORDER_LINE_KEY, *[F.col(f"{age}.{c}").alias(f"{age}_{c}") for c in ("sales", "order_date") for age in ("old", "new")]
    )
