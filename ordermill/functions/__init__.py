"""Column-level functions: money rounding, date parsing, ID and name helpers."""

from ordermill.functions.columns import (
    DAY_FIRST_PATTERN,
    TEST_CUSTOMER_WORDS,
    double_text,
    id_prefix,
    is_day_first_date,
    is_test_customer,
    name_initials,
    parse_day_first,
    postal_code_text,
    replace_prefix,
    round_cents,
    customer_drop_reason,
    unix_date_utc,
)

__all__ = [
    "DAY_FIRST_PATTERN",
    "TEST_CUSTOMER_WORDS",
    "double_text",
    "id_prefix",
    "is_day_first_date",
    "is_test_customer",
    "name_initials",
    "parse_day_first",
    "postal_code_text",
    "replace_prefix",
    "round_cents",
    "customer_drop_reason",
    "unix_date_utc",
]
