"""Column expressions for parsing and normalizing HTTP request log fields."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    expr,
    lit,
    lower,
    map_entries,
    nullif,
    split,
    transform,
    translate,
    trim,
    when,
)

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowered).otherwise(text)


def lowercase_map_keys(map_col: Column | str) -> Column:
    """Return the lowercased keys of a parameter or cookie map in order, with null where the value is null."""
    entries = map_entries(map_col)
    return transform(
        entries,
        lambda entry: when(entry["value"].isNotNull(), ascii_lower(entry["key"])),
    )


def get_value_ignore_case(map_expr: str, keys_expr: str, key_expr: str) -> Column:
    """Return the first non-null map value whose key matches the lowercase ``key_expr``, ignoring case.

    All three arguments are SQL expressions. ``keys_expr`` must evaluate to the map's ``lowercase_map_keys``.
    """
    return expr(
        f"get(map_values({map_expr}), int(array_position({keys_expr}, {key_expr})) - 1)"
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def ip_number(address: Column) -> Column:
    """Convert a dotted IPv4 address to a big-endian integer; 0 if null or empty, and null if malformed."""
    octets = split(address, r"\.")
    value = aggregate(
        octets,
        lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet.cast("bigint"),
    )
    return when(null_if_empty(address).isNull(), 0).when(address.rlike(_IPV4), value)


def contact(email: Column) -> Column:
    """Normalize an email address into a contact key: lowercased, trimmed, and null if empty."""
    return null_if_empty(trim(lower(email)))
