"""Column expressions for JSON key tests, number text and display formatting.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number text: optional minus sign, digits with an optional fraction or a
# fraction alone, then an optional exponent. No spaces, no decimal comma.
NUMBER_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer written as digits with an optional minus sign.
INTEGER_TEXT = r"^-?[0-9]+$"
# Plain digits, leading zeros allowed.
DIGITS_TEXT = r"^[0-9]+$"

MAX_STORED_CHARS = 255


def has_key(keys: Column, name: str) -> Column:
    """True when a key list (from ``json_object_keys``) holds ``name``; false when the list is null."""
    return F.coalesce(F.array_contains(keys, F.lit(name)), F.lit(False))


#: Follows the text in one array, to show that the array ends there and nowhere before.
_END = "end of the text"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, fields: str) -> Column:
    """The fields of a text that is one JSON object with nothing but white space around it, else null.

    Spark's JSON functions stop reading where a value ends. So the text is read
    as the first of two elements of an array: whatever follows the object
    breaks the array or changes its length or its last element. The array is a
    lambda's argument, since an expression used several times may be evaluated
    as often, and reading the text is what costs.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"_end": "{_END}"}}]')),
                       f"ARRAY<STRUCT<{fields}, _end: STRING>>", _STRICT)

    def first(read: Column) -> Column:
        whole = (F.size(read) == 2) & (F.get(read, F.lit(1))["_end"] == _END)
        return F.when(whole, F.get(read, F.lit(0)))

    return F.get(F.transform(F.array(both), first), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object with nothing but white space around it."""
    return json_object(text, "_any: STRING").isNotNull()


def is_number_text(text: Column) -> Column:
    """True when ``text`` is number text as defined by ``NUMBER_TEXT``."""
    return F.coalesce(F.regexp_like(text, F.lit(NUMBER_TEXT)), F.lit(False))


def integer_or_null(text: Column, type_name: str = "int") -> Column:
    """An integer written as text (JSON number or quoted number), else null."""
    return F.when(F.regexp_like(text, F.lit(INTEGER_TEXT)), text.try_cast(type_name))


def is_int64_text(text: Column) -> Column:
    """True when ``text`` is plain digits within the signed 64-bit range."""
    return F.coalesce(F.regexp_like(text, F.lit(DIGITS_TEXT)) & text.try_cast("bigint").isNotNull(),
                      F.lit(False))


def too_long(text: Column) -> Column:
    """True when a string would not fit a 255-character column (code points counted)."""
    return F.coalesce(F.length(text) > MAX_STORED_CHARS, F.lit(False))


def utc_date(time: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def size_or_zero(arr: Column) -> Column:
    """Length of an array or map, 0 when it is null."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def rounded_share_units(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to four decimals, in units of 1/10000.

    Integer arithmetic keeps the rounding exact for non-negative counts:
    ``floor((20000 * n + d) / (2 * d))``. Null when ``den`` is 0 or null.
    """
    n = num.cast("bigint")
    d = den.cast("bigint")
    return F.when(d > 0, F.floor((n * 20000 + d) / (d * 2)).cast("bigint"))


def percent_text(num: Column, den: Column) -> Column:
    """Share ``num / den`` as display text with two decimals, e.g. ``33.33%``; null stays null."""
    units = rounded_share_units(num, den)
    return F.when(units.isNotNull(), F.concat(
        (units / 100).cast("bigint").cast("string"), F.lit("."),
        F.lpad((units % 100).cast("string"), 2, "0"), F.lit("%")))
