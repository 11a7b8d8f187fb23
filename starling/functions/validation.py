"""Validation rules for raw rating export rows, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, trimmed from both ends of rating and ts:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# Optional sign, digits, optionally a point followed by digits: no exponent, NaN or infinity.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_DIGITS = r"^[0-9]+$"

MIN_RATING = 1.0
MAX_RATING = 5.0


def strip_white_space(value: Column) -> Column:
    return F.btrim(value, F.lit(WHITE_SPACE))


def is_plain_decimal(value: Column) -> Column:
    """True when the trimmed value is a plain decimal number."""
    return F.coalesce(strip_white_space(value).rlike(_PLAIN_DECIMAL), F.lit(False))


def rating_value(value: Column) -> Column:
    """The rating as a double, null unless it is a plain decimal in [1, 5]."""
    number = F.when(is_plain_decimal(value), strip_white_space(value).try_cast("double"))
    return F.when(number.between(MIN_RATING, MAX_RATING), number)


def is_unsigned_integer(value: Column) -> Column:
    """True when the trimmed value is all digits and fits in a bigint."""
    trimmed = strip_white_space(value)
    return F.coalesce(trimmed.rlike(_DIGITS) & trimmed.try_cast("bigint").isNotNull(), F.lit(False))


def ts_value(value: Column) -> Column:
    return F.when(is_unsigned_integer(value), strip_white_space(value).try_cast("bigint"))


def rejection_reason(user_id: Column, item_id: Column, rating: Column, ts: Column) -> Column:
    """Why a raw row is rejected, or null when it is clean.

    'missing_key' when a key is null or empty, else 'bad_rating', else 'bad_ts'.
    Keys are compared as stored: white space inside a key is part of it.
    """
    missing = (user_id.isNull() | (user_id == "") | item_id.isNull() | (item_id == ""))
    return (F.when(missing, F.lit("missing_key"))
            .when(rating_value(rating).isNull(), F.lit("bad_rating"))
            .when(ts_value(ts).isNull(), F.lit("bad_ts")))
