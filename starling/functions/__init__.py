"""Column expressions shared by the operators: all built-in Spark SQL functions."""

from starling.functions.tokenize import (
    ALNUM_RUN, WORD_SEPARATORS, alnum_terms, first_character, space_tokens, word_tokens,
)
from starling.functions.validation import (
    is_plain_decimal, is_unsigned_integer, rejection_reason, strip_white_space,
)
from starling.functions.hashing import split_hash

__all__ = [
    "ALNUM_RUN", "WORD_SEPARATORS", "alnum_terms", "first_character", "space_tokens",
    "word_tokens", "is_plain_decimal", "is_unsigned_integer", "rejection_reason",
    "strip_white_space", "split_hash",
]
