"""Tokenizer expressions.

Three tokenizers are used and they differ at the edges on purpose:

* space tokens: cut at U+0020 only, keeping empty pieces before the first
  non-space character and between adjacent spaces, dropping those after the last one;
* word tokens: cut at every maximal run of characters that are not Unicode
  letters, Unicode numbers or underscore, keeping the empty pieces at either end;
* alnum terms: the maximal runs of ASCII letters and digits, each lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator class of the word tokenizer: anything but a Unicode letter, number or underscore.
WORD_SEPARATORS = r"[^\p{L}\p{N}_]+"

# A search term: a maximal run of ASCII letters and digits.
ALNUM_RUN = "[A-Za-z0-9]+"


def space_tokens(line: Column) -> Column:
    """Tokens of a line cut at single spaces (array<string>).

    An empty line gives one empty token and a line of only spaces gives none;
    otherwise trailing spaces are dropped and every space cuts, so leading and
    doubled spaces yield empty tokens. Tabs and other white space stay in tokens.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def word_tokens(line: Column) -> Column:
    """Tokens of a line cut at runs of non-word characters (array<string>), case kept."""
    return F.split(line, WORD_SEPARATORS, -1)


def alnum_terms(text: Column) -> Column:
    """ASCII letter-and-digit runs of a text, each lower-cased after extraction (array<string>).

    Lower-casing after extraction matters: a non-ASCII letter such as the Kelvin
    sign lower-cases to an ASCII letter but is a separator here.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(ALNUM_RUN), 0), lambda t: F.lower(t))


def first_character(token: Column) -> Column:
    """The first Unicode code point of a string, taken whole (Spark strings are code-point indexed)."""
    return F.substring(token, 1, 1)
