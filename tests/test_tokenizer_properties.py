"""The tokenizers against plain-Python models of the same rules, on generated lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starling.functions.tokenize import alnum_terms, space_tokens, word_tokens

# Characters that sit on the edges of the rules: spaces, tabs, punctuation, underscore,
# accented, non-Latin and full-width letters, digits of other scripts, emoji, a
# zero-width space and a combining mark.
ALPHABET = list("aZ09 _,.'-\t") + ["é", "ß", "Ω", "я", "中", "Ａ", "٣", "Ⅻ", "😀", "​", "́", "İ"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)


def space_model(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def word_model(line):
    return re.split(r"[^\w]+", line)


def alnum_model(line):
    return [t.lower() for t in re.findall(r"[A-Za-z0-9]+", line)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_tokenizers_match_models(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", space_tokens(F.col("line")).alias("s"), word_tokens(F.col("line")).alias("w"),
                     alnum_terms(F.col("line")).alias("a")).orderBy("i").collect()
    for r, line in zip(rows, lines):
        assert r.s == space_model(line), line
        assert r.w == word_model(line), line
        assert r.a == alnum_model(line), line
