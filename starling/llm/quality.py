"""Quality rules: text statistics, hard limits and robust multivariate outliers.

Everything is built-in Spark SQL. Per language and source, a minimum covariance
determinant estimate (the mean and covariance of the most concentrated part of the
group, found by repeated concentration steps) describes ordinary documents; documents
far from it in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.exact_dedup import WHITE_SPACE
from starling.llm.storage import stored
from starling.operators.sizing import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURES = ("f_length", "f_word", "f_symbol", "f_line", "f_repeat")
# What ordinary prose varies by, given to every feature besides its own spread in a group: a factor of e
# in length, 5 percent in word length, three symbols per hundred words, a third in repeated lines and a
# tenth of repeated words. Without it a feature that is constant in a group would make small deviations look infinite.
LEAST_SPREAD = {"f_length": 1.0, "f_word": 0.05, "f_symbol": 0.03, "f_line": 0.3, "f_repeat": 0.1}
# A normal distribution's standard deviation over its median absolute deviation.
DEVIATION_OF_MEDIAN = 1.4826
# Median of the chi-square distribution with one degree of freedom per feature.
CHI2_MEDIAN = 4.3515


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, plus the word, symbol and repetition counts of the whole text.

    Words are runs of anything but ASCII white space; a null text has none.
    ``n_repeat_words`` counts the words inside three-word windows that occur twice or
    more in the text, the first occurrence included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    flat = F.btrim(F.regexp_replace(text, WHITE_SPACE, " "))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.withColumn("_flat", flat)
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"))
        .withColumn("_lines", lines)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .drop("text", "_lines")
        .withColumn("word_chars", F.length(F.translate("_flat", " ", "")).cast("long"))
        .withColumn("_words", F.when(F.col("_flat") == "", F.array().cast("array<string>"))
                    .otherwise(F.split("_flat", " ", -1))).drop("_flat")
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_windows", F.expr(
            "if(n_words < 3, array(), transform(slice(_words, 1, size(_words) - 2), "
            "(w, i) -> struct(xxhash64(w, _words[i + 1], _words[i + 2]) as h, i as i)))")).drop("_words")
        .withColumn("_sorted", F.expr("if(size(array_distinct(_windows.h)) = size(_windows), "
                                      "slice(_windows, 1, 0), sort_array(_windows))")).drop("_windows")
        .withColumn("_repeats", F.expr(
            "filter(_sorted, (x, k) -> (k > 0 and _sorted[k - 1].h = x.h) "
            "or (k + 1 < size(_sorted) and _sorted[k + 1].h = x.h)).i")).drop("_sorted")
        .withColumn("n_repeat_words", F.expr(
            "cast(size(array_distinct(concat(_repeats, transform(_repeats, i -> i + 1), "
            "transform(_repeats, i -> i + 2)))) as long)")).drop("_repeats"))
    return counted


def _features() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"f_length": F.log(n), "f_word": F.log1p(F.col("word_chars") / n),
            "f_symbol": F.log1p(F.col("n_symbols") / n), "f_line": F.log1p(F.col("n_dup_lines")),
            "f_repeat": F.col("n_repeat_words") / n}


def _root(of: DataFrame) -> DataFrame:
    """Adds the lower Cholesky factor ``l_i_j`` of the covariances ``c_i_j``."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            of = of.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return of


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Adds ``d2``, the squared Mahalanobis distance to the estimate of the row's group."""
    joined = rows.join(broadcast_if_small(estimate), ["g_lang", "g_source"])
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    d2 = sum((F.col(f"z_{i}") ** 2 for i in range(1, len(FEATURES))), F.col("z_0") ** 2)
    if "scale" in estimate.columns:
        d2 = d2 / F.col("scale")
    return joined.select(*rows.columns, d2.alias("d2"))


def _medians(rows: DataFrame) -> DataFrame:
    """An estimate from medians and median deviations alone, which up to half of a group can't mislead."""
    keys = ["g_lang", "g_source"]

    def median(of: Column) -> Column:
        return F.percentile_approx(of, 0.5, 2000)

    middle = stored(rows.groupBy(*keys).agg(*[median(F.col(f)).alias(f"m_{i}") for i, f in enumerate(FEATURES)]), "medians")
    spread = [F.sqrt((DEVIATION_OF_MEDIAN * median(F.abs(F.col(f) - F.col(f"m_{i}")))) ** 2 + LEAST_SPREAD[f] ** 2).alias(f"l_{i}_{i}")
              for i, f in enumerate(FEATURES)]
    apart = [F.lit(0.0).alias(f"l_{i}_{j}") for i in range(len(FEATURES)) for j in range(i)]
    around = rows.join(broadcast_if_small(middle), keys).groupBy(*keys, *[f"m_{i}" for i in range(len(FEATURES))])
    return around.agg(*spread).select("*", *apart)


def covariance_estimates(rows: DataFrame, steps: int = 4, share: float = 0.5) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``(g_lang, g_source)``.

    Starts from a group's medians; each concentration step keeps the ``share`` of rows
    nearest to the last estimate and estimates again, which never raises the
    determinant. Returns the means, the Cholesky factor and ``scale``, the factor that
    makes the median squared distance that of a normal distribution.
    """
    keys = ["g_lang", "g_source"]
    estimate = stored(_medians(rows), "start")
    for step in range(steps + 1):
        near = _with_distance(rows, estimate)
        limits = stored(near.groupBy(*keys).agg(
            F.percentile_approx("d2", F.array(F.lit(0.5), F.lit(share)), 2000).alias("q")), "distance-quantiles")
        if step == steps:
            return estimate.join(limits.select(*keys, F.greatest(F.lit(1.0), F.col("q")[0] / CHI2_MEDIAN).alias("scale")), keys)
        chosen = near.join(broadcast_if_small(limits), keys).where(F.col("d2") <= F.col("q")[1])
        sums = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)]
        for i, a in enumerate(FEATURES):
            for j, b in enumerate(FEATURES[: i + 1]):
                cov = F.covar_pop(a, b)
                sums.append((cov + F.lit(LEAST_SPREAD[a] ** 2) if i == j else cov).alias(f"c_{i}_{j}"))
        estimate = stored(_root(chosen.groupBy(*keys).agg(*sums)).drop(
            *[f"c_{i}_{j}" for i in range(len(FEATURES)) for j in range(i + 1)]), "covariance")


def quality_verdicts(docs: DataFrame, max_distance: float = 8.0) -> DataFrame:
    """One row per document with its statistics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts with over half of their words
    in repeated three-word windows. Of the rest, documents further than
    ``max_distance`` (in standard deviations) from the ordinary documents of their
    language and source are rejected. Null languages and sources form groups of their
    own, a group's rows that are all alike are all kept, and a null text fails the base.
    """
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # keys are tagged, so that a null one is not mixed up with an empty string
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    rows = stored(counted.withColumn("base_failed", failed).withColumns(_features())
                  .withColumn("g_lang", key("lang")).withColumn("g_source", key("source"))
                  .drop("lang", "source"), "text-statistics")
    passed = rows.where(~F.col("base_failed"))
    judged = _with_distance(passed, covariance_estimates(passed.select("g_lang", "g_source", *FEATURES)))
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    near = F.sqrt(F.col("d2")) <= max_distance
    return judged.select(*out, near.alias("kept"), F.sqrt("d2").alias("distance")).unionByName(
        rows.where("base_failed").select(*out, F.lit(False).alias("kept"),
                                         F.lit(None).cast("double").alias("distance")))
