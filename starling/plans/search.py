"""Search jobs: review documents, the TF-IDF index, cosine scores and top-k rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import search as ops
from starling.operators.postings import search_index, store_index
from starling.operators.terms import STOPWORDS_FILE, all_queries, query_terms, stop_words, term_file_terms
from starling.session import checkpoint, work_path
from starling.sources.results import write_csv_rows
from starling.sources.reviews import read_reviews_json
from starling.sources.tables import read_table
from starling.sources.text import read_term_files

DEFAULT_QUERY = "queries/q01.txt"


def review_search_job(spark: SparkSession, reviews: DataFrame, term_files: DataFrame, output: str,
                      query_file: str = DEFAULT_QUERY, k: int = ops.DEFAULT_K) -> DataFrame:
    """Rank review documents for one query file and write 'doc_id,score' lines in rank order."""
    terms = term_file_terms(term_files)
    docs = ops.reviews_to_documents(reviews)
    top = ops.search(docs, stop_words(terms), query_terms(terms, query_file), k)
    top = checkpoint(top)
    write_csv_rows(top, output, "rank", ["doc_id", "score"])
    return top


def review_search_files(spark: SparkSession, reviews_path: str, stopwords_path: str, query_path: str,
                        output: str, k: int = ops.DEFAULT_K) -> DataFrame:
    """Entry point: JSON reviews, a stop-word file and a query file -> top-k lines under ``output``."""
    stop = read_term_files(spark, stopwords_path).withColumn("file", F.lit(STOPWORDS_FILE))
    query = read_term_files(spark, query_path).withColumn("file", F.lit("query"))
    return review_search_job(spark, read_reviews_json(spark, reviews_path), stop.unionByName(query),
                             output, "query", k)


def index_reviews_job(reviews: DataFrame, stop: DataFrame, index: str) -> None:
    """Store the normalised search index of review records by term, for many searches later on."""
    weights, _ = ops.build_index(ops.reviews_to_documents(reviews), stop)
    store_index(ops.l2_normalize(weights), index)


def index_reviews_files(spark: SparkSession, reviews_path: str, stopwords_path: str, index: str) -> None:
    """Entry point: JSON reviews and a stop-word file -> a stored index."""
    stop = term_file_terms(read_term_files(spark, stopwords_path)).select("term")
    index_reviews_job(read_reviews_json(spark, reviews_path), stop, index)


def search_index_files(spark: SparkSession, index: str, queries_path: str, output: str, k: int = ops.DEFAULT_K) -> DataFrame:
    """Entry point: a stored index and a folder of query files -> their top k as Parquet under ``output``."""
    queries = term_file_terms(read_term_files(spark, queries_path)).select(F.col("file").alias("query_file"), "term")
    search_index(spark, index, queries, k).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# --- queries over a folder of tables ------------------------------------------------------

def _terms(spark: SparkSession, tables: str) -> DataFrame:
    return term_file_terms(read_table(spark, tables, "term_files"))


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return ops.reviews_to_documents(read_table(spark, tables, "reviews"))


def _tf(spark: SparkSession, tables: str) -> DataFrame:
    docs = _documents(spark, tables)
    content = ops.content_tokens(ops.tokens_alnum(docs), stop_words(_terms(spark, tables)))
    return ops.term_frequencies(content)


def term_file_terms_query(spark: SparkSession, tables: str) -> DataFrame:
    return _terms(spark, tables)


def reviews_to_documents(spark: SparkSession, tables: str) -> DataFrame:
    return _documents(spark, tables)


def tokens_alnum(spark: SparkSession, tables: str) -> DataFrame:
    return ops.tokens_alnum(_documents(spark, tables))


def content_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return ops.content_tokens(ops.tokens_alnum(_documents(spark, tables)), stop_words(_terms(spark, tables)))


def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return _tf(spark, tables)


def document_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return ops.document_frequencies(_tf(spark, tables))


def tf_idf(spark: SparkSession, tables: str) -> DataFrame:
    return ops.tf_idf(_tf(spark, tables), ops.document_count(_documents(spark, tables)))


def tf_idf_normalized(spark: SparkSession, tables: str) -> DataFrame:
    return ops.l2_normalize(tf_idf(spark, tables))


def cosine_scores(spark: SparkSession, tables: str, query_file: str = DEFAULT_QUERY) -> DataFrame:
    return ops.cosine_scores(tf_idf_normalized(spark, tables), query_terms(_terms(spark, tables), query_file))


def review_search_top20(spark: SparkSession, tables: str, query_file: str = DEFAULT_QUERY) -> DataFrame:
    """The search job over the reviews and term-files tables, output lines written to a work folder."""
    return review_search_job(spark, read_table(spark, tables, "reviews"), read_table(spark, tables, "term_files"),
                             work_path(spark, "review_search_top20"), query_file, ops.DEFAULT_K)


def batch_search_all_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Every query file ranked against one shared normalised review index."""
    # the search reads the index twice; stored, it is built once
    index = work_path(spark, "review_index")
    tf_idf_normalized(spark, tables).write.parquet(index)
    return ops.batch_search(spark.read.parquet(index), all_queries(_terms(spark, tables)))


def search_stored_index(spark: SparkSession, tables: str) -> DataFrame:
    """Every query file answered from an index that is stored by term, of which only the queries' terms are read."""
    index = work_path(spark, "review_postings")
    index_reviews_job(read_table(spark, tables, "reviews"), stop_words(_terms(spark, tables)), index)
    return search_index(spark, index, all_queries(_terms(spark, tables)))


# Stop words and query of the shared-documents search.
SHARED_STOP_WORDS = ["the", "of", "and", "a", "in", "on", "to", "is"]
SHARED_QUERY = ["anat", "oure", "heat", "zzzzqq"]


def search_shared_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Top-20 search over the shared documents table (doc_id bigint, text) with a fixed query."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    stop = spark.createDataFrame([(t,) for t in SHARED_STOP_WORDS], "term string")
    query = spark.createDataFrame([(t,) for t in SHARED_QUERY], "term string")
    return ops.search(docs, stop, query, ops.DEFAULT_K)


# --- result SQL (DuckDB) ---------------------------------------------------------------

_TERMS_CTE = r"""
terms AS (
  SELECT DISTINCT file, lower(unnest(regexp_split_to_array(line, '[^\p{L}\p{N}_]+'))) AS term
  FROM term_files),
docs AS (
  SELECT reviewer_id || '-' || asin AS doc_id, concat_ws(' ', review_text, summary) AS text
  FROM reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL),
toks AS (
  SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS term FROM docs),
content AS (
  SELECT doc_id, term FROM toks
  WHERE term <> '' AND term NOT IN (SELECT term FROM terms WHERE file = 'stopwords.txt')),
tf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM content GROUP BY ALL),
df AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term),
w AS (
  SELECT doc_id, term, (1 + log10(tf)) * log10((SELECT count(*) FROM docs) / df) AS weight
  FROM tf JOIN df USING (term)),
u AS (
  SELECT doc_id, term,
         coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)), 0), 0) AS weight
  FROM w)"""

# Distinct lower-cased terms of every query and stop-word file.
TERM_FILE_TERMS_SQL = f"WITH {_TERMS_CTE} SELECT file, term FROM terms"
# Review records as documents.
REVIEWS_TO_DOCUMENTS_SQL = f"WITH {_TERMS_CTE} SELECT doc_id, text FROM docs"
# Lower-cased ASCII letter-digit terms of every document row.
TOKENS_ALNUM_SQL = f"WITH {_TERMS_CTE} SELECT doc_id, term FROM toks"
# Document terms without stop words.
CONTENT_TOKENS_SQL = f"WITH {_TERMS_CTE} SELECT doc_id, term FROM content"
# Term frequency per document.
TERM_FREQUENCIES_SQL = f"WITH {_TERMS_CTE} SELECT doc_id, term, tf FROM tf"
# Documents per term.
DOCUMENT_FREQUENCIES_SQL = f"WITH {_TERMS_CTE} SELECT term, df FROM df"
# Log-TF times log-IDF weights.
TF_IDF_SQL = f"WITH {_TERMS_CTE} SELECT doc_id, term, weight FROM w"
# Unit-length weights.
TF_IDF_NORMALIZED_SQL = f"WITH {_TERMS_CTE} SELECT doc_id, term, weight FROM u"
# Cosine score of every indexed document against the first query file.
COSINE_SCORES_SQL = f"""WITH {_TERMS_CTE},
q AS (SELECT term FROM terms WHERE file = 'queries/q01.txt')
SELECT doc_id, sum(CASE WHEN term IN (SELECT term FROM q) THEN weight ELSE 0 END)
               / sqrt((SELECT count(*) FROM q)) AS score
FROM u GROUP BY doc_id"""

_TIE_ORDER = """CASE WHEN score > 0 THEN floor(log10(score)) ELSE -400 END DESC,
       CASE WHEN score > 0 THEN round(score / pow(10, floor(log10(score))), 12) ELSE 0 END DESC,
       doc_id"""

# Top 20 of the first query's cosine scores, ties by doc_id.
REVIEW_SEARCH_TOP20_SQL = f"""WITH {_TERMS_CTE},
q AS (SELECT term FROM terms WHERE file = 'queries/q01.txt'),
s AS (SELECT doc_id, sum(CASE WHEN term IN (SELECT term FROM q) THEN weight ELSE 0 END)
                     / sqrt((SELECT count(*) FROM q)) AS score FROM u GROUP BY doc_id)
SELECT (row_number() OVER (ORDER BY {_TIE_ORDER}))::INTEGER AS rank, doc_id, score
FROM s ORDER BY rank LIMIT 20"""

# Top 20 per query file against the shared index.
BATCH_SEARCH_ALL_QUERIES_SQL = f"""WITH {_TERMS_CTE},
q AS (SELECT file AS query_file, term FROM terms WHERE starts_with(file, 'queries/')),
qs AS (SELECT query_file, count(*) AS n FROM q GROUP BY query_file),
s AS (
  SELECT qs.query_file, d.doc_id,
         coalesce(sum(u.weight) FILTER (WHERE q.term IS NOT NULL), 0) / sqrt(any_value(qs.n)) AS score
  FROM qs CROSS JOIN (SELECT DISTINCT doc_id FROM u) d
  LEFT JOIN u ON u.doc_id = d.doc_id
  LEFT JOIN q ON q.query_file = qs.query_file AND q.term = u.term
  GROUP BY qs.query_file, d.doc_id)
SELECT query_file, rank::INTEGER AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_file ORDER BY {_TIE_ORDER}) AS rank FROM s)
WHERE rank <= 20"""

# Top 20 over the shared documents table with a fixed query and stop-word list.
SEARCH_SHARED_DOCUMENTS_SQL = f"""
WITH tok AS (
  SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS term FROM documents),
tf AS (
  SELECT doc_id, term, count(*) AS tf FROM tok
  WHERE term NOT IN ('the', 'of', 'and', 'a', 'in', 'on', 'to', 'is') GROUP BY ALL),
w AS (
  SELECT doc_id, term, (1 + log10(tf))
         * log10((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY term)) AS w
  FROM tf),
s AS (
  SELECT doc_id, coalesce(sum(w) FILTER (term IN ('anat', 'oure', 'heat', 'zzzzqq'))
                 / nullif(sqrt(sum(w * w)) * sqrt(4), 0), 0) AS score
  FROM w GROUP BY doc_id)
SELECT (row_number() OVER (ORDER BY {_TIE_ORDER}))::INTEGER AS rank, doc_id, score
FROM s ORDER BY rank LIMIT 20"""
