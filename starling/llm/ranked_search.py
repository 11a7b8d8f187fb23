"""Ranked lexical search of many queries at once, sharing what they have in common.

Queries with common terms would add up the same term weights again and again. Sets of
terms that several queries share are therefore found first and form a graph in which every
node is the sum of two others; a block of documents gets each node's scores once, and a
query adds up the few nodes that are left of it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.storage import stored
from starling.llm.words import text_words

POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
HITS = "query int, doc_id long, score long"
# Scores of a block of documents held at once, for all nodes of a graph together.
BLOCK_SCORES = 4_000_000


@dataclass
class SharedSums:
    """Sums that a group of queries needs, over ``terms`` and over earlier sums.

    Node i is term ``terms[i]``, or, from ``len(terms)`` on, the sum of the two nodes in
    ``pairs``. ``queries`` has the nodes that make up each query.
    """

    terms: np.ndarray
    pairs: list[tuple[int, int]]
    queries: list[tuple[int, list[int]]]


def share_sums(queries: list[tuple[int, list[int]]]) -> SharedSums:
    """Find term sets that several of ``queries`` (number, distinct terms) share.

    Each query lists its nodes by how many queries have them, so that common nodes meet.
    Neighbours that stand together in several queries become one node, until none do.
    """
    terms = sorted({t for _, own in queries for t in own})
    node = {t: i for i, t in enumerate(terms)}
    left = [[node[t] for t in own] for _, own in queries]
    pairs: list[tuple[int, int]] = []
    while True:
        used = Counter(n for own in left for n in own)
        for own in left:
            own.sort(key=lambda n: (-used[n], n))
        common = Counter(p for own in left for p in zip(own, own[1:]))
        made: dict[tuple[int, int], int] = {}
        taken: set[int] = set()
        for pair, n in sorted(common.items(), key=lambda x: (-x[1], x[0])):
            if n > 1 and taken.isdisjoint(pair):
                taken.update(pair)
                made[pair] = len(terms) + len(pairs)
                pairs.append(pair)
        if not made:
            return SharedSums(np.array(terms, np.int64), pairs, [(q, own) for (q, _), own in zip(queries, left)])
        for k, own in enumerate(left):
            joined: list[int] = []
            for n in own:
                if joined and (joined[-1], n) in made:
                    joined[-1] = made[joined[-1], n]
                else:
                    joined.append(n)
            left[k] = joined


def query_groups(queries: Iterable[tuple[int, list[int]]], most_terms: int = 50_000) -> Iterator[list[tuple[int, list[int]]]]:
    """Queries in groups of at most ``most_terms`` terms, or of a single query, to bound a block's scores."""
    group, size = [], 0
    for query in queries:
        if group and size + len(query[1]) > most_terms:
            yield group
            group, size = [], 0
        group.append(query)
        size += len(query[1])
    if group:
        yield group


class Ranking:
    """The ``k`` best documents of every query of a graph, out of the blocks added so far."""

    def __init__(self, sums: SharedSums, k: int):
        self.sums, self.k = sums, k
        nothing = np.empty(0, np.int64)
        self.best = [(nothing, nothing) for _ in sums.queries]
        self.width = max(1, BLOCK_SCORES // (len(sums.terms) + len(sums.pairs)))

    def add(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, part: np.ndarray) -> None:
        """Score documents ``ids``; ``part[i]`` is what ``term[i]`` adds to document ``ids[doc[i]]``, ascending by document."""
        node = np.searchsorted(self.sums.terms, term)
        known = np.flatnonzero(self.sums.terms.take(node, mode="clip") == term)
        doc, node, part = doc[known], node[known], part[known]
        for first in range(0, len(ids), self.width):
            a, b = np.searchsorted(doc, [first, first + self.width])
            self._add_block(ids[first:first + self.width], doc[a:b] - first, node[a:b], part[a:b])

    def _add_block(self, ids: np.ndarray, doc: np.ndarray, node: np.ndarray, part: np.ndarray) -> None:
        n_terms = len(self.sums.terms)
        scores = np.zeros((n_terms + len(self.sums.pairs), len(ids)), np.int64)
        scores[node, doc] = part
        for i, (one, other) in enumerate(self.sums.pairs, n_terms):
            np.add(scores[one], scores[other], out=scores[i])
        for i, (_, nodes) in enumerate(self.sums.queries):
            total = scores[nodes].sum(axis=0)
            best_ids, best = self.best[i]
            found = np.flatnonzero(total >= max(1, best[-1] if len(best) == self.k else 1))
            if len(found):
                best_ids, best = np.r_[best_ids, ids[found]], np.r_[best, total[found]]
                order = np.lexsort((best_ids, -best))[:self.k]
                self.best[i] = best_ids[order], best[order]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.best]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q for q, _ in self.sums.queries], sizes), pa.int32()),
             *(pa.array(np.concatenate(x), pa.int64()) for x in zip(*self.best))], names=["query", "doc_id", "score"])


def postings(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, number of terms, and positions in ``vocabulary`` with their counts, for each text with a term."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_set = pa.array(known.value, pa.large_string())
        for batch in batches:
            words = text_words(batch.column(1))
            n = pc.list_value_length(words).to_numpy()
            term = pc.fill_null(pc.index_in(words.flatten(), value_set=value_set), -1).to_numpy()
            doc = np.repeat(np.arange(len(n)), n)[term >= 0]
            both, counts = np.unique(doc * len(value_set) + term[term >= 0], return_counts=True)
            ends = np.searchsorted(both, np.arange(len(n) + 1) * len(value_set)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x, pa.int32()))
                     for x in (both % max(1, len(value_set)), counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists],
                                             names=["doc_id", "n", "terms", "counts"]).filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, POSTINGS)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for each item's text.

    ``docs``: ``doc_id``, ``text``; ``items``: ``item_id``, ``text``, a stated set of queries that
    the driver can hold. A term scores by how often a document has it, saturating and relative
    to the document's length, times its rarity, all in whole numbers; an item's terms count
    once each. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; only scores above 0
    are listed, and of equal scores the smaller ``doc_id`` comes first.

    Null and empty texts have no terms: such documents are never found nor counted, such items find
    nothing. Documents without an id count for the statistics but aren't listed. Rows of
    ``items`` with the same id are one item with the terms of all of them. Repeated documents
    are listed each. Other columns are ignored.
    """
    spark = docs.sparkSession
    own_terms: dict[object, set[str]] = defaultdict(set)
    for row in items.select("item_id", "text").toLocalIterator():
        own_terms[row.item_id].update(*text_words(pa.array([row.text], pa.string())).to_pylist())
    names = list(own_terms)
    vocabulary = sorted(set().union(*own_terms.values()))
    number = {t: i for i, t in enumerate(vocabulary)}

    found = stored(postings(docs, vocabulary), "postings")
    n_docs, n_terms = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                       for i in range(len(vocabulary))], np.int64)
    # terms that no document has can't add to a score
    queries = ((q, sorted(number[t] for t in own_terms[name] if number[t] in holding)) for q, name in enumerate(names))
    graphs = spark.sparkContext.broadcast([share_sums(g) for g in query_groups(q for q in queries if q[1])])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(sums, k) for sums in graphs.value]
        for batch in batches:
            ids, n, terms, counts = batch.columns
            term, tf = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
            doc = np.repeat(np.arange(len(ids)), pc.list_value_length(terms).to_numpy())
            length = 50 + 50 * n.to_numpy() * n_docs // n_terms
            part = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[doc]))
            for ranking in rankings:
                ranking.add(ids.to_numpy(), doc, term, part)
        for ranking in rankings:
            yield ranking.rows()

    hits = found.where("doc_id is not null").mapInArrow(rank, HITS)
    # every task's best first meet in parts, so that no task gets all tasks' rows of an item
    for part in (F.pmod(F.xxhash64("doc_id"), F.lit(32)), F.lit(0)):
        order = Window.partitionBy("query", part).orderBy(F.desc("score"), "doc_id")
        hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    items_by_number = spark.createDataFrame(list(enumerate(names)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return hits.join(F.broadcast(items_by_number), "query").select("item_id", "rank", "doc_id", "score")
