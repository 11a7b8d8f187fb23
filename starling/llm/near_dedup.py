"""Near-duplicate documents by MinHash signatures in an LSH forest.

Every document's word shingles give a signature of minima. Each tree of the forest
sorts all signatures by its own part of them, so similar documents come to lie side by
side; neighbours with a long enough common prefix are candidates. Documents that
candidates connect form a region, and inside a region links are confirmed on the full
shingle sets. A crowded region, such as pages of one template, is sorted again to a greater
depth until it falls apart; links that the depth misses are found by the rarest shingles.
Copies with equal sets are one entry from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.components import connected_components
from starling.llm.encoding import slices
from starling.llm.storage import settled, stored
from starling.operators.sizing import broadcast_if_small, splittable

WORDS = 5
TREES = 16
DEPTH = 6  # minima of the signature from where one tree starts to where the next does
DEEPEST = 32  # minima that a crowded region is sorted by at most
MISSED = 2e-5  # most links at exactly the asked similarity that no tree may show
FACTORS = np.random.default_rng(11).integers(1, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
# A region is checked in parts of at most so many documents and shingles, pair by pair.
PART_DOCUMENTS = 4000
PART_SHINGLES = 8_000_000
SKETCH = "doc_id long, n_shingles long, set_id binary, signature binary"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """64-bit hashes of all words of all texts, in order, and the number of words of each text.

    A-Z count as a-z and words are split at ASCII white space.
    """
    split = [t.lower().split() for t in texts]
    codes: dict[bytes, int] = {}
    of = np.array([codes.setdefault(w, len(codes)) for words in split for w in words], np.int64)
    distinct = list(codes)
    lengths = np.array([len(w) for w in distinct], np.int64)
    text = np.frombuffer(b"".join(distinct), np.uint8).astype(np.uint64) + np.uint64(1)
    hashes = np.zeros(len(distinct), np.uint64)
    starts, alive, step = np.cumsum(lengths) - lengths, np.arange(len(distinct)), 0
    while len(alive):  # all distinct words together, one byte a step
        hashes[alive] = (hashes[alive] ^ text[starts[alive] + step]) * _BASE
        hashes[alive] ^= hashes[alive] >> np.uint64(29)
        step += 1
        alive = alive[lengths[alive] > step]
    return mixed(hashes)[of], [len(words) for words in split]


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring word hashes."""
    total = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for k in range(width):
        total = (total ^ words[k:k + len(total)]) * _BASE
        total ^= total >> np.uint64(32)
    return mixed(total)


def shingle_sets(texts: list[str], words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``words`` words.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    hashes, counts = word_hashes([t.encode() for t in texts])
    at = 0
    for n in counts:
        yield np.unique(sequence_hashes(hashes[at:at + n], min(words, n))) if n else np.zeros(0, np.uint64)
        at += n


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of the set under each of the ``TREES * DEPTH`` hash functions."""
    low = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        low = np.minimum(low, (FACTORS[:, None] * short[None, at:at + 4096]).min(axis=1))
    return low


def sketches(docs: DataFrame) -> DataFrame:
    """``SKETCH`` of every document; equal shingle sets have equal ``set_id``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                sets = list(shingle_sets(texts))
                ids = [np.array([len(s), s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(s))], np.uint64).tobytes()
                       for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array([signature(s).astype(">u4").tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def least_depth(percent: int) -> int:
    """How many common minima make neighbours candidates: the most that find all but ``MISSED`` of the links."""
    return max((d for d in range(1, DEPTH + 1) if (1 - (percent / 100) ** d) ** TREES <= MISSED), default=1)


def forest_neighbours(entries: DataFrame, depth: int) -> DataFrame:
    """Links ``(a, b)`` between neighbours in a tree's order that share ``depth`` minima.

    ``entries`` has ``id`` and ``signature``. The orders are split by range, so no region
    has to fit into one task; the ends of the ranges are linked afterwards.
    """
    rows = entries.select("id", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature").select(
        "id", "tree", F.substring(F.concat("signature", "signature"), F.col("tree") * 4 * DEPTH + 1, F.lit(4 * max(depth, DEPTH))).alias("path"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for here in zip(*(c.to_pylist() for c in batch.columns)):
                prefix = here[2][:4 * depth]
                if last is None:
                    out.append((here[0], None, here[1], prefix))
                elif last[1] == here[1] and last[2][:4 * depth] == prefix:
                    out.append((last[0], here[0], None, None))
                last = here
            yield _links(out)
        if last:
            yield _links([(last[0], None, last[1], last[2][:4 * depth])])

    def _links(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
            names=["a", "b", "tree", "prefix"])

    order = ["tree", "path", "id"]
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(link, "a long, b long, tree int, prefix binary"), "neighbours")
    ends = found.where("b is null").select("a", "tree", "prefix")
    centres = stored(ends.groupBy("tree", "prefix").agg(F.min("a").alias("b")), "range-ends")
    return found.where("b is not null").select("a", "b").unionByName(ends.join(centres, ["tree", "prefix"]).select("a", "b"))


def confirmed_links(ids: np.ndarray, known: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray,
                    percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents with at least ``percent`` of their union shared.

    Documents with equal ``known`` are connected already. Connected pairs need no check and
    likely pairs come first, so many similar copies cost little more than one check each.
    """
    root = np.unique(known, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    # from the expected number of equal minima, then from six standard deviations below it
    p = percent / 100
    expected = len(FACTORS) * p
    least = expected - 6 * np.sqrt(expected * (1 - p))
    links, rows = [], range(len(ids) - 1)
    for low, high in ((expected, np.inf), (least, expected)):
        unsure = []
        for i in rows:
            others = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
            others = others[100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])]
            if not len(others):
                continue
            same = np.count_nonzero(signatures[others] == signatures[i], axis=1)
            if np.any((same >= least) & (same < low)):
                unsure.append(i)
            likely = np.flatnonzero((same >= low) & (same < high))
            for j in others[likely[np.argsort(-same[likely], kind="stable")]]:
                if root[i] == root[j]:
                    continue
                both = np.sort(np.concatenate([sets[i], sets[j]]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * shared >= percent * (len(both) - shared):
                    root[root == root[j]] = root[i]
                    links.append((int(ids[i]), int(ids[j])))
        rows = unsure
    return links


def _parts() -> Column:
    """How many parts a group of documents needs."""
    return F.greatest(F.ceil(F.count("id") / PART_DOCUMENTS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int")


def _compare(docs: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between the documents of ``places``.

    ``places`` has ``id, region, known, part, first, last``: inside its region a document
    meets its own ``part`` and the parts from ``first`` to ``last``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        broadcast_if_small(places), "id")  # the texts stay where they are while the regions' ids fit
    columns = ["id", "region", "known", "part", "first", "last"]

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in slices(batch.column("text")):
                sets = [s.tobytes() for s in shingle_sets(found)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n).slice(first, len(found)) for n in columns), pa.array(sets, pa.binary())], names=[*columns, "shingles"])

    def check(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known, sets = [], [], []
        for batch in batches:
            ids += batch.column("id").to_pylist()
            known += batch.column("known").to_pylist()
            sets += [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
        found = confirmed_links(np.array(ids), np.array(known), sets, np.array([signature(s) for s in sets]), percent)
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], names=["a", "b"])

    return (texts.mapInArrow(shingle, "id long, region long, known long, part int, first int, last int, shingles binary")
            .withColumn("other", F.explode(F.sequence("first", "last")))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .select("region", "low", "high", "id", "known", "shingles")
            .groupBy("region", "low", "high").applyInArrow(check, "a long, b long"))


def _compare_inside_parts(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links among ``members(id, region, n_shingles)``, each compared with one part of its region only."""
    parts = stored(members.groupBy("region").agg(_parts().alias("parts")), "region-parts")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    places = members.join(parts, "region").select("id", "region", F.col("id").alias("known"), part.alias("part"))
    return stored(_compare(docs, stored(places.withColumns({"first": F.col("part"), "last": F.col("part")}), "region-places"), percent), "part-links")


def _connected(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``known``, the smallest id that ``links`` connect each with."""
    known = connected_components(links).withColumnRenamed("component", "known")
    return stored(members.join(known, "id", "left").withColumn("known", F.coalesce("known", "id")), "connected-members")


def _members(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """``id, region, n_shingles`` of the regions ``(id, component)``."""
    return stored(regions.withColumnRenamed("component", "region").join(entries.select("id", "n_shingles"), "id"), "region-members")


def _crowded(members: DataFrame) -> DataFrame:
    """The ``region`` of each region that needs several parts."""
    return stored(members.groupBy("region").agg(_parts().alias("parts")).where("parts > 1").select("region"), "crowded-regions")


def _check_regions(docs: DataFrame, entries: DataFrame, regions: DataFrame, percent: int, depth: int) -> DataFrame:
    """Confirmed links ``(a, b)`` inside the regions ``(id, component)``, which ``depth`` common minima connect.

    Crowded regions are split by twice the depth, again while they stay crowded. Similar documents that end
    up in different splits share one of their rarest shingles, which brings them together again.
    """
    members = _members(entries, regions)
    crowded = _crowded(members)
    if crowded.isEmpty():
        return _linked(docs, members, percent)
    links = _linked(docs, members.join(crowded, "region", "left_anti"), percent)
    crowd = stored(members.join(crowded, "region"), "crowd")
    left = crowd
    while 2 * depth <= DEEPEST and not left.isEmpty():
        depth *= 2
        deeper = connected_components(forest_neighbours(entries.join(left.select("id"), "id", "left_semi"), depth))
        members = _members(entries, deeper)
        crowded = _crowded(members)
        links = links.unionByName(_linked(docs, members.join(crowded, "region", "left_anti"), percent))
        left = stored(members.join(crowded, "region"), "crowd")
    links = stored(links.unionByName(_linked(docs, left, percent)), "crowd-links")
    return links.unionByName(_linked(docs, _members(entries, _rare_regions(docs, crowd, links, percent)), percent))


def _rare_regions(docs: DataFrame, members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """New regions ``(id, component)`` of ``members`` that hold all their similar documents without a connection by ``links``.

    Sets with ``percent`` of their union in common share one of the ``100 - percent`` percent (and one more) of
    either's shingles that are rarest in the region. A template's shingles are frequent there, so
    documents that have only the template in common stay apart.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        broadcast_if_small(_connected(members, links).select("id", "region", "known")), "id")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in slices(batch.column("text")):
                sets = pa.array([s.view(np.int64) for s in shingle_sets(found)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n).slice(first, len(found)) for n in ("id", "region", "known")), sets], names=["id", "region", "known", "shingles"])

    rows = stored(texts.mapInArrow(shingle, "id long, region long, known long, shingles array<long>")
                  .select("id", "region", "known", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle")), "crowd-shingles")
    counts = rows.groupBy("region", "shingle").agg(F.count("id").alias("df")).where("df > 1")
    shared = rows.join(splittable(counts), ["region", "shingle"])
    # windows over one document's shingles; those that no other document has come first and are left out.
    # Rows repeated with one id only make more of its shingles count as rare.
    own = Window.partitionBy("id")
    place = F.col("n") - F.count("id").over(own) + F.row_number().over(own.orderBy("df", "shingle"))
    rare = stored(shared.withColumn("place", place).where(f"place <= n - (n * {percent} + 99) div 100 + 1")
                  .select("id", "region", "known", "shingle"), "rare-shingles")
    meeting = rare.groupBy("region", "shingle").agg(F.min("id").alias("b"), F.min("known").alias("low"), F.max("known").alias("high"))
    met = rare.join(splittable(meeting.where("low < high").select("region", "shingle", "b")), ["region", "shingle"])
    return connected_components(met.select(F.col("id").alias("a"), "b"))


def _linked(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` inside the regions of ``members(id, region, n_shingles)``.

    A region of several parts is first linked inside each part, then between one document
    of each group found so, again while that joins most groups. What its largest group doesn't hold by then meets the whole
    region; two documents of that group need no comparison. So a crowd of near copies is
    read a few times, not once for each of its parts.
    """
    links = _compare_inside_parts(docs, members, percent)
    crowded = members.join(members.groupBy("region").agg(_parts().alias("parts")).where("parts > 1").select("region"), "region")
    if crowded.isEmpty():
        return links
    shrinking = True
    while shrinking:
        heads = _connected(crowded, links).where("id = known").drop("known")
        found = _compare_inside_parts(docs, heads, percent)
        links = links.unionByName(found)
        shrinking = 2 * found.count() >= heads.count()
    grouped = _connected(crowded, links)
    largest = grouped.groupBy("region", "known").count().groupBy("region").agg(F.max_by("known", F.struct("count", "known")).alias("largest"))
    sided = stored(grouped.join(largest, "region").withColumn("loose", F.col("known") != F.col("largest")), "sided-members")
    counts = sided.groupBy("region", "loose").agg(_parts().alias("parts")).groupBy("region").agg(
        F.max(F.when(F.col("loose"), F.col("parts"))).alias("loose_parts"), F.max(F.when(~F.col("loose"), F.col("parts"))).alias("other_parts"))
    # loose documents have the first part numbers and meet all parts, the others meet only the loose ones
    hashed = F.xxhash64("id")
    places = sided.join(stored(counts.where("loose_parts > 0"), "side-parts"), "region").select(
        "id", "region", "known",
        F.when(F.col("loose"), F.pmod(hashed, F.col("loose_parts"))).otherwise(
            F.col("loose_parts") + F.pmod(hashed, F.col("other_parts"))).cast("int").alias("part"),
        F.lit(0).alias("first"),
        (F.col("loose_parts") + F.when(F.col("loose"), F.col("other_parts")).otherwise(0) - 1).cast("int").alias("last"))
    return links.unionByName(_compare(docs, stored(places, "side-places"), percent))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when their distinct shingles have an intersection of at least
    ``percent`` percent of their union; a component keeps its smallest ``doc_id``. Null
    and empty texts have no shingles and no links. Rows with a null ``doc_id`` are kept
    and linked with nothing, rows that share a ``doc_id`` share their component, and
    other columns are ignored.
    """
    found = stored(sketches(docs), "sketches")
    entries = stored(found.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "distinct-sets")
    spark = docs.sparkSession
    regions = settled(spark, lambda: connected_components(forest_neighbours(entries, least_depth(percent))), "regions")
    links = settled(spark, lambda: _check_regions(docs, entries, regions, percent, least_depth(percent)), "confirmed-links")
    named = settled(spark, lambda: entries.select("set_id", "id").join(connected_components(links), "id", "left")
                    .select("set_id", F.coalesce("component", "id").alias("component")), "named-sets")
    own = F.coalesce(F.col("component"), F.col("doc_id"))
    return found.drop("signature").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == own)).alias("kept"))
