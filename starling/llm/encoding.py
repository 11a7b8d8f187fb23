"""Byte-pair encoding and decoding of whole corpora with a lexicon of frequent words.

A pass over all texts finds the frequent words; their token ids are compiled into a
shared-suffix transducer that every task maps into memory. Words outside it are merged
by the vocabulary's rules, so the ids equal those of encoding each text at once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm.lexicon import Lexicon, compile_lexicon
from starling.llm.merging import PLAIN, WORD_PATTERN, Merger

# Separators that Python's split() takes for white space and tokenizers do not.
ODD_SEPARATOR = re.compile("[\x1c-\x1f]")
# Longer words are left to the tokenizer, whose merging stays fast on them.
LONG_WORD = 500
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def load_tokenizer(json_text: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share out the cores
    tokenizer = Tokenizer.from_str(json_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_words(docs: DataFrame, max_words: int = 50_000, share: float = 1e-5) -> list[str]:
    """The most frequent white-space separated words of ``docs.text``, at most ``max_words``.

    Counts every word of every text. A word that makes up ``share`` of the corpus makes
    up ``share`` of at least one part of it, so each task only reports such words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.value_counts(pc.utf8_split_whitespace(batch.column(0).cast(pa.large_string())).flatten())
            word, n = words.field("values"), words.field("counts")
            often = pc.and_(pc.greater_equal(n, share * (pc.sum(n).as_py() or 0)),
                            pc.and_(pc.greater(n, 1), pc.not_equal(word, "")))
            yield pa.RecordBatch.from_arrays([word.filter(often).cast(pa.string()), n.filter(often)], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(max_words).collect()]


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` values from ``starts[i]`` on, for every i, one run after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)]


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class WordEncoder:
    """Encodes and decodes texts word by word; words never merge across white space."""

    def __init__(self, tokenizer_json: str, lexicon: Lexicon):
        self.tokenizer, self.lexicon = load_tokenizer(tokenizer_json), lexicon
        self.merger, tokenizer = Merger(tokenizer_json), self.tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        shown = {i: t.encode() + b" " for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        # what each id decodes to, with the space that joins it to the next
        self.strings = pa.array([shown.get(i, b"") for i in range(max(shown) + 1)], pa.large_binary())

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of token ids, and where in it each word's ids start and how many they are."""
        rank = self.lexicon.ranks([w.encode() for w in words])
        listed = np.flatnonzero(rank >= 0)
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[listed] = self.lexicon.start[rank[listed]]
        sizes[listed] = self.lexicon.start[rank[listed] + 1] - starts[listed]

        plain, cut, other = [], [], []
        for i in np.flatnonzero(rank < 0).tolist():
            lower = words[i].lower()  # can leave the plain characters, as that of U+0181 does
            if len(lower) <= LONG_WORD and PLAIN.fullmatch(lower):
                plain.append(i)
                cut.append(WORD_PATTERN.findall(lower))
            else:
                other.append(i)
        parts = pa.array(list(chain.from_iterable(cut)), pa.large_string()).dictionary_encode()
        ids, n_ids = self.merger.merge(parts.dictionary.to_pylist())
        part = parts.indices.to_numpy()
        merged = runs(ids, bounds(n_ids)[part], n_ids[part])
        of_word = bounds(n_ids[part])[bounds(np.fromiter(map(len, cut), np.int64, len(cut)))]
        starts[plain] = len(self.lexicon.ids) + of_word[:-1]
        sizes[plain] = np.diff(of_word)

        rest = [e.ids for e in self.tokenizer.encode_batch([words[i] for i in other], add_special_tokens=False)]
        sizes[other] = [len(r) for r in rest]
        starts[other] = len(self.lexicon.ids) + len(merged) + bounds(sizes[other])[:-1]
        last = np.fromiter(chain.from_iterable(rest), np.int64)
        return np.concatenate([self.lexicon.ids, merged, last]).astype("<u4"), starts, sizes

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids (little-endian, unsigned, 32 bits) and decoded text in UTF-8, for each text."""
        whole = [bool(ODD_SEPARATOR.search(t)) or any(s in t for s in self.special) for t in texts]
        split = pc.utf8_split_whitespace(pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string()))
        words = split.flatten().dictionary_encode()
        values, starts, sizes = self._word_ids(words.dictionary.to_pylist())
        word = words.indices.to_numpy()
        ids = runs(values, starts[word], sizes[word])
        ends = bounds(sizes[word])[split.offsets.to_numpy()]
        strings = self.strings.take(pa.array(ids))
        shown = memoryview(strings.buffers()[2] or b"")
        at = np.frombuffer(strings.buffers()[1], np.int64)[ends] if len(ids) else ends
        for i, text in enumerate(texts):
            if whole[i]:
                own = self.tokenizer.encode(text, add_special_tokens=False).ids
                yield np.array(own, "<u4").tobytes(), self.tokenizer.decode(own, skip_special_tokens=False).encode()
            else:
                yield ids[ends[i]:ends[i + 1]].tobytes(), bytes(shown[at[i]:max(at[i], at[i + 1] - 1)])


def slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` in runs of about ``most_bytes``; null texts count as empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= most_bytes:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def encode_documents(docs: DataFrame, tokenizer_json: str, max_words: int = 50_000) -> DataFrame:
    """Digest of every document's token ids and of the text decoded from them.

    ``tokenizer_json`` is the content of a tokenizers file that drops white space
    between words. Null and empty texts have no tokens; rows keep their ``doc_id``, null
    or repeated as it may be; other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_json)
    words = frequent_words(docs, max_words)
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        compile_lexicon({w.encode(): e.ids for w, e in zip(words, encoded)}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json, Lexicon(lexicon.value))
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                done = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest())
                        for ids, text in encoder.encode(texts)]
                n, ids, decoded = zip(*done)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(n, pa.int64()), pa.array(ids), pa.array(decoded)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, RESULT)
