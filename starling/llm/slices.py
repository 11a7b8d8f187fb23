"""Corpora stored as slices, for jobs in which texts ask each other about shared strings.

A slice is one table row that packs some megabytes of documents. A job sends what the
slices want to know to buckets by hash, answers every bucket by itself, and each slice
then reads its own answers from the shared folder; the texts themselves never move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import slices as text_runs
from starling.llm.storage import open_folder, stored, table_path

SLICE_BYTES = 4 << 20
SLICES = "slice long, ids array<long>, lengths array<int>, texts binary, bytes long, rest binary"
MESSAGES = "slice long, bucket long, content binary"


def sliced(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """``docs`` packed into slices of about ``SLICE_BYTES`` of UTF-8; null texts count as empty.

    The columns that ``carried`` names go along and come back from ``carried_columns``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        texts: list[bytes] = []
        rest: list[pa.RecordBatch] = []

        def row() -> pa.RecordBatch:
            nonlocal ids, texts, rest, number
            joined = b"".join(texts)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rest[0].schema) as out:
                for part in rest:
                    out.write_batch(part)
            made = pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                 pa.array([zstandard.ZstdCompressor(level=3).compress(joined)], pa.binary()), pa.array([len(joined)], pa.int64()),
                 pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                names=[c.split()[0] for c in SLICES.split(", ")])
            ids, texts, rest, number = [], [], [], number + 1
            return made

        size = 0
        for batch in batches:
            for first, run in text_runs(batch.column(1), SLICE_BYTES // 8):
                ids += batch.column(0).slice(first, len(run)).to_pylist()
                texts += [t.encode() for t in run]
                rest.append(batch.select(range(2, batch.num_columns)).slice(first, len(run)))
                size += sum(map(len, texts[-len(run):]))
                if size >= SLICE_BYTES:
                    yield row()
                    size = 0
        if ids:
            yield row()

    # named by the task's partition; stored, so that a slice keeps its name from here on
    return stored(docs.select(F.col("doc_id").cast("long"), "text", *(carried or [])).mapInArrow(pack, SLICES), "slices")


def unpack(row: dict) -> tuple[list[int | None], np.ndarray, bytes]:
    """Ids, text lengths in bytes and the joined texts of a slice."""
    return row["ids"], np.array(row["lengths"], np.int64), zstandard.ZstdDecompressor().decompress(row["texts"], max(1, row["bytes"]))


def carried_columns(row: dict) -> list[pa.ChunkedArray]:
    """The columns that a slice carries besides ids and texts."""
    return pa.ipc.open_stream(row["rest"]).read_all().columns


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def messages(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                                      names=["slice", "bucket", "content"])


def planes(values: np.ndarray) -> bytes:
    """``values`` byte by byte of significance, which compresses well for sorted or small numbers."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(content: bytes, kind: str, count: int, at: int = 0) -> np.ndarray:
    """``count`` values that ``planes`` wrote at ``at``."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(content, np.uint8, width * count, at).reshape(width, count).T).view(kind).ravel()


def split_by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(bucket, positions)`` of every bucket that occurs, positions ascending."""
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if len(bucket) else []
    for a, b in zip(starts, [*starts[1:], len(bucket)]):
        yield int(bucket[order[a]]), order[a:b]


def exchange(questions: DataFrame, answer: Callable[[list[bytes]], list[bytes]], name: str) -> str:
    """Answer the questions bucket by bucket; returns the folder that holds each slice's answers.

    ``questions`` are ``MESSAGES``, at most one for each slice and bucket. ``answer`` gets the
    contents of one bucket and returns an answer to each.
    """
    def reply(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(r["slice"], r["content"]) for batch in batches for r in batch.to_pylist()]
        asked.sort()
        found = answer([content for _, content in asked])
        yield messages([(of, key[0].as_py(), content) for (of, _), content in zip(asked, found)])

    path = table_path(questions.sparkSession, name)
    answers = questions.groupBy("bucket").applyInArrow(reply, MESSAGES)
    answers.repartition("slice").write.partitionBy("slice").parquet(path)
    return path


def answers_to(path: str, number: int) -> dict[int, bytes]:
    """The answers that a slice got, by bucket."""
    system, inner = open_folder(path)
    found = system.get_file_info(fs.FileSelector(f"{inner}/slice={number}", allow_not_found=True))
    tables = [pq.read_table(f.path, filesystem=system, columns=["bucket", "content"], partitioning=None)
              for f in found if f.path.endswith(".parquet")]
    return {b: c for t in tables for b, c in zip(t["bucket"].to_pylist(), t["content"].to_pylist())}
