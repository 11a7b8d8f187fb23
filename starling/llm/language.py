"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads texts in windows of bytes, forwards and backwards, and gives every
position a probability for each language; a document's probabilities are the mean over
its letters. It is trained here with numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import slices

WINDOW = 64
UNITS = 8
UNKNOWN = "und"
RESULT = "doc_id long, held_out boolean, lang_pred string, score double"
# Bytes that count for a document: ASCII letters and all parts of other characters.
IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def has_letter(text: str) -> bool:
    """Whether ``text`` has a letter of any script; numbers such as ½ and Ⅷ are none."""
    return any(map(str.isalpha, text))


@dataclass
class Network:
    """Weights, with one column per window wherever states are computed.

    ``x``: 2 x 3H x 256 input weights (forwards, backwards) for update, reset and new
    state; ``u``: 2 x 3H x H recurrent weights; ``w``, ``b``: output layer.
    """

    languages: list[str]
    x: np.ndarray
    u: np.ndarray
    w: np.ndarray
    b: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator, units: int = UNITS) -> Network:
        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, draw(2, 3 * units, 256), draw(2, 3 * units, units),
                   draw(len(languages), 2 * units), np.zeros((len(languages), 1), np.float32))

    def states(self, bytes_: np.ndarray, inside: np.ndarray | None, out: np.ndarray, way: int,
               trace: list | None = None) -> None:
        """Write one direction's hidden states to ``out`` (position, unit, window).

        ``bytes_`` and the padding mask ``inside`` are (position, window).
        """
        units = self.u.shape[2]
        h = np.zeros((units, bytes_.shape[1]), np.float32)
        for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
            a, g = np.take(self.x[way], bytes_[t], axis=1), self.u[way] @ h
            gates = a[:2 * units]
            gates += g[:2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)  # with the halves, the logistic function
            gates *= 0.5
            gates += 0.5
            z, r, new = gates[:units], gates[units:], a[2 * units:]
            new += r * g[2 * units:]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((t, h, z, r, new, g[2 * units:]))
            h = h - new
            h *= z
            h += new
            if inside is not None:
                h *= inside[t]
            out[t] = h

    def hidden(self, bytes_: np.ndarray, inside: np.ndarray | None, traces: tuple = (None, None)) -> np.ndarray:
        units = self.u.shape[2]
        both = np.empty((WINDOW, 2 * units, bytes_.shape[1]), np.float32)
        for way in (0, 1):
            self.states(bytes_, inside, both[:, way * units:(way + 1) * units], way, traces[way])
        return both

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        """Probability of each language at every position: (position, language, window)."""
        scores = self.w @ hidden + self.b
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def _gradients(net: Network, bytes_: np.ndarray, inside: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    traces: tuple[list, list] = ([], [])
    hidden = net.hidden(bytes_, inside, traces)
    d = net.probabilities(hidden)
    d[:, label, np.arange(len(label))] -= 1
    d *= inside[:, None] / inside.sum()
    dw, db = np.einsum("tln,thn->lh", d, hidden, optimize=True), d.sum(axis=(0, 2))[:, None]
    back = net.w.T @ d
    du, units = np.zeros_like(net.u), net.u.shape[2]
    one_hot = np.zeros((bytes_.size, 256), np.float32)
    one_hot[np.arange(bytes_.size), bytes_.ravel()] = 1
    dx = np.empty_like(net.x)
    for way in (0, 1):
        carry = np.zeros((units, len(label)), np.float32)
        inputs = np.empty((3 * units, WINDOW, len(label)), np.float32)
        for t, h, z, r, new, g in reversed(traces[way]):
            dh = (back[t, way * units:(way + 1) * units] + carry) * inside[t]
            dnew = dh * (1 - z) * (1 - new * new)
            gates = np.concatenate([dh * (h - new) * z * (1 - z), dnew * g * r * (1 - r)])
            inputs[:2 * units, t], inputs[2 * units:, t] = gates, dnew
            through = np.concatenate([gates, dnew * r])
            du[way] += through @ h.T
            carry = dh * z + net.u[way].T @ through
        dx[way] = inputs.reshape(3 * units, -1) @ one_hot
    return [dx, du, dw, db]


def train(windows: list[bytes], labels: list[str], steps: int = 300, batch: int = 256,
          rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network to labelled windows with Adam; every language is drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    net = Network.fresh(languages, rng)
    data, inside = as_matrix(windows)
    of = np.array([languages.index(x) for x in labels])
    rows = [np.flatnonzero(of == i) for i in range(len(languages))]
    weights = [net.x, net.u, net.w, net.b]
    first, second = ([np.zeros_like(p) for p in weights] for _ in range(2))
    for step in range(1, steps + 1):
        label = rng.integers(0, len(languages), batch)
        pick = np.array([rng.choice(rows[i]) for i in label])
        now = rate * (1 - 0.95 * step / steps)
        for p, g, m, v in zip(weights, _gradients(net, data[pick].T, inside[pick].T, label), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def as_matrix(windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows as rows of bytes, padded at the end, and the mask of what is not padding."""
    data = np.frombuffer(b"".join(w.ljust(WINDOW, b"\0") for w in windows), np.uint8).reshape(-1, WINDOW)
    lengths = np.array([len(w) for w in windows])
    return data, (np.arange(WINDOW) < lengths[:, None]).astype(np.float32)


def classify(net: Network, texts: list[str], most_windows: int = 1024) -> Iterator[tuple[str, float]]:
    """Language and its probability for each whole text; ``und`` and 0 without letters."""
    coded = [t.lower().encode() if has_letter(t) else b"" for t in texts]
    counts = [-(-len(c) // WINDOW) for c in coded]
    data = np.frombuffer(b"".join(c.ljust(n * WINDOW, b"\0") for c, n in zip(coded, counts)), np.uint8).reshape(-1, WINDOW)
    ends = np.cumsum(counts)
    tail = np.full(len(data), WINDOW)
    filled = [i for i, n in enumerate(counts) if n]
    tail[ends[filled] - 1] = [len(coded[i]) - (counts[i] - 1) * WINDOW for i in filled]
    sums = np.zeros((len(data), len(net.languages)), np.float32)
    for rows in (np.flatnonzero(tail == WINDOW), np.flatnonzero(tail < WINDOW)):
        for at in range(0, len(rows), most_windows):
            part = rows[at:at + most_windows]
            bytes_ = np.ascontiguousarray(data[part].T)
            inside = None if tail[part[0]] == WINDOW else (np.arange(WINDOW)[:, None] < tail[part]).astype(np.float32)
            found = net.probabilities(net.hidden(bytes_, inside))
            found *= IS_LETTER[bytes_][:, None]
            sums[part] = found.sum(axis=0).T
    for end, n in zip(ends, counts):
        total = sums[end - n:end].sum(axis=0)
        if n == 0 or total.sum() <= 0:
            yield UNKNOWN, 0.0
        else:
            best = int(total.argmax())
            yield net.languages[best], float(total[best] / total.sum())


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from: a quarter, chosen by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_windows(docs: DataFrame, per_language: int = 400, per_document: int = 8) -> tuple[list[bytes], list[str]]:
    """Windows of labelled documents that are not held out, with their languages.

    Of each language about ``per_language`` documents, chosen by a hash of the id, give
    ``per_document`` windows spread over their text, so the sample is bounded.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in sorted(counts.items())])
    draw = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                coded = text.lower().encode() if has_letter(text) else b""
                starts = np.linspace(0, max(0, len(coded) - WINDOW), per_document).astype(int)
                out += [(lang, coded[s:s + WINDOW]) for s in sorted(set(starts.tolist())) if coded]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in out], pa.string()),
                                              pa.array([x for _, x in out], pa.binary())], names=["lang", "bytes"])

    rows = labelled.where(draw < share).select("lang", "text").mapInArrow(cut, "lang string, bytes binary").collect()
    rows = sorted((r.lang, bytes(r.bytes)) for r in rows)
    return [b for _, b in rows], [lang for lang, _ in rows]


def trained_network(docs: DataFrame) -> Network | None:
    """A network fitted to the labelled rows of ``docs``; None where there are none."""
    windows, labels = training_windows(docs)
    return train(windows, labels) if windows else None


def _predictions(net: Network | None, texts: pa.Array) -> tuple[list[str], list[float]]:
    found = [x for _, run in slices(texts) for x in (classify(net, run) if net else [(UNKNOWN, 0.0)] * len(run))]
    return [x for x, _ in found], [x for _, x in found]


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document, judged by its whole text.

    The network learns from the rows of ``docs`` that have a ``lang``; a prediction uses
    the text alone. Texts that are null or have no letter, and all texts where no row is
    labelled, get ``und`` with score 0. Other columns are ignored.
    """
    net = docs.sparkSession.sparkContext.broadcast(trained_network(docs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _predictions(net.value, batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
            .mapInArrow(predict, RESULT))


def in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is clearly in a learned language.

    A document goes when it has no letters or no language reaches ``least_score``. Where
    no row is labelled there is nothing to judge by, and all documents stay.
    """
    fitted = trained_network(docs)
    if fitted is None:
        return docs
    net = docs.sparkSession.sparkContext.broadcast(fitted)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, scores = _predictions(net.value, batch.column("text"))
            yield batch.filter(pa.array([x >= least_score for x in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
