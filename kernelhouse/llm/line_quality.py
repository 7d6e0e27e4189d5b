"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own shape and that of the lines around it decide its label together with the
labels of its neighbours.  The model learns from documents marked as a whole; which lines make a document bad is
settled while fitting.  A document's quality is the length-weighted probability that its lines are good, mapped
to the probability of a good mark.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import as_bytes, uniform, with_fields

SAMPLE_DOCS = 4000  # labelled documents that the model is fitted on, at most about this many

# Byte classes whose share of a line describes it.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b".,;:'\"-()", b"!?",
            b"|<>[]{}/\\=_", b"#$%&*+@^~`", bytes(range(128, 256))]
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _number
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SHAPE = len(_CLASSES) + 8


def line_shapes(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of figures per line of a text, and the lines' lengths; an empty text is one empty line."""
    raw = np.frombuffer((text or b"") + b"\n", np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = ends - starts
    kinds = _CLASS[raw]
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int32) for k in range(len(_CLASSES))], axis=1)
    blank = _BLANK[raw]
    opens = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    line = np.searchsorted(ends, opens)
    words = np.bincount(line, minlength=len(size))
    tokens = (text or b"").split()
    same = np.fromiter(map(eq, tokens, tokens[1:]), bool, max(0, len(tokens) - 1))
    echoes = np.bincount(line[1:][same], minlength=len(size)) / np.maximum(words, 1)
    shares = shares / np.maximum(size, 1)[:, None]
    odd = shares[:, 6] + shares[:, 7]
    more = np.stack([np.log1p(size) / 8, np.minimum(size / np.maximum(words, 1), 30) / 10, size < 20, odd > 0.03, shares[:, 0] > 0.4,
                     echoes * 4, echoes > 0.2, np.ones(len(size))], axis=1)
    return np.concatenate((shares * 4, more), axis=1).astype(np.float32), size


def _with_neighbours(shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's figures beside those of the previous and the next line of the same document."""
    before, after = np.roll(shapes, 1, axis=0), np.roll(shapes, -1, axis=0)
    before[first] = 0
    after[np.concatenate((first[1:], [len(shapes)])) - 1] = 0
    return np.concatenate((shapes, before, after), axis=1)


def marginals(scores: np.ndarray, links: np.ndarray, counts: np.ndarray):
    """Forward-backward over many documents at once.

    ``scores`` has a log-score per line and label, ``counts`` the lines per document.  Returns each line's label
    probabilities and the expected number of each pair of neighbouring labels.
    """
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0]), side="left") if len(counts) else []
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(links)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(active):
        at = first[:n] + t
        value = local[at] if t == 0 else (forward[at - 1] @ move) * local[at]
        forward[at] = value / value.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        value = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * move * value[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = value @ move.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), pairs


def _descend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on a flat parameter vector."""
    value, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(value)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value


def fit(documents: list[tuple[np.ndarray, np.ndarray, int]]) -> dict:
    """Fit on ``(shapes, lengths, mark)`` of whole documents; without documents every score is one half."""
    model = {"weights": np.zeros((3 * SHAPE, 2)), "links": np.zeros((2, 2)), "slope": np.zeros(2)}
    if not documents:
        return model
    counts = np.array([len(size) for _, size, _ in documents])
    first = np.cumsum(counts) - counts
    lines = _with_neighbours(np.concatenate([s for s, _, _ in documents]), first).astype(np.float64)
    size = np.concatenate([s for _, s, _ in documents]) + 1.0
    good = np.array([mark for _, _, mark in documents], float)
    label = np.repeat(good, counts)
    # Both marks weigh the same, whatever their number.
    heavy = np.where(label > 0, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))

    def line_gradient(w):
        p = 1 / (1 + np.exp(-np.clip(lines @ w, -30, 30)))
        return lines.T @ (heavy * (p - label)) + 1e-5 * w

    # Lines of bad documents that look like those of good ones are good lines, as long as a bad one remains.
    for _ in range(2):
        w = _descend(line_gradient, np.zeros(lines.shape[1]), 150, 0.1)
        likely = lines @ w
        worst = np.repeat(np.minimum.reduceat(likely, first), counts)
        label = np.where(np.repeat(good, counts) > 0, 1.0, (likely > 0) & (likely > worst))
    truth = np.stack((1 - label, label), axis=1)
    inner = np.ones(len(label), bool)
    inner[first] = False
    here = np.flatnonzero(inner)
    seen = np.einsum("ia,ib->ab", truth[here - 1], truth[here])

    def gradient(value):
        weights, links = value[:-4].reshape(-1, 2), value[-4:].reshape(2, 2)
        p, pairs = marginals(lines @ weights, links, counts)
        return np.concatenate(((lines.T @ (p - truth)).ravel(), (pairs - seen).ravel())) / len(lines) + 1e-5 * value

    value = _descend(gradient, np.concatenate((np.stack((-w / 2, w / 2), axis=1).ravel(), np.zeros(4))), 120, 0.05)
    model["weights"], model["links"] = value[:-4].reshape(-1, 2), value[-4:].reshape(2, 2)
    p, _ = marginals(lines @ model["weights"], model["links"], counts)
    share = np.add.reduceat(p[:, 1] * size, first) / np.add.reduceat(size, first)
    inputs = np.stack((share, np.ones(len(share))), axis=1)

    def mark_gradient(v):
        return inputs.T @ (1 / (1 + np.exp(-np.clip(inputs @ v, -30, 30))) - good) / len(good) + 1e-4 * v

    model["slope"] = _descend(mark_gradient, np.zeros(2), 800, 0.1)
    return model


def score(model: dict, texts: list[bytes | None]) -> np.ndarray:
    """Probability of a good mark for each text."""
    out = np.empty(len(texts))
    for at in range(0, len(texts), 512):
        shapes, sizes = zip(*map(line_shapes, texts[at:at + 512]))
        counts = np.array([len(s) for s in sizes])
        first, size = np.cumsum(counts) - counts, np.concatenate(sizes) + 1.0
        p, _ = marginals(_with_neighbours(np.concatenate(shapes), first) @ model["weights"], model["links"], counts)
        share = np.add.reduceat(p[:, 1] * size, first) / np.add.reduceat(size, first)
        out[at:at + 512] = 1 / (1 + np.exp(-np.clip(share * model["slope"][0] + model["slope"][1], -30, 30)))
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict:
    """Fit the model on a sample, drawn by hash, of the documents that ``labels`` (``doc_id, quality``) marks 0 or 1.

    ``labels`` decides which rows may be learned from.  About ``sample_docs`` documents at most reach the driver, as
    figures per line; rows with nulls are ignored.
    """
    marked = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)")
    share = min(1.0, sample_docs / max(1, marked.count()))
    chosen = marked.where(uniform("doc_id") < share)

    def shapes(batches):
        for batch in batches:
            rows = [line_shapes(text) for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([s.tobytes() for s, _ in rows], pa.binary()),
                 pa.array([n.astype(np.int64).tobytes() for _, n in rows], pa.binary())],
                ["doc_id", "quality", "shapes", "sizes"])

    rows = (docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
            .mapInArrow(shapes, "doc_id long, quality int, shapes binary, sizes binary").collect())
    return fit([(np.frombuffer(r.shapes, np.float32).reshape(-1, SHAPE), np.frombuffer(r.sizes, np.int64), r.quality)
                for r in sorted(rows, key=lambda r: (r.doc_id, r.quality))])


def score_quality(docs: DataFrame, model: dict, into: str = "score") -> DataFrame:
    """``docs`` with a column ``into``: 0 to 1, higher for better documents.  Null and empty texts are one empty line.

    A column already called so is replaced; all others stay, and every row is scored by itself.
    """
    docs = docs.drop(into)

    def run(batches):
        for batch in batches:
            scores = pa.array(score(model, as_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, into])

    schema = with_fields(docs, **{into: "double"})
    return docs.mapInArrow(run, schema)
