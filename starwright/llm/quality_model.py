"""Quality classifier by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage
is encoded, a gated attention weighs the passages, and the weighted sum is
scored. The weights are learned with the rest, so a document with one bad
passage can be told from one without knowing which passage was bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import prefix_hash, runs, slices, window_hash, word_spans

PASSAGE_WORDS = 64
SLICE_BYTES = 1 << 20  # of text measured at a time, in arrays of many times that
_BYTE_KINDS = [
    list(range(0x41, 0x5B)),
    list(range(0x30, 0x3A)),
    [ord(c) for c in "#*$%&|<>"],
    [ord("!")],
    [ord(c) for c in ".,;:?"],
    list(range(0x80, 0x100)),
]
N_FEATURES = len(_BYTE_KINDS) + 7


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of up to 64 words, whole texts covered, and
    the number of passages per document (one at least; without words, its
    features are zero)."""
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    counts = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    within = runs(counts) * PASSAGE_WORDS
    begin = np.repeat(first[:-1], counts) + within
    end = np.minimum(begin + PASSAGE_WORDS, np.repeat(first[1:], counts))
    words = np.maximum(end - begin, 0)
    hashes = window_hash(prefix_hash(data), starts, ends)
    sums = lambda x: np.diff(np.append(0, np.cumsum(x))[np.stack([begin, np.maximum(end, begin)], 1)], axis=1)[:, 0]
    lengths = ends - starts
    size = np.maximum(sums(lengths), 1)
    columns = []
    for kind in _BYTE_KINDS:
        of_kind = np.zeros(256, bool)
        of_kind[kind] = True
        total = np.append(0, np.cumsum(of_kind[data]))
        columns.append(sums(total[ends] - total[starts]) / size)
    lines = np.append(0, np.cumsum(data == 0x0A))
    breaks = lines[np.append(starts, len(data))]
    per_word = [np.append(False, hashes[1:] == hashes[:-1]), np.append([False] * 2, hashes[2:] == hashes[:-2])[: len(hashes)], lengths == 1, np.diff(breaks) > 0]
    columns += [sums(x[: len(hashes)]) / np.maximum(words, 1) for x in per_word]
    columns += [size / np.maximum(words, 1) / 10, words / PASSAGE_WORDS, words == 0]
    return np.stack(columns, 1).astype(np.float32), counts


class AttentionModel:
    """Gated attention over encoded passages, trained by Adam."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda a, b: (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.w = {
            "encode": draw(N_FEATURES, hidden), "encode_bias": np.zeros(hidden, np.float32),
            "value": draw(hidden, gate), "gate": draw(hidden, gate), "weigh": draw(gate, 1),
            "score": draw(hidden, 1), "score_bias": np.zeros(1, np.float32),
        }
        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.w, np.cumsum(counts) - counts
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.maximum(x @ w["encode"] + w["encode_bias"], 0)
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (value * gate @ w["weigh"])[:, 0]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), counts))
        attention = e / np.repeat(np.add.reduceat(e, first), counts)
        bag = np.add.reduceat(attention[:, None] * h, first)
        score = 1 / (1 + np.exp(-np.clip((bag @ w["score"])[:, 0] + w["score_bias"][0], -30, 30)))
        return {"x": x, "h": h, "value": value, "gate": gate, "attention": attention, "bag": bag, "score": score}

    def predict(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 per document."""
        return self._forward(x, counts)["score"] if len(counts) else np.zeros(0, np.float32)

    def _gradients(self, f: dict[str, np.ndarray], counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.w, np.cumsum(counts) - counts
        error = (f["score"] - labels)[:, None] / len(labels)
        bag = np.repeat(error @ w["score"].T, counts, axis=0)
        a = f["attention"]
        pull = (bag * f["h"]).sum(1)
        raw = (a * (pull - np.repeat(np.add.reduceat(a * pull, first), counts)))[:, None]
        both = raw @ w["weigh"].T
        value, gate = both * f["gate"] * (1 - f["value"] ** 2), both * f["value"] * f["gate"] * (1 - f["gate"])
        h = (a[:, None] * bag + value @ w["value"].T + gate @ w["gate"].T) * (f["h"] > 0)
        return {
            "encode": f["x"].T @ h, "encode_bias": h.sum(0), "value": f["h"].T @ value, "gate": f["h"].T @ gate,
            "weigh": (f["value"] * f["gate"]).T @ raw, "score": f["bag"].T @ error, "score_bias": error.sum(0),
        }

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 192, rate: float = 0.01) -> AttentionModel:
        """Learn from bags in a fixed order of drawing; equal input gives an equal model."""
        if not len(labels):
            return self
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        rng = np.random.default_rng(0)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        first, order = np.cumsum(counts) - counts, np.zeros(0, np.int64)
        for step in range(1, steps + 1):
            if not len(order):
                order = rng.permutation(len(labels))
            some, order = order[:batch], order[batch:]
            rows = np.repeat(first[some], counts[some]) + runs(counts[some])
            slopes = self._gradients(self._forward(x[rows], counts[some]), counts[some], labels[some])
            for k, g in slopes.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                self.w[k] -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def learns(id_col: str) -> Column:
    """Whether a document may be learned from; a fifth of the ids is held out."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 != 0


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_labels: int = 10_000) -> AttentionModel:
    """Fit the model on labelled documents outside the held-out fifth.

    At most ``max_labels`` labels are used, drawn by a hash of the id, so the
    passages that reach the driver are those of a bounded number of
    documents. Labels of null and documents without a label teach nothing;
    without any, the model is untrained.
    """
    chosen = labels.where(learns(id_col) & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_labels)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES):
                x, counts = passages(data, offsets)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").cast(pa.string()), rows.column("label"), pa.array([x[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())], ["id", "label", "x"]
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = sorted(texts.mapInArrow(measure, "id string, label double, x binary").collect(), key=lambda r: (r["id"], r["x"]))
    x = np.frombuffer(b"".join(r["x"] for r in found), np.float32).reshape(-1, N_FEATURES)
    counts = np.array([len(r["x"]) // (4 * N_FEATURES) for r in found], np.int64)
    return AttentionModel().fit(x, counts, np.array([r["label"] for r in found], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text") -> DataFrame:
    """``docs`` as struct ``row``, with the model's ``score`` of the whole text.

    Only the text enters the score. A null, empty or blank text is scored as
    one empty passage. Columns of any name pass through in ``row``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(model.predict(*passages(data, offsets)).astype(np.float64))], ["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")
