"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label.  Every passage is encoded
from its counts of neighbouring byte kinds (letters, digits, symbols, spaces, ...), a gated
attention network learns how much each passage tells, and the classifier scores the weighted
sum of the encoded passages.  So one telling passage can decide about a long document.

The network is fitted to at most ``FIT_DOCUMENTS`` labelled documents of each label; every
document is then scored from its whole text.

* A null or empty text has one empty passage and gets a score too.
* Without labels of both kinds every document gets the share of good labels, or 0.5 without any.
* Repeated rows get the same score.  Only the text is an input.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.quality_rules import _KINDS, N_KINDS, kind_counts, labelled_sample
from ratecraft.llm.text import TextBlock, blocks, free_name, map_batches

FIT_DOCUMENTS = 2000
PASSAGE_BYTES = 1024


def encode_passages(block: TextBlock, size: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The features of each passage of ``size`` bytes (a row's last may be shorter), and each row's first passage."""
    number = np.maximum(1, -(-np.diff(block.rows) // size))
    first = np.concatenate([[0], np.cumsum(number)])
    row = np.repeat(np.arange(len(block)), number)
    cuts = np.append(block.rows[row] + size * (np.arange(len(row)) - first[row]), block.rows[-1])
    counts = kind_counts(block, cuts)
    lengths = np.diff(cuts)
    kinds = _KINDS[block.data]
    piece = np.repeat(np.arange(len(row)), lengths)
    same = piece[1:] == piece[:-1]
    pairs = np.bincount((piece[:-1] * N_KINDS ** 2 + kinds[:-1] * N_KINDS + kinds[1:])[same], minlength=len(row) * N_KINDS ** 2)
    scale = np.maximum(lengths, 1)[:, None]
    return np.column_stack([np.sqrt(pairs.reshape(len(row), -1) / scale), np.sqrt(counts / scale),
                            np.log1p(lengths) / 7]).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the classifier; without weights every score is ``share``."""

    weights: dict[str, np.ndarray]
    share: float = 0.5

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        tell, gate = np.tanh(h @ w["tell"]), _sigmoid(h @ w["gate"])
        raw = (tell * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        power = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[bag])
        share = power / np.add.reduceat(power, first[:-1])[bag]
        z = np.add.reduceat(share[:, None] * h, first[:-1])
        return {"h": h, "tell": tell, "gate": gate, "bag": bag, "share": share, "z": z,
                "score": _sigmoid(z @ w["judge"] + w["judge_bias"])}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The chance that each bag of passages is a good document."""
        return self._forward(x, first)["score"] if self.weights else np.full(len(first) - 1, self.share)

    @classmethod
    def fit(cls, bags: list[np.ndarray], good: np.ndarray, steps: int = 600, batch: int = 256, width: int = 24,
            rate: float = 0.01, shrink: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Fit by Adam on the log loss; both labels weigh the same in total."""
        good = np.asarray(good, float)
        if not len(good) or good.min() == good.max():
            return cls({}, float(good.mean()) if len(good) else 0.5)
        rng = np.random.default_rng(seed)
        draw = lambda *size: rng.normal(0, 1 / np.sqrt(size[0]), size)
        w = {"encode": draw(bags[0].shape[1], width), "encode_bias": np.zeros(width), "tell": draw(width, width),
             "gate": draw(width, width), "attend": draw(width), "judge": draw(width), "judge_bias": np.zeros(1)}
        model, mean, square = cls(w), {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
        groups = [np.flatnonzero(good == k) for k in (0, 1)]
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(g, batch // 2) for g in groups])
            x = np.concatenate([bags[i] for i in chosen]).astype(float)
            first = np.cumsum([0, *(len(bags[i]) for i in chosen)])
            f = model._forward(x, first)
            off = (f["score"] - good[chosen]) / len(chosen)
            dz = off[:, None] * w["judge"]
            pull = (dz[f["bag"]] * f["h"]).sum(1)
            draw_ = f["share"] * (pull - np.add.reduceat(f["share"] * pull, first[:-1])[f["bag"]])
            both = draw_[:, None] * w["attend"]
            d_tell, d_gate = both * f["gate"] * (1 - f["tell"] ** 2), both * f["tell"] * f["gate"] * (1 - f["gate"])
            dh = f["share"][:, None] * dz[f["bag"]] + d_tell @ w["tell"].T + d_gate @ w["gate"].T
            dx = dh * (1 - f["h"] ** 2)
            slope = {"encode": x.T @ dx, "encode_bias": dx.sum(0), "tell": f["h"].T @ d_tell, "gate": f["h"].T @ d_gate,
                     "attend": (f["tell"] * f["gate"]).T @ draw_, "judge": f["z"].T @ off, "judge_bias": off.sum(keepdims=True)}
            for k in w:
                g = slope[k] + shrink * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return model


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", where: F.Column | None = None, per_label: int = FIT_DOCUMENTS) -> AttentionModel:
    """Fit the network to documents with known quality; ``where`` restricts the labels."""
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col, label_col, per_label, where)

    def encode(batch):
        bags = []
        for _, _, block in blocks(batch.column(0)):
            x, first = encode_passages(block)
            bags += [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column(1), batch.column(2)], names=["bag", "label", "id"])

    columns = sample.select(text_col, "__label", F.xxhash64("__id").alias("id"))
    found = map_batches(columns, encode, "bag binary, label int, id long").toArrow().sort_by("id")
    width = encode_passages(TextBlock(np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0].shape[1]
    bags = [np.frombuffer(x, np.float32).reshape(-1, width) for x in found["bag"].to_pylist()]
    return AttentionModel.fit(bags, np.array(found["label"].to_pylist()))


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with one more column: the chance that the document is good."""
    name, at = free_name(docs, score), docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batch):
        scores = [shared.value.score(*encode_passages(block)) for _, _, block in blocks(batch.column(at))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                                         names=[*batch.schema.names, name])

    return map_batches(docs, judge, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
