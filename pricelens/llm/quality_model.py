"""A document quality score learned by attention over passages.

A document is a bag of passages with one label.  Every passage is encoded by
itself.  A gated attention layer learns from the documents' labels how much each
passage counts, and the weighted mean of the encodings gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_batches, texts_of

PASSAGE = 64  # words
HIDDEN, GATE = 16, 8
SAMPLE = 4000  # labelled documents used for learning, at most half of them of one label

# Letters, digits, white space and characters beyond ASCII are a class each, and so is every punctuation mark.
_CLASS = np.array(
    [0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b >= 128 else 4 if b <= 32 else b
     for b in range(256)]
)
_CLASS = np.unique(_CLASS, return_inverse=True)[1]
N_FEATURES = int(_CLASS.max()) + 4


def passage_features(text: str) -> np.ndarray:
    """One row per passage: shares of character classes, word length, distinct and repeated words."""
    words = text.encode("utf-8", "replace").split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE)), N_FEATURES), np.float32)
    for row, at in zip(rows, range(0, len(words), PASSAGE)):
        some = words[at : at + PASSAGE]
        data = b" ".join(some)
        row[:-3] = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=N_FEATURES - 3)
        row[:-3] /= len(data)
        row[-3] = len(data) / len(some) / 10
        row[-2] = len(set(some)) / len(some)
        row[-1] = sum(map(bytes.__eq__, some, some[1:])) / len(some)
    return rows


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, of the two attention branches, and of the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict:
        """All layers for the passages of several documents; ``starts`` has each document's first row."""
        w = self.weights
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        attention = (t * g) @ w["attention"]
        lengths = np.diff([*starts, len(rows)])
        attention = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), lengths))
        attention /= np.repeat(np.add.reduceat(attention, starts), lengths)
        bag = np.add.reduceat(attention[:, None] * h, starts)
        score = _sigmoid(bag @ w["score"] + w["score_bias"])
        return {"x": x, "h": h, "t": t, "g": g, "a": attention, "bag": bag, "score": score, "lengths": lengths}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(rows, starts)
        d_score = (f["score"] - labels) / len(labels)
        d_bag = np.repeat(d_score[:, None] * w["score"], f["lengths"], axis=0)
        d_a = (d_bag * f["h"]).sum(1)
        mean = np.repeat(np.add.reduceat(d_a * f["a"], starts), f["lengths"])
        d_logit = (f["a"] * (d_a - mean))[:, None] * w["attention"]
        d_t, d_g = d_logit * f["g"] * (1 - f["t"] ** 2), d_logit * f["t"] * f["g"] * (1 - f["g"])
        d_h = f["a"][:, None] * d_bag + d_t @ w["tanh"].T + d_g @ w["gate"].T
        d_h *= 1 - f["h"] ** 2
        return {
            "encode": f["x"].T @ d_h, "encode_bias": d_h.sum(0), "tanh": f["h"].T @ d_t, "gate": f["h"].T @ d_g,
            "attention": (f["t"] * f["g"]).T @ (f["a"] * (d_a - mean)),
            "score": f["bag"].T @ d_score, "score_bias": d_score.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: list[int], epochs: int = 40, batch: int = 128) -> AttentionModel:
    """Learn from bags of passage features and their labels (0 or 1), by Adam on the log loss."""
    draw = np.random.default_rng(0)
    rows = np.concatenate(bags) if bags else np.zeros((1, N_FEATURES), np.float32)
    shapes = {
        "encode": (N_FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "tanh": (HIDDEN, GATE), "gate": (HIDDEN, GATE),
        "attention": (GATE,), "score": (HIDDEN,), "score_bias": (1,),
    }
    weights = {k: draw.normal(0, 0.2, s) * (not k.endswith("bias")) for k, s in shapes.items()}
    model = AttentionModel(rows.mean(0), rows.std(0) + 0.01, weights)
    labels = np.array(labels, float)
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(bags))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            lengths = [len(bags[i]) for i in some]
            starts = np.cumsum([0, *lengths[:-1]])
            step += 1
            found = model.gradients(np.concatenate([bags[i] for i in some]), starts, labels[some])
            for name, gradient in found.items():
                gradient = gradient + 1e-4 * weights[name]
                first[name] += 0.1 * (gradient - first[name])
                second[name] += 0.001 * (gradient**2 - second[name])
                weights[name] -= (
                    0.01 * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                )
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionModel:
    """Learn from labelled documents: ``labels`` has ``doc_id, quality`` (0 or 1), ``documents`` ``doc_id, text``.

    At most ``sample`` documents, half of each label, are drawn by a hash of
    their id; all their passages count.  Null ids and labels are skipped; of several labels of one id
    the lowest counts.  Without labelled documents every score is about a half.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    draws = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for q in (0, 1)]
    drawn = documents.select("doc_id", "text").join(F.broadcast(draws[0].union(draws[1])), "doc_id")

    def build(batch):
        bags = [passage_features(text) for text in texts_of(batch)]
        return {"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "bag": [b.tobytes() for b in bags]}

    bags = map_batches(drawn, build, "doc_id long, quality int, bag binary").dropDuplicates(["doc_id"])
    rows = sorted(bags.collect())
    return fit([np.frombuffer(r.bag, np.float32).reshape(-1, N_FEATURES) for r in rows], [r.quality for r in rows])


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` for each row of ``documents``: how likely label 1 is, from 0 to 1.

    Only the text counts, all of it.  A null text is scored like an empty one.
    """

    def build(batch):
        scores = []
        for text in texts_of(batch):
            scores.append(float(model.forward(passage_features(text), np.array([0]))["score"][0]))
        return {"doc_id": batch.column("doc_id"), "score": scores}

    return map_batches(documents.select("doc_id", "text"), build, "doc_id long, score double")
