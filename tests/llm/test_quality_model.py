"""Learning of the quality score: gradients and whole documents."""

from __future__ import annotations

import numpy as np

from pricelens.llm import quality_model as Q


def test_gradients_equal_differences_of_the_loss():
    draw = np.random.default_rng(1)
    bags = [draw.random((n, Q.N_FEATURES)) for n in (1, 3, 6)]
    rows, starts, labels = np.concatenate(bags), np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])
    model = Q.fit(bags, [1, 0, 1], epochs=3)

    def loss():
        score = model.forward(rows, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(rows, starts, labels).items():
        values = model.weights[name].reshape(-1)
        for at in draw.integers(0, len(values), 5):
            kept = values[at]
            values[at] = kept + 1e-5
            above = loss()
            values[at] = kept - 1e-5
            assert np.isclose((above - loss()) / 2e-5, np.reshape(gradient, -1)[at], rtol=1e-3, atol=1e-7), name
            values[at] = kept


def test_all_passages_of_a_document_are_learned_from(spark, monkeypatch):
    learned = {}
    monkeypatch.setattr(Q, "fit", lambda bags, labels: learned.update(zip(labels, map(len, bags))))
    documents = spark.createDataFrame([(1, "a long text " * 5000), (2, None)], "doc_id long, text string")
    Q.learn_quality(documents, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert learned == {1: -(-15000 // Q.PASSAGE), 0: 1}
