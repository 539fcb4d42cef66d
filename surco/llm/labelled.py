"""A bounded sample of labelled documents, on which small classifiers are fitted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, max_rows: int, max_chars: int = 16_000_000,
                    id_column: str = "doc_id", text_column: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``max_rows`` labelled documents with ``max_chars`` in all, the same ones at each run.

    Documents are taken in the order of a hash of their id, so the sample is spread over all of
    them, long ones included; those without a text or label are passed over.
    """
    rated = labels.select(labels[id_column].alias("rated_id"), label.cast("int").alias("label")).where("label is not null")
    rated = rated.groupBy("rated_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("rated_id"), "rated_id").limit(max_rows)
    texts = docs.select(docs[id_column].alias("text_id"), docs[text_column].alias("text"))
    rows = texts.join(F.broadcast(rated), F.col("text_id") == F.col("rated_id")).where("text <> ''").select("rated_id", "text", "label")
    order = [F.xxhash64("rated_id"), F.col("rated_id"), F.col("text")]
    sample = rows.orderBy(*order).limit(max_rows).withColumn("upto", F.sum(F.length("text")).over(Window.orderBy(*order)))
    found = sample.where(F.col("upto") <= max_chars).select("text", "label").toArrow()
    return found["text"].combine_chunks(), found["label"].to_numpy()


class Adam:
    """Steps along the gradient, each parameter at its own pace."""

    def __init__(self, *parameters: np.ndarray, rate: float):
        self.parameters, self.rate, self.turn = parameters, rate, 0
        self.means = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]

    def step(self, *gradients: np.ndarray) -> None:
        self.turn += 1
        for p, g, (m, v) in zip(self.parameters, gradients, self.means):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.turn)) / (np.sqrt(v / (1 - 0.99**self.turn)) + 1e-8)
