"""Document quality by a linear support vector machine on naive Bayes features.

A document is the set of its distinct character trigrams (as bytes) and of marks for words repeated
in a row.  Each indicator is scaled by the log ratio of its smoothed frequency in good and in bad
documents, and a linear hinge-loss model is fitted to these vectors by dual coordinate descent.  A
logistic curve fitted on the margins turns them into scores between 0 and 1.

The class counts come from a bounded sample of the labelled documents and the coordinate descent from a
smaller one, see ``train``.  The chosen labels go to the documents, so no text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
BUCKETS = 1 << BITS
REPEAT_MARKS = 4


def indicators(text: str | None) -> np.ndarray:
    """Distinct feature ids of a text, an empty array for an empty or null one.

    The last ids of the range stand for runs of the same word (2, 3, 4, 5 or more in a row).
    """
    raw = (text or "").encode("utf-8", "replace")
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.unique(b)
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    code = ((code * np.uint32(2654435769)) >> np.uint32(32 - BITS)) % (BUCKETS - REPEAT_MARKS)
    seen = np.zeros(BUCKETS, bool)
    seen[code] = True
    words = raw.split()
    run = longest = 1
    for a, c in zip(words, words[1:]):
        if a == c:
            run += 1
            longest = max(longest, run)
        else:
            run = 1
    seen[BUCKETS - REPEAT_MARKS:BUCKETS - REPEAT_MARKS + min(longest - 1, REPEAT_MARKS)] = True
    return np.flatnonzero(seen).astype(np.uint32)


@dataclass
class QualityModel:
    """Weights of the margin: the class log ratios times the support vector weights."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, ids: np.ndarray) -> float:
        x = self.ratio[ids]
        return float(x @ self.weight[ids] / (np.sqrt(x @ x) or 1.0) + self.bias)

    def score(self, text: str | None) -> float:
        z = self.slope * self.margin(indicators(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def log_ratios(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed, normalised indicator counts of the two classes."""
    p, q = good + 1.0, bad + 1.0
    return np.log((p / p.sum()) / (q / q.sum()))


def dual_coordinate_descent(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray,
                            cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model; rows of the rarer class cost as much in total."""
    w, bias = np.zeros(BUCKETS), 0.0
    alpha = np.zeros(len(rows))
    share = np.array([np.mean(y < 0), np.mean(y > 0)])
    top = cost * np.where(y > 0, 0.5 / max(share[1], 1e-9), 0.5 / max(share[0], 1e-9))
    values = []
    for ids in rows:
        x = ratio[ids]
        values.append(x / (np.sqrt(x @ x) or 1.0))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            ids, x = rows[i], values[i]
            slope = y[i] * (w[ids] @ x + bias) - 1
            new = min(max(alpha[i] - slope / (x @ x + 1.0), 0.0), top[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[ids] += step * x
                bias += step
                alpha[i] = new
    return w, bias


def _logistic(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve from margins to probabilities, by Newton's method."""
    n1, n0 = (y > 0).sum(), (y < 0).sum()
    t = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    c = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ c, -30, 30)))
        h = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        c = c - np.clip(np.linalg.solve(h, x.T @ (p - t) + 1e-3 * c), -5, 5)
    return float(c[0]), float(c[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", count_rows: int = 100_000,
          fit_rows: int = 8000) -> QualityModel:
    """Fit the model on the documents that have a label (1 good, 0 bad).

    ``count_rows`` bounds the labelled documents behind the log ratios and ``fit_rows`` those of the
    coordinate descent: the ones with the smallest hashed ids, about so many in expectation.  Rows with a
    null id or label are not used; an id with several labels takes the smallest.  Without rows of
    both classes the model scores every text alike.
    """
    y = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_y"))
         .dropna().groupBy("_id").agg(F.min("_y").alias("_y")))
    labelled = max(1, y.count())

    def among(rows: int) -> Column:
        return F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(min(1.0, rows / labelled) * (1 << 20))

    in_fit = among(fit_rows)
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(y.where(among(count_rows))), "_id").select("_text", "_y", in_fit.alias("_fit")))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Class counts of the whole partition, and the vectors of the rows in the sample."""
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            vectors = []
            for text, label, fit in zip(batch["_text"], batch["_y"], batch["_fit"]):
                ids = indicators(text)
                counts[int(label > 0), ids] += 1
                if fit:
                    vectors.append((int(label > 0), ids.tobytes()))
            yield pd.DataFrame(vectors, columns=["y", "ids"]).assign(bucket=None, n=None)
        for y in (0, 1):
            ids = np.flatnonzero(counts[y])
            yield pd.DataFrame({"y": y, "ids": None, "bucket": ids, "n": counts[y, ids]})

    made = (rows.mapInPandas(tally, "y int, ids binary, bucket int, n long")
            .checkpoint(eager=True))
    counts = np.zeros((2, BUCKETS), np.int64)
    summed = made.where("bucket is not null").groupBy("y", "bucket").agg(F.sum("n").alias("n"))
    found = summed.toArrow()  # at most 2 x BUCKETS rows
    counts[found["y"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    sample = made.where("bucket is null").select("y", "ids").collect()  # about fit_rows rows
    target = np.array([1.0 if r["y"] else -1.0 for r in sample])
    ratio = log_ratios(counts[1], counts[0])
    if len(set(target)) < 2:
        good = float(np.mean(target > 0)) if len(target) else 0.5
        shift = float(np.log((good + 0.01) / (1.01 - good)))
        return QualityModel(ratio, np.zeros(BUCKETS), 0.0, 1.0, shift)
    vectors = [np.frombuffer(r["ids"], np.uint32) for r in sample]
    weight, bias = dual_coordinate_descent(vectors, target, ratio)
    model = QualityModel(ratio, weight, bias, 1.0, 0.0)
    model.slope, model.shift = _logistic(np.array([model.margin(v) for v in vectors]), target)
    return model


def with_score(docs: DataFrame, model: QualityModel, text_col: str = "text",
               score_col: str = "score") -> DataFrame:
    """Add ``score_col``: the probability that a document is good.  All other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the input

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in text], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
