"""Toxicity: how much likelier a text's words are among toxic documents than ordinary ones.

Two unigram models with absolute discounting, one per class, share their backoff counts: an
expression too rare to tell the classes apart gets nearly the same likelihood from both. A
word not seen often enough backs off to its first letters, which catches new endings of a
known stem. Differences between the log-likelihoods beyond a margin are summed, divided by
the text's length, and mapped to a probability by a logistic curve.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.words import TEXTS_AT_ONCE
from chartlake.session import materialize, python_batches

#: Most labelled documents that the models are fitted on.
MAX_LABELLED = 20_000
#: Absolute discount, weight of the shared counts, and documents added to each of them.
DISCOUNT, SHARED, PRIOR = 0.75, 0.1, 30
#: Documents that must hold an expression before its own counts are used.
LEAST_SEEN = 2
#: Log-likelihood differences up to this are taken for noise.
MARGIN = 1.5
#: Lengths of the word beginnings that a rare word backs off to, in order.
STEMS = (5, 4)
#: Documents with at least this score are toxic.
THRESHOLD = 0.7

_words = re.compile(r"[^\W\d_]+").findall


def expressions(word: str) -> list[str]:
    """A word and the beginnings it backs off to; a beginning ends with a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


@dataclass
class Counts:
    """Per expression, how many ordinary and toxic documents hold it, and all documents."""

    seen: dict[str, tuple[int, int]] = field(default_factory=dict)
    documents: tuple[int, int] = (0, 0)

    def evidence(self, word: str, own: int | None = None) -> float:
        """Log-likelihood difference of a word beyond the margin.

        ``own`` is the class of the document at hand if it was itself counted; it is then
        left out.
        """
        total = sum(self.documents)
        for x in expressions(word):
            a, b = self.seen.get(x, (0, 0))
            a, b = a - (own == 0), b - (own == 1)
            if a + b >= LEAST_SEEN:
                shared = SHARED * (a + b + PRIOR) / total
                likelihood = [(1 - SHARED) * max(n - DISCOUNT, 0) / max(1, of) + shared
                              for n, of in zip((a, b), self.documents, strict=True)]
                return max(0.0, math.log(likelihood[1] / likelihood[0]) - MARGIN)
        return 0.0


class Evidence(dict):
    """Evidence per word, worked out when a word is first met."""

    def __init__(self, counts: Counts):
        self.counts = counts

    def __missing__(self, word: str) -> float:
        value = self.counts.evidence(word)
        if len(self) < 500_000:
            self[word] = value
        return value


@dataclass
class Model:
    """Fitted models: telling expressions, and the curve from evidence to probability."""

    counts: Counts
    slope: float = 0.0
    offset: float = -20.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        x = self.slope * np.log(evidence + 1e-4) + self.offset
        return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def mean_evidence(text: str | None, of) -> float:
    """Evidence per word of a text; 0 for a text without words."""
    words = _words(text.lower()) if text else []
    return sum(map(of, words)) / len(words) if words else 0.0


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the logarithm of the evidence, lightly damped."""
    x = np.c_[np.log(evidence + 1e-4), np.ones(len(evidence))]
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2) * 1e-2,
                               x.T @ (toxic - p) - 1e-2 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        max_labelled: int = MAX_LABELLED) -> Model:
    """Fit both models on at most ``max_labelled`` labelled documents, chosen by a hash of the key.

    Labels that are null are ignored; of several for one key the greatest counts. Without
    documents of both classes the model scores everything 0.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("key"), "key").limit(max_labelled))
    known = materialize(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                        .join(F.broadcast(chosen), "key"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Model(Counts())

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(x, y) for t, y in zip(batch["text"], batch["toxic"], strict=True)
                    for x in {e for w in set(_words((t or "").lower())) for e in expressions(w)}]
            yield pd.DataFrame(rows, columns=["expression", "toxic"])

    with python_batches(docs.sparkSession, TEXTS_AT_ONCE):
        seen = (known.select("text", "toxic").mapInPandas(held, "expression string, toxic int")
                .groupBy("expression").agg(F.count("*").alias("n"), F.sum("toxic").alias("b"))
                .filter(F.col("n") >= LEAST_SEEN).toPandas())
    n, b = seen["n"].tolist(), seen["b"].tolist()
    counts = Counts(dict(zip(seen["expression"], ((x - y, y) for x, y in zip(n, b, strict=True)), strict=True)),
                    (sizes[0], sizes[1]))

    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def left_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "evidence": [
                mean_evidence(t, lambda w, y=y: shared.value.evidence(w, y))
                for t, y in zip(batch["text"], batch["toxic"], strict=True)]})

    with python_batches(docs.sparkSession, TEXTS_AT_ONCE):
        rows = known.select("text", "toxic").mapInPandas(left_out, "toxic int, evidence double").toPandas()
    slope, offset = _curve(rows["evidence"].to_numpy(), rows["toxic"].to_numpy())
    return Model(_telling(counts), slope, offset)


def _telling(counts: Counts) -> Counts:
    """Only what can make a difference: expressions with evidence, and words that would
    otherwise back off to one of them."""
    loud = {x for x in counts.seen if counts.evidence(x) > 0} if counts.seen else set()
    loud |= {x for x in counts.seen if x.endswith("-") and _direct(counts, x) > 0}
    return Counts({x: c for x, c in counts.seen.items()
                   if x in loud or any(e in loud for e in expressions(x.rstrip("-"))[1:])}, counts.documents)


def _direct(counts: Counts, expression: str) -> float:
    return Counts({"": counts.seen[expression]}, counts.documents).evidence("")


def score(text: Column, model: Model) -> Column:
    """Probability that a text is toxic, 0 to 1; a text without words has no evidence."""
    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = Evidence(model.counts).__getitem__
        for part in texts:
            yield pd.Series(model.probability(np.array([mean_evidence(t, of) for t in part])))

    return scored(text)
