"""Toxicity severity by cumulative-link ordinal regression.

A document's features are its distinct words and word openings, hashed. Those
that occur clearly more or less often in toxic documents than in clean ones of
the same language get a weight; the less clear, the more it is shrunk. One
weighted sum serves all grades: ordered thresholds cut it into grades, and the
model gives the expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import column, text_udf, unused_name
from strata.llm.words import Words, blocks

FEATURE_BITS = 20
# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 12_000
# Standard errors by which a feature's share of toxic and clean documents must differ,
# and from which on its weight is not shrunk.
EVIDENCE = 4.5
FULL_EVIDENCE = 7.0
GRADES = 3
STEPS = 400


def _features(words: Words) -> np.ndarray:
    """Feature numbers of every word (first row) and of its opening (second row)."""
    shift = np.uint64(64 - FEATURE_BITS)
    return np.stack([words.hashes >> shift, (words.heads * np.uint64(0x9E3779B1)) >> shift]
                    ).astype(np.int64)


@dataclass
class SeverityModel:
    """Weights by feature number and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, one row per document."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        words = Words.of(texts)
        numbers = _features(words)
        kind, at = np.nonzero(self.weights[numbers])
        text = np.searchsorted(words.first, at, "right") - 1
        distinct = np.unique((text << FEATURE_BITS) | numbers[kind, at])
        return np.bincount(distinct >> FEATURE_BITS,
                           self.weights[distinct & ((1 << FEATURE_BITS) - 1)], len(texts))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int = GRADES,
                steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link logistic model, by damped gradient steps.

    The thresholds are a first one and positive gaps, so they stay in order.
    """
    parameters = np.zeros(x.shape[1] + grades - 1)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, cuts = parameters[:x.shape[1]], parameters[x.shape[1]:]
        gaps = np.exp(cuts[1:])
        thresholds = np.cumsum(np.concatenate([cuts[:1], gaps]))
        chance = np.clip(1 / (1 + np.exp(np.clip(thresholds - (x @ weights)[:, None], -50, 50))),
                         1e-9, 1 - 1e-9)
        # The chance of each grade is the difference of neighbouring cumulative chances.
        bounds = np.hstack([np.ones((len(x), 1)), chance, np.zeros((len(x), 1))])
        rows = np.arange(len(x))
        own = np.maximum(bounds[rows, grade] - bounds[rows, grade + 1], 1e-9)
        slope = bounds * (1 - bounds)
        pull = np.zeros_like(bounds)
        pull[rows, grade] = slope[rows, grade] / own
        pull[rows, grade + 1] -= slope[rows, grade + 1] / own
        by_threshold = -pull[:, 1:-1].sum(axis=0)
        towards = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([x.T @ pull.sum(axis=1) - 0.01 * weights,
                                   towards[:1], towards[1:] * gaps]) / len(x)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters = parameters + 0.1 * (mean / (1 - 0.9**step)) / (
            np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = parameters[x.shape[1]:]
    return parameters[:x.shape[1]], np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def _distinct_features(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        out.append(np.unique(_features(Words.of([text.as_py() or b""]))).astype(np.int32))
    return pa.array(out, pa.list_(pa.int32()))


def _evidence(numbers: np.ndarray, document: np.ndarray, toxic: np.ndarray,
              language: np.ndarray) -> np.ndarray:
    """Standard errors by which each feature is more frequent in toxic documents of a language.

    Languages without both kinds of label are taken together.
    """
    _, group = np.unique(language, return_inverse=True)
    bad, all_ = np.bincount(group, toxic), np.bincount(group)
    group = np.where((bad > 0) & (bad < all_), np.arange(len(all_)) + 1, 0)[group]
    excess, variance = np.zeros((2, 1 << FEATURE_BITS))
    for g in np.unique(group):
        n, bad = (group == g).sum(), toxic[group == g].sum()
        if bad in (0, n):
            continue
        here = group[document] == g
        found = np.bincount(numbers[here], minlength=len(excess))
        excess += np.bincount(numbers[here & toxic[document]], minlength=len(excess)) - found * (bad / n)
        variance += found * (n - found) * (bad / n * (1 - bad / n) / (n - 1))
    return excess / np.sqrt(np.where(variance > 0, variance, np.inf))


def fit_severity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", rows: int = TRAINING_DOCUMENTS,
                 language_column: str = "lang") -> SeverityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Clean documents are grade
    0. Toxic ones with more distinct toxic features than half of them are grade
    2, the others grade 1. Rows with a NULL id or label are left out. Without
    both kinds of label every document has severity 0. Documents without a
    language, or all if ``docs`` lacks the column, count as one language.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              .select(F.col("doc_id").alias("_labelled"), "toxic"))
    found = text_udf(_distinct_features, "array<int>")
    language = column(language_column).cast("string") if language_column in docs.columns else F.lit("")
    table = (docs.select(column(id_column).alias("_id"), column(text_column).alias("_text"),
                         F.coalesce(language, F.lit("")).alias("language"))
             .join(F.broadcast(chosen), F.col("_id") == F.col("_labelled"))
             .select("toxic", "language", found(F.col("_text").cast("binary")).alias("features")).toArrow())
    toxic = table["toxic"].to_numpy().astype(bool)
    features = table["features"].combine_chunks()
    weights = np.zeros(1 << FEATURE_BITS)
    if not toxic.any() or toxic.all():
        return SeverityModel(weights, np.full(GRADES - 1, np.inf))
    numbers = features.flatten().to_numpy()
    document = np.repeat(np.arange(len(toxic), dtype=np.int32), features.value_lengths().to_numpy())
    evidence = _evidence(numbers, document, toxic, table["language"].to_numpy().astype(str))
    used = np.flatnonzero(np.abs(evidence) >= EVIDENCE)
    # A smaller value costs a feature more penalty for the same effect.
    value = np.minimum(np.abs(evidence[used]) / FULL_EVIDENCE, 1) ** 2
    place = np.full(len(weights), -1, np.int32)
    place[used] = np.arange(len(used))
    kept = np.flatnonzero(place[numbers] >= 0)
    document, numbers = document[kept], numbers[kept]
    signs = np.bincount(document[evidence[numbers] > 0], minlength=len(toxic))
    grade = np.where(toxic, 1 + (signs > np.median(signs[toxic])), 0)
    x = np.zeros((len(toxic), len(used)))
    x[document, place[numbers]] = value[place[numbers]]
    del table, features, document, numbers
    fitted, thresholds = fit_ordinal(x, grade)
    weights[used] = fitted * value
    return SeverityModel(weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to 2) and ``toxic`` (more likely than not).

    NULL and empty texts have no features and score like them. The columns
    replace any of these names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model, severity, toxic = shared.value, [], []
        for block in blocks(texts):
            chance = model.above(model.scores(block))
            severity.append(chance.sum(axis=1))
            toxic.append(chance[:, 0] > 0.5)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(severity)), pa.array(np.concatenate(toxic))],
            names=["severity", "toxic"])

    score = text_udf(score, "struct<severity:double, toxic:boolean>")
    kept = [column(c) for c in docs.columns if c.lower() not in ("severity", "toxic")]
    name = unused_name(docs, "scored")
    return (docs.select(*kept, score(column(text_column).cast("binary")).alias(name))
            .select(*kept, column(name)["severity"].alias("severity"), column(name)["toxic"].alias("toxic")))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """``docs`` without those that a model fitted on their own labels finds toxic.

    NULL and empty texts are judged like texts without features, and rows that
    share an id one by one. An empty table stays empty.
    """
    model = fit_severity(docs, labels, id_column, text_column)
    # The verdict must not replace one of the documents' own columns.
    rows = docs.select(F.struct(*map(column, docs.columns)).alias("row"), column(text_column).alias("text"))
    kept = score_severity(rows, model).filter(~F.col("toxic"))
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
