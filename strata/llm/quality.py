"""Text quality by Bradley-Terry pairwise ranking.

A pair of a good and a poor document says which one is preferred. The model
gives each document a score, a weighted sum of measures of its text, so that
the logistic of a score difference is the chance of that preference. Documents
are told apart at the quantile of scores that matches the share of poor ones.

All labelled documents count. They are dealt into groups, in which every good
one is compared with every poor one. Spark sums slopes and curvatures over the
groups; only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import column, staged, text_udf
from strata.llm.words import Words, blocks

# Labelled documents compared with each other, and those of the rarer kind among them at least, on average.
GROUP_DOCUMENTS = 2_000
GROUP_RARER = 20
# Preferences that all of them together weigh as much as against the penalty, at most.
PAIRS = 100_000
# The score at the threshold, and from which on a document counts as good.
GOOD = 0.3
PENALTY = 1.0
STEPS = 25
# A step that changes no weight by more than this is the last one.
SETTLED = 1e-6
# Bins of a histogram of scores, and how often the bin of the threshold is split again.
BINS = 4096
SPLITS = 4

# Kinds of characters whose shares describe a text; bytes beyond ASCII are parts of letters.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"\n",
          b"#$%&*+/<=>@[\\]^_`{|}~"]
_KIND_OF = np.zeros((256, len(_KINDS)))
for _i, _kind in enumerate(_KINDS):
    _KIND_OF[list(_kind), _i] = 1
_SPACES = [9, 10, 11, 12, 13, 32]


def measures(texts: list[bytes]) -> np.ndarray:
    """One row per text: shares of character kinds, word length, repetition and length."""
    words = Words.of(texts)
    size = np.diff(words.first)
    text_of = np.repeat(np.arange(len(texts)), size)
    again = np.zeros(len(text_of), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    order = np.lexsort((words.hashes, text_of))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words.hashes[order].view(np.int64)) != 0) | (np.diff(text_of[order]) != 0)
    least = np.maximum(size, 1)
    bytes_ = np.stack([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts])
    solid = np.maximum(bytes_.sum(axis=1) - bytes_[:, _SPACES].sum(axis=1), 1)
    shares = np.column_stack([
        (bytes_ @ _KIND_OF) / solid[:, None],
        np.bincount(text_of[again], minlength=len(texts)) / least,
        np.bincount(text_of[order][new], minlength=len(texts)) / least])
    # Small shares matter as much as large ones, so each also counts by its root.
    return np.column_stack([shares, np.sqrt(shares), solid / least, np.log1p(size)])


@dataclass
class QualityModel:
    """Weights of the measures, and the raw score that separates good from poor documents."""

    centre: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores from 0 to 1; ``GOOD`` at the threshold."""
        above = (measures(texts) - self.centre) @ self.weights - self.threshold
        return 1 / (1 + (1 - GOOD) / GOOD * np.exp(-np.clip(above, -500, 500)))


def preference_sums(good: np.ndarray, poor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the log chance that each row of ``good`` beats each of ``poor``, in one row."""
    width = len(weights)
    slope, curve = np.zeros(width), np.zeros((width, width))
    # A few good documents at a time, so that a large group needs no more memory.
    step = max(1, (1 << 20) // max(1, len(poor)))
    for start in range(0, len(good), step):
        some = good[start:start + step]
        surprise = 1 / (1 + np.exp(np.clip((some @ weights)[:, None] - poor @ weights, -500, 500)))
        slope += surprise.sum(axis=1) @ some - surprise.sum(axis=0) @ poor
        spread = surprise * (1 - surprise)
        mixed = some.T @ spread @ poor
        curve += ((some.T * spread.sum(axis=1)) @ some + (poor.T * spread.sum(axis=0)) @ poor
                  - mixed - mixed.T)
    return np.concatenate([slope, curve.ravel()])


def fit_preferences(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Weights under which each row of ``better`` most likely beats that of ``worse``."""
    difference = better - worse

    def sums(weights: np.ndarray) -> np.ndarray:
        surprise = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        curve = (difference * (surprise * (1 - surprise))[:, None]).T @ difference
        return np.concatenate([difference.T @ surprise, curve.ravel()])

    return likeliest_weights(sums, difference.shape[1])


def likeliest_weights(sums: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Weights under which all preferences are most likely (Newton steps).

    ``sums`` gives slope and curvature for some weights, as :func:`preference_sums` does.
    """
    weights = np.zeros(width)
    for _ in range(STEPS):
        found = sums(weights)
        slope, curve = found[:width] - PENALTY * weights, found[width:].reshape(width, width)
        change = np.linalg.solve(curve + PENALTY * np.eye(width), slope)
        weights = weights + change
        if np.abs(change).max() < SETTLED:
            break
    return weights


def _summed(groups: DataFrame, function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function(good, poor)`` over all groups; each task sends one row to the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for good, rows in zip(batch["good"], batch["rows"]):
                good = good.values.to_numpy(zero_copy_only=False)
                x = rows.values.flatten().to_numpy().reshape(len(good), -1)
                found = function(x[good], x[~good])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    found = groups.select("good", "rows").mapInArrow(add, "sums array<double>").toArrow()["sums"]
    return np.sum([row.values.to_numpy() for row in found], axis=0)


def _score_at(groups: DataFrame, centre: np.ndarray, weights: np.ndarray, rank: float, limit: float) -> float:
    """The score with ``rank`` documents below it, found in ever finer histograms from ``-limit`` to ``limit``."""
    low, high = -limit, limit
    for _ in range(SPLITS):
        bounds = np.linspace(low, high, BINS + 1)

        def below(good: np.ndarray, poor: np.ndarray, bounds=bounds) -> np.ndarray:
            scores = (np.concatenate([good, poor]) - centre) @ weights
            return np.searchsorted(np.sort(scores), bounds).astype(float)

        # The document at the wanted rank lies behind the last bound with no more documents below it.
        at = min(int(np.searchsorted(_summed(groups, below), rank, "right")) - 1, BINS - 1)
        low, high = bounds[max(at, 0)], bounds[max(at, 0) + 1]
    return float(low)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> QualityModel:
    """Fit on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). Rows with a NULL
    id or label are left out; of repeated ids the worst label counts. Without
    both kinds of label every document scores ``GOOD``.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
             .select(F.col("doc_id").alias("_labelled"), "good"))
    measured = text_udf(
        lambda texts: pa.array([m for b in blocks(texts) for m in measures(b)], pa.list_(pa.float64())),
        "array<double>")
    # Measures are joined instead of texts, which would be shuffled whole.
    rows = staged(docs.select(column(id_column).alias("_id"),
                              measured(column(text_column).cast("binary")).alias("measures"))
                  .join(known, F.col("_id") == F.col("_labelled")).select("_id", "good", "measures"), "measures")
    width = measures([b""]).shape[1]
    places = [F.col("measures")[i] for i in range(width)]
    found = rows.agg(F.count(F.lit(1)), F.count_if("good"), *map(F.avg, places), *map(F.stddev_pop, places)).first()
    total, good = found[:2]
    if good in (0, total):
        return QualityModel(np.zeros(width), np.zeros(width), 0.0)
    centre, spread = np.array(found[2:], float).reshape(2, width)
    spread = np.where(spread > 0, spread, 1)
    count = max(1, min(total // GROUP_DOCUMENTS, min(good, total - good) // GROUP_RARER))
    groups = staged(rows.groupBy(F.pmod(F.xxhash64("_id", "measures"), F.lit(count)).alias("group"))
                    .agg(F.sort_array(F.collect_list(F.struct("_id", "good", "measures"))).alias("held"))
                    .select(F.col("held.good").alias("good"), F.col("held.measures").alias("rows")), "preferences")

    weight = min(1.0, PAIRS * count / (good * (total - good)))

    def sums(weights: np.ndarray) -> np.ndarray:
        return weight * _summed(groups, lambda good, poor: preference_sums(
            (good - centre) / spread, (poor - centre) / spread, weights))

    weights = likeliest_weights(sums, width) / spread
    # No measure is further from its mean than this many standard deviations.
    limit = float(np.abs(weights * spread).sum() * np.sqrt(total)) + 1
    threshold = _score_at(groups, centre, weights, (total - good) / total * (total - 1), limit)
    return QualityModel(centre, weights, threshold)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``good`` (``GOOD`` or more).

    NULL counts as the empty text, which is scored like any other. The columns
    replace any of these names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([shared.value.scores(b) for b in blocks(texts)] or [np.zeros(0)]))

    kept = [column(c) for c in docs.columns if c.lower() not in ("score", "good")]
    scored = docs.select(*kept, text_udf(score, "double")(column(text_column).cast("binary")).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD).alias("good"))
