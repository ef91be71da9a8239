"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. The bytes saved by the good dictionary relative
to the bad one, normalized by text length, are converted to a probability with Platt scaling. The scaling is
fitted on out-of-fold savings, because a dictionary compresses its own training data unrealistically well.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.llm.documents import document_id, select_texts, text_bytes
from partsflow.sources.scratch import Scratch

QUALITY_THRESHOLD = 0.7

# Long texts mostly compress against their own content. Segmenting keeps the dictionary's effect independent of length.
SEGMENT_BYTES = 512
# Savings on short texts are mostly noise, so they are shrunk towards a learned prior weighted as this many bytes.
PRIOR_BYTES = 100
COMPRESSION_LEVEL = 3
FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and calibration weights. Without weights, the model accepts all non-empty text."""

    good_dictionary: bytes = b""
    bad_dictionary: bytes = b""
    weights: tuple[float, ...] = ()

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is good, or 0 for null or empty text."""

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            featurizer = _CompressionFeaturizer(
                self.good_dictionary, self.bad_dictionary
            )
            for texts in batches:
                features = np.array(
                    [featurizer.evidence(text.as_py()) for text in texts]
                ).reshape(-1, len(self.weights))
                yield pa.array(_logistic(features @ self.weights))

        probability = quality_score(text_bytes()) if self.weights else F.lit(1.0)
        return F.when(F.length(text_bytes()) > 0, probability).otherwise(0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, without a shuffle. Duplicate rows and null ids are preserved."""
    return docs.select(document_id(), model.score().alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.score() >= threshold)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    sample_bytes: int = 24 * 2**20,
    dictionary_bytes: int = 2**16,
) -> QualityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    The model is fitted on a deterministic uniform sample of full texts, limited to ``sample_rows`` rows
    and ``sample_bytes`` bytes. Null, invalid and conflicting labels are ignored, empty texts are dropped and
    texts are deduplicated. If either class has fewer than two examples, the model accepts all non-empty text.
    """
    sample = _sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    texts = np.array(sample["text"].to_pylist(), object)
    is_good = sample["is_good"].to_numpy()
    if min(is_good.sum(), (~is_good).sum()) < 2:
        return QualityModel()

    def train_dictionaries(mask: np.ndarray) -> list[bytes]:
        return [
            _train_dictionary(texts[mask & (is_good == label)], dictionary_bytes)
            for label in (True, False)
        ]

    folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % FOLDS
    features, targets = [], []
    for fold in range(FOLDS):
        featurizer = _CompressionFeaturizer(*train_dictionaries(folds != fold))
        features += map(featurizer.evidence, texts[folds == fold])
        targets += is_good[folds == fold].tolist()
    weights = _fit_platt_scaling(np.array(features), np.array(targets))
    return QualityModel(
        *train_dictionaries(np.ones(len(texts), bool)), tuple(weights.tolist())
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample the labelled texts with the lowest hashes, up to ``max_rows`` rows and ``max_bytes`` bytes."""
    texts = select_texts(docs).withColumn("draw", F.xxhash64("text"))
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "CAST(doc_id AS long)", "quality = 1 AS is_good"
    )
    with Scratch(docs.sparkSession) as scratch:
        labelled = scratch.store(
            texts.selectExpr("doc_id", "draw", "length(text) AS n_bytes")
            .join(valid_labels.distinct(), "doc_id")
            .groupBy("draw", "n_bytes")
            .agg(
                F.expr("bool_and(is_good) AS is_good"),
                F.expr("bool_or(is_good) AS any_good"),
            )
            .filter(f"is_good = any_good AND n_bytes BETWEEN 1 AND {max_bytes}")
        )
        # The lowest hashes are well below this bound. Prefiltering avoids merging every partition's top-k in one task.
        hash_bound = -(2.0**63) + 2.0**64 * (2 * max_rows + 100) / max(
            labelled.count(), 1
        )
        candidates = (
            labelled.filter(F.col("draw") <= hash_bound).orderBy("draw").limit(max_rows)
        )
        with_running_bytes = candidates.withColumn(
            "filled", F.sum("n_bytes").over(Window.orderBy("draw"))
        )
        sampled = with_running_bytes.filter(F.col("filled") <= max_bytes).select(
            "draw", "is_good"
        )
        return (
            texts.join(F.broadcast(sampled), "draw")
            .drop("doc_id")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )


def _split_segments(text: bytes) -> list[bytes]:
    n_segments = -(-len(text) // SEGMENT_BYTES)
    offsets = [len(text) * i // max(n_segments, 1) for i in range(n_segments + 1)]
    return [text[start:end] for start, end in pairwise(offsets)]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    segments = [segment for text in texts for segment in _split_segments(text)]
    try:
        return zstandard.train_dictionary(
            size, segments, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(texts)[:size]


class _CompressionFeaturizer:
    def __init__(self, good_dictionary: bytes, bad_dictionary: bytes):
        self._good, self._bad = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            )
            for dictionary in (good_dictionary, bad_dictionary)
        )

    def evidence(self, text: bytes) -> tuple[float, float, float]:
        """Return the feature vector: intercept, percentage of bytes saved, and relative weight of the prior."""
        bytes_saved = sum(
            len(self._bad.compress(part)) - len(self._good.compress(part))
            for part in _split_segments(text)
        )
        smoothed_length = len(text) + PRIOR_BYTES
        return 1.0, 100 * bytes_saved / smoothed_length, PRIOR_BYTES / smoothed_length


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray, ridge: float = 1e-3
) -> np.ndarray:
    """Fit logistic regression weights with damped Newton steps, smoothing the targets as in Platt (1999)."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = _logistic(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return weights + step
        weights += step
