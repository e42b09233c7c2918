"""Document quality scoring with regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over document-level text features. Its covariance is shrunk
towards the pooled covariance and a diagonal matrix (Friedman, "Regularized Discriminant Analysis",
1989), and is factorised once. The score is the posterior probability of the good class.
"""

import unicodedata
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from mailsieve.functions.hashing import uniform
from mailsieve.llm.columns import map_texts

QUALITY_THRESHOLD = 0.7

# Each statistic is a ratio of two counts, mapped to (typical value in prose, pseudocount).
# Additive smoothing towards the typical value keeps very short texts from looking like outliers.
STATISTICS = {
    "letters per word": (5.0, 8),
    "capitals per letter": (0.03, 40),
    "digits per character": (0.0, 200),
    "symbols per character": (0.0, 40),
    "exclamation marks per character": (0.0, 40),
    "punctuation marks per word": (0.15, 8),
    "words of up to three characters per word": (0.35, 8),
    "words that end in a symbol per word": (0.0, 8),
    "words that repeat the one before per word": (0.0, 8),
    "repeated word triples per word": (0.0, 8),
    "repeated lines per line": (0.0, 8),
}

_SMALL, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _EXCLAMATION, _SYMBOL = range(7)
_PROSE_PUNCTUATION = ".,;:?'\"()-¿«»‘’“”„–—…、。，"


class _StatisticsKernel:
    """Batch kernel that computes ``STATISTICS`` per text, with a variance-stabilising square root transform."""

    def __init__(self):
        self._kinds = np.array(
            [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
            np.uint8,
        )
        self._usual, self._added = np.array(list(STATISTICS.values())).T

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        counts = np.array(
            [self._counts(text.decode(errors="replace")) for text in texts], float
        )
        return list(
            np.sqrt(
                (counts[..., 0] + self._usual * self._added)
                / (counts[..., 1] + self._added)
            )
        )

    def _counts(self, text: str) -> list[tuple[int, int]]:
        char_classes = self._kinds.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip"
        )
        class_counts = np.bincount(char_classes, minlength=_SYMBOL + 1)
        before_words, word_ends = (
            np.flatnonzero(np.diff(char_classes == _SPACE)).reshape(-1, 2).T
        )
        words = text.split()
        lines = [line for line in text.splitlines() if line.strip()]
        n_words = len(words)
        n_letters = class_counts[_SMALL] + class_counts[_CAPITAL]
        return [
            (n_letters, n_words),
            (class_counts[_CAPITAL], n_letters),
            (class_counts[_DIGIT], len(text)),
            (class_counts[_SYMBOL], len(text)),
            (class_counts[_EXCLAMATION], len(text)),
            (class_counts[_PUNCTUATION], n_words),
            (np.count_nonzero(word_ends - before_words <= 3), n_words),
            (np.count_nonzero(char_classes[word_ends] >= _EXCLAMATION), n_words),
            (sum(map(eq, words, words[1:])), n_words),
            (
                max(n_words - 2, 0)
                - len(set(map(hash, zip(words, words[1:], words[2:])))),
                n_words,
            ),
            (len(lines) - len(set(lines)), len(lines)),
        ]


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    if character == "!":
        return _EXCLAMATION
    category = unicodedata.category(character)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _SMALL, "M": _SMALL, "N": _DIGIT}.get(category[0], _SYMBOL)
    )


def document_statistics(text: Column | str) -> Column:
    """Return the transformed ``STATISTICS`` of a text as a feature array. Null is treated as empty."""
    return map_texts(text, _StatisticsKernel, "array<double>")


class Gaussian:
    """Class-conditional Gaussian. The inverse Cholesky factor is computed once and serialised with the tasks."""

    def __init__(self, prior: float, mean: np.ndarray, covariance: np.ndarray):
        self.mean = mean
        self.factor = np.linalg.cholesky(covariance)
        self._whitening = np.linalg.inv(self.factor).T
        self._log_scale = np.log(prior) - np.log(np.diag(self.factor)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = np.einsum("ni,ij->nj", features - self.mean, self._whitening)
        return self._log_scale - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier. A class with no training examples is None."""

    poor: Gaussian | None
    good: Gaussian | None

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. Null and empty texts score like short, typical prose.

        Every text scores 1 if the model had no poor training examples, and 0 if it had only poor ones.
        """
        poor, good = self.poor, self.good
        if poor is None or good is None:
            return lit(float(poor is None))

        def make_kernel():
            extract_features = _StatisticsKernel()

            def predict_proba(texts: list[bytes]) -> np.ndarray:
                features = np.array(extract_features(texts))
                return np.exp(
                    -np.logaddexp(
                        0, poor.log_density(features) - good.log_density(features)
                    )
                )

            return predict_proba

        return map_texts(text, make_kernel, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    ridge: float = 0.05,
    max_examples: int = 200_000,
) -> QualityModel:
    """Fit the model on documents whose ``doc_id`` has a ``quality`` of 0 (poor) or 1 (good) in ``labels``.

    ``pooling`` is the shrinkage weight towards the pooled covariance, and ``ridge`` towards the diagonal
    of overall variances. At most ``max_examples`` labels are sampled by a hash of the id, so they can be
    broadcast and no text is shuffled. Null ids and other label values are ignored, and an id with
    conflicting labels is treated as poor. Duplicate rows in ``docs`` each count as a training example.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1]")
    examples = docs.select("doc_id", "text").join(
        broadcast(_sample_labels(docs, labels, max_examples)), "doc_id"
    )
    moments = _class_moments(
        examples.select("quality", document_statistics("text").alias("point"))
    )
    if not moments:
        return QualityModel(None, None)

    n_rows, _, overall_cov = _summarise_moments(sum(moments.values()))
    class_stats = {label: _summarise_moments(sums) for label, sums in moments.items()}
    pooled_cov = sum(n / n_rows * cov for n, _, cov in class_stats.values())
    diag_cov = np.diag(np.maximum(np.diag(overall_cov), 1e-4))
    gaussians = {
        label: Gaussian(
            n / n_rows,
            mean,
            (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov)
            + ridge * diag_cov,
        )
        for label, (n, mean, cov) in class_stats.items()
    }
    return QualityModel(gaussians.get(0), gaussians.get(1))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and rows with null ids."""
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``. Each row is scored independently."""
    return docs.filter(model.score("text") >= min_score)


def _sample_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    if (n_valid := valid_labels.count()) <= limit:
        return valid_labels
    sample_key = uniform("doc_id")
    return (
        valid_labels.filter(sample_key < 2 * limit / n_valid)
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )


def _class_moments(features: DataFrame) -> dict[int, np.ndarray]:
    """Compute each class's moment matrix: the sum over its rows of the outer product of (1, point) with itself."""
    terms = ["1D", *(f"point[{dim}]" for dim in range(len(STATISTICS)))]
    sums_sql = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    moments = {}
    for label, upper_triangle in (
        features.groupBy("quality").agg(expr(f"array({sums_sql})")).collect()
    ):
        matrix = np.zeros((len(terms), len(terms)))
        matrix[np.triu_indices(len(terms))] = upper_triangle
        moments[label] = matrix + np.triu(matrix, 1).T
    return moments


def _summarise_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the row count, mean and covariance from a moment matrix."""
    n_rows = moments[0, 0]
    mean = moments[0, 1:] / n_rows
    return n_rows, mean, moments[1:, 1:] / n_rows - np.outer(mean, mean)
