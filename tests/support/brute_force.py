"""Reference implementations of the jobs in plain Python and NumPy, written for clarity and for small data only."""

import csv
import hashlib
import io
import json
import re
from dataclasses import dataclass

import numpy as np

from tests.support.tables import read_rows

csv.field_size_limit(10**9)

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def is_train_row(row_id: int) -> bool:
    return int(hashlib.md5(f"42:{row_id}".encode()).hexdigest()[:8], 16) % 100 < 80


def encode_label(label: str | None) -> int | None:
    return {"ham": 0, "spam": 1}.get((label or "").strip(" "))


def stop_words(data_dir: str) -> set[str]:
    return {row.word for row in read_rows(data_dir, "stop_words")}


def bigrams(text: str | None, stop_word_set: set[str]) -> list[str]:
    tokens = re.split(r"[ \t\n\v\f\r]", (text or "").strip(" ").lower())
    while tokens and not tokens[-1]:
        tokens.pop()
    filtered_tokens = [token for token in tokens if token not in stop_word_set]
    return [
        f"{first} {second}"
        for first, second in zip(filtered_tokens, filtered_tokens[1:])
    ]


def parse_csv_records(content: str | None) -> tuple[list[list[str | None]], int]:
    """Return the records whose column count matches the header, and the number of rejected records."""
    lines = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    valid = [record for record in records if len(record) == len(header)]
    return [
        [None if cell in ("", "NA") else cell for cell in row] for row in valid
    ], len(records) - len(valid)


class RawJsonNumber(str):
    """The source text of a JSON number or NaN."""


class JsonObjectPairs(list):
    """The key-value pairs of a JSON object, including duplicate keys."""


def parse_payload(payload: str | None) -> tuple[str, dict | list]:
    """Return the parse status and either the records keyed by row number or the list of lines."""

    def parse_nan(name: str) -> RawJsonNumber:
        if name != "NaN":
            raise ValueError(name)
        return RawJsonNumber(name)

    if not (payload or "").strip(" \t\n\v\f\r"):
        return "blank", {}
    try:
        number_parsers = {
            "parse_int": RawJsonNumber,
            "parse_float": RawJsonNumber,
            "parse_constant": parse_nan,
        }
        value = json.loads(
            payload, strict=False, object_pairs_hook=JsonObjectPairs, **number_parsers
        )
    except ValueError:
        return "malformed", {}
    if value == []:
        return "empty", {}
    if type(value) is list and all(type(line) is str for line in value):
        return "lines", value
    if type(value) is JsonObjectPairs and len(dict(value)) == len(value):
        if all(
            re.fullmatch("0|[1-9][0-9]{0,8}", key) and type(record) is JsonObjectPairs
            for key, record in value
        ):
            return "records", {int(key): dict(record) for key, record in value}
    return "malformed", {}


def compact_json(value) -> str:
    if type(value) is JsonObjectPairs:
        return (
            "{"
            + ",".join(
                f"{compact_json(key)}:{compact_json(entry)}" for key, entry in value
            )
            + "}"
        )
    if type(value) is list:
        return "[" + ",".join(map(compact_json, value)) + "]"
    return (
        str(value)
        if type(value) is RawJsonNumber
        else json.dumps(value, ensure_ascii=False)
    )


def cell_text(value) -> str | None:
    if value is None or (type(value) is RawJsonNumber and value == "NaN"):
        return None
    return value if type(value) is str else compact_json(value)


def distinct_envelopes(data_dir: str, table: str = "envelopes") -> list:
    return list({row.envelope_id: row for row in read_rows(data_dir, table)}.values())


def envelope_records(
    data_dir: str, table: str = "envelopes"
) -> list[tuple[int, int, int, dict]]:
    """Return the envelope ID, row number, batch ID and fields of each record."""
    parsed = [
        (row, *parse_payload(row.payload))
        for row in distinct_envelopes(data_dir, table)
    ]
    return [
        (row.envelope_id, row_no, row.batch_id, record)
        for row, status, records in parsed
        if status == "records"
        for row_no, record in records.items()
    ]


def landed_emails(data_dir: str, table: str = "envelopes") -> list[tuple]:
    emails = []
    for *key, record in envelope_records(data_dir, table):
        texts = [
            "nan" if (text := cell_text(record.get(f"feature{n}"))) is None else text
            for n in range(3)
        ]
        if encode_label(texts[2]) is not None:
            emails.append((*key, len(texts[1]), *(text.strip(" ") for text in texts)))
    return emails


@dataclass
class FeatureArrays:
    """Valid feature rows as NumPy arrays."""

    row_id: np.ndarray
    batch_id: np.ndarray
    label: np.ndarray
    features: np.ndarray
    is_train: np.ndarray

    def batches(self):
        """Yield each batch ID in ascending order, with its train and test masks."""
        for batch_id in sorted(set(self.batch_id.tolist())):
            yield batch_id, (self.batch_id == batch_id) & self.is_train, (
                self.batch_id == batch_id
            ) & ~self.is_train


def feature_rows(data_dir: str, need_label: bool) -> FeatureArrays:
    rows = [
        (
            row.row_id,
            row.batch_id,
            row.label if row.label in (0, 1) else -1,
            row.features,
            is_train_row(row.row_id),
        )
        for row in {
            row.row_id: row for row in read_rows(data_dir, "feature_rows")
        }.values()
        if len(row.features or []) == 10
        and all(value is not None and 0 <= value <= 1 for value in row.features)
        if row.label in (0, 1) or not need_label
    ]
    return FeatureArrays(*map(np.array, zip(*rows)))


def confusion_counts(labels: np.ndarray, predictions: np.ndarray) -> list[int]:
    outcomes = ((1, 1), (0, 1), (1, 0), (0, 0))
    return [
        int(((labels == label) & (predictions == prediction)).sum())
        for label, prediction in outcomes
    ]


def nearest_centre_indices(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((features[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


class RunningMeanCentres:
    """Cluster centres maintained as the running mean of all rows assigned to them."""

    def __init__(self, start, counts=(0, 0)):
        self.values = np.array(start, float)
        self.counts = np.array(counts)
        self._sums = self.values * self.counts[:, None]

    def join(self, features: np.ndarray) -> np.ndarray:
        clusters = nearest_centre_indices(features, self.values)
        self.add(features, clusters)
        return clusters

    def add(self, features: np.ndarray, clusters: np.ndarray) -> None:
        for cluster in set(clusters):
            self._sums[cluster] += features[clusters == cluster].sum(axis=0)
            self.counts[cluster] += (clusters == cluster).sum()
            self.values[cluster] = self._sums[cluster] / self.counts[cluster]


def principal_components(train: np.ndarray, features: np.ndarray) -> np.ndarray:
    axes = np.linalg.svd(train - train.mean(axis=0), full_matrices=False)[2][:3]
    signs = np.sign(axes[range(3), np.abs(axes).argmax(axis=1)])
    return (features - train.mean(axis=0)) @ axes.T * signs


def hinge_objective(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, alpha: float = 0.0001
) -> float:
    return np.maximum(0, 1 - (2 * labels - 1) * scores).mean() + alpha / 2 * np.dot(
        weights, weights
    )


def min_hinge_objective(
    features: np.ndarray, labels: np.ndarray, alpha: float = 0.0001
) -> float:
    """Estimate the minimum objective by accelerated gradient descent on a hinge loss with decreasing smoothing."""
    signed_features = (
        np.column_stack([features - 0.5, np.ones(len(labels))])
        * (2 * labels - 1)[:, None]
    )
    penalty = np.append(np.full(features.shape[1], alpha), 0)
    params = np.zeros(signed_features.shape[1])
    min_objective = np.inf
    for sharpness in (1, 10, 100):
        velocity = np.zeros_like(params)
        for _ in range(2000):
            lookahead = params + 0.98 * velocity
            slope = np.clip(sharpness * (1 - signed_features @ lookahead) + 0.5, 0, 1)
            velocity = 0.98 * velocity + (
                slope @ signed_features / len(labels) - penalty * lookahead
            ) / (2 * sharpness)
            params = params + velocity
            min_objective = min(
                min_objective,
                np.maximum(0, 1 - signed_features @ params).mean()
                + penalty @ params**2 / 2,
            )
    return min_objective


def naive_bayes_predictions(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray, bernoulli: bool
) -> np.ndarray:
    scores = np.full((2, len(test)), -np.inf)
    for label in set(labels):
        class_rows = train[labels == label]
        if bernoulli:
            feature_probs = ((class_rows > 0).sum(axis=0) + 1) / (len(class_rows) + 2)
            log_likelihood = np.log(
                np.where(test > 0, feature_probs, 1 - feature_probs)
            ).sum(axis=1)
        else:
            log_likelihood = test @ np.log(
                (class_rows.sum(axis=0) + 1) / (class_rows.sum() + train.shape[1])
            )
        scores[label] = np.log(len(class_rows) / len(train)) + log_likelihood
    return (scores[1] > scores[0] + 1e-9).astype(int)
