"""Format, parse and analyse centroid files: a batch's two cluster centroids as 2 x 10 plain-text numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    sequence,
    split,
    sqrt,
    when,
)

from mailsieve.functions import numbers, text, vectors
from mailsieve.functions.binding import optimizer_barrier
from mailsieve.operators.feature_rows import FEATURE_WIDTH
from mailsieve.operators.ordering import number_rows
from mailsieve.runtime import checkpoint_to_shared_folder

N_CLUSTERS = 2
SNAPSHOT_KEYS = ("experiment_id", "batch_no")

_PATH = r"\Aclusters/batch([0-9]+)_kmeans\.txt\z"
_ONLY_NUMBERS = rf"\A\s*+(?:{numbers.DECIMAL}(?:\s++|\z))++\z"


def format_centroid_file(
    batch_no: int, centroids: Sequence[Sequence[float]]
) -> tuple[str, str]:
    """Return a batch's file path and content, one centroid per line. Uninitialised centroids are zero-filled."""
    centroids = [*centroids, *[[0.0] * FEATURE_WIDTH] * (N_CLUSTERS - len(centroids))]
    content = "".join(
        " ".join(f"{value:.18e}" for value in centroid) + "\n" for centroid in centroids
    )
    return f"clusters/batch{batch_no}_kmeans.txt", content


def parse(files: DataFrame) -> DataFrame:
    """Add ``batch_no``, the file's flattened ``coordinates``, and a rejection ``reason`` if it is invalid."""
    batch_no = regexp_extract("file_path", _PATH, 1).try_cast("bigint")
    cells = split(text.strip_whitespace("content"), r"\s+")
    coordinates = when(
        col("content").rlike(_ONLY_NUMBERS), cells.try_cast("array<double>")
    )
    reason = when(col("batch_no").isNull(), "unknown path").when(
        ~vectors.is_finite("coordinates", N_CLUSTERS * FEATURE_WIDTH), "wrong shape"
    )
    return files.select(
        "*", optimizer_barrier(batch_no=batch_no, coordinates=coordinates)
    ).withColumn("reason", reason)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid snapshots."""
    return parsed.filter(col("reason").isNull()).select(
        *SNAPSHOT_KEYS, "snapshot_id", "coordinates"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected files with their original columns and the rejection ``reason``."""
    return parsed.filter(col("reason").isNotNull()).drop("batch_no", "coordinates")


def newest(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each experiment and batch."""
    return snapshots.groupBy(*SNAPSHOT_KEYS).agg(
        F.max("snapshot_id").alias("snapshot_id"),
        max_by("coordinates", "snapshot_id").alias("coordinates"),
    )


def by_coordinate(snapshots: DataFrame) -> DataFrame:
    """Explode to one row per snapshot, ``cluster_no`` and ``dim``, with the coordinate in ``centre``."""
    return snapshots.select(
        "*", posexplode("coordinates").alias("place", "centre")
    ).selectExpr(
        *SNAPSHOT_KEYS,
        f"int(place div {FEATURE_WIDTH}) AS cluster_no",
        f"place % {FEATURE_WIDTH} AS dim",
        "snapshot_id",
        "centre",
    )


def pivot_by_batch(snapshots: DataFrame, batch_nos: Sequence[int]) -> DataFrame:
    """Pivot each experiment's coordinates into one ``batch_<n>`` column per selected batch."""
    batch_columns = [
        F.max(when(col("batch_no") == n, col("centre"))).alias(f"batch_{n}")
        for n in batch_nos
    ]
    selected = snapshots.filter(col("batch_no").isin(*batch_nos))
    return (
        by_coordinate(selected)
        .groupBy("experiment_id", "cluster_no", "dim")
        .agg(*batch_columns)
    )


def compute_drift(snapshots: DataFrame) -> DataFrame:
    """Compute the distance between each snapshot's centroids and their shift since the previous snapshot.

    Consecutive snapshots are self-joined on row number, so a long experiment is spread over many tasks.
    """
    numbered = checkpoint_to_shared_folder(
        number_rows(
            checkpoint_to_shared_folder(snapshots),
            ["experiment_id"],
            "batch_no",
            "place",
        )
    )
    previous = numbered.selectExpr(
        "experiment_id",
        "place + 1 AS place",
        "batch_no AS previous_batch_no",
        "coordinates AS previous",
    )
    shifts = [
        _distance(_centre("coordinates", cluster), _centre("previous", cluster)).alias(
            f"shift_{cluster}"
        )
        for cluster in range(N_CLUSTERS)
    ]
    separation = _distance(_centre("coordinates", 0), _centre("coordinates", 1)).alias(
        "separation"
    )
    return numbered.join(previous, ["experiment_id", "place"], "left").select(
        *SNAPSHOT_KEYS, separation, "previous_batch_no", *shifts
    )


def with_accuracy(snapshots: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Full outer join snapshots to logged accuracy, returning one row per batch and ``dim``."""
    centroid_exprs = [
        f"get(coordinates, {cluster * FEATURE_WIDTH} + dim) AS centre_{cluster}"
        for cluster in range(N_CLUSTERS)
    ]
    return (
        snapshots.join(accuracy, list(SNAPSHOT_KEYS), "full")
        .withColumn("dim", explode(sequence(lit(0), lit(FEATURE_WIDTH - 1))))
        .selectExpr(*SNAPSHOT_KEYS, "dim", *centroid_exprs, "accuracy")
    )


def _centre(coordinates: str, cluster: int) -> str:
    return f"slice({coordinates}, {cluster * FEATURE_WIDTH + 1}, {FEATURE_WIDTH})"


def _distance(left: str, right: str) -> Column:
    return sqrt(vectors.squared_distance(left, right, FEATURE_WIDTH))
