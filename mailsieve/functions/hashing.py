"""Hash functions for deterministic sampling and feature hashing.

Sampling based only on a row's id is stable across retries, repartitioning and restarts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

SEED = 42

# Percentage of each batch used for training.
TRAIN_PERCENT = 80

# Number of hashed features per text field.
HASH_BUCKETS = 8000


def portable_hash(text: Column | str) -> Column:
    """Return the first eight hex digits of the text's MD5 as an integer, reproducible outside Spark."""
    return conv(substring(md5(text), 1, 8), 16, 10).cast("bigint")


def bucket(term: Column | str, buckets: int = HASH_BUCKETS) -> Column:
    """Return the zero-based hash bucket of a term."""
    return (portable_hash(term) % buckets).cast("int")


def quick_bucket(term: Column | str, buckets: int = HASH_BUCKETS) -> Column:
    """Return a term's Murmur3 bucket. Much faster than ``bucket``, for models that are only applied in Spark."""
    return pmod(F.hash(term), lit(buckets))


def is_train(
    *id_cols: Column | str, seed: int = SEED, percent: int = TRAIN_PERCENT
) -> Column:
    """Return whether the ids hash into the training split rather than the holdout split."""
    return portable_hash(concat_ws(":", lit(seed), *id_cols)) % 100 < percent


def uniform(*cols: Column | str, seed: int = SEED) -> Column:
    """Return a deterministic uniform sample from the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *cols), 12) + 0.5) / 2.0**52
