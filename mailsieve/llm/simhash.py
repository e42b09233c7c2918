"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from mailsieve.llm.columns import map_texts, row_as_struct
from mailsieve.llm.components import connected_components
from mailsieve.llm.hamming_trie import BITS, find_near_duplicate_edges
from mailsieve.operators.lookup import broadcast_if_small, lookup
from mailsieve.runtime import checkpoint_to_shared_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Shingles per batch, small enough that the per-bit counts fit in 16-bit counters.
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash. A bit is set if it is set in the XXH64 of more than half of the text's shingles.

    ASCII letters are lowercased, words are split on ASCII whitespace, and duplicate shingles all count.
    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: list[bytes]) -> list[int]:
        return [_fingerprint(text.lower().split(), shingle_words) for text in texts]

    return map_texts(text, lambda: fingerprint_batch, "bigint")


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[offset : offset + _SHINGLE_BATCH_SIZE]
                for offset in range(start, start + width)
            )
        )
        hashes = b"".join(
            map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is
    the minimum id in the connected component. Rows with null ids are connected like any others, but
    never supply the component id. Identical fingerprints are deduplicated before the search.
    """
    hashed_docs = checkpoint_to_shared_folder(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    fingerprints = checkpoint_to_shared_folder(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = checkpoint_to_shared_folder(
        fingerprints.join(broadcast_if_small(components), "fingerprint", "left")
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = checkpoint_to_shared_folder(
        duplicates.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    component_lookup = checkpoint_to_shared_folder(
        lookup(duplicates, component_ids, ["component"]).select(
            "fingerprint", "component_id"
        )
    )
    return lookup(hashed_docs, component_lookup, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group.

    Rows that share an id are treated as one document, and the row whose text sorts first is kept.
    Rows with null ids get a surrogate id hashed from the text, which sorts after all ids below 2**62.
    Null and blank texts form one group.
    """
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + (1 << 62)
    keyed = docs.select(
        row_as_struct(), coalesce("doc_id", surrogate_id).alias("doc_id")
    )
    groups = group_near_duplicates(
        keyed.select("doc_id", "row.text"), shingle_words, max_distance
    )
    keep_flags = groups.groupBy("doc_id").agg(
        expr("any(doc_id = component_id) AS stays"), count("*").alias("n")
    )
    duplicate_ids = checkpoint_to_shared_folder(
        keep_flags.filter("NOT stays OR n > 1").drop("n")
    )

    deduplicated = keyed.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    if not (retained_duplicate_ids := duplicate_ids.filter("stays")).isEmpty():
        duplicate_rows = keyed.join(
            broadcast_if_small(retained_duplicate_ids), "doc_id", "left_semi"
        )
        min_text_row = min_by("row", struct("row.text")).alias("row")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.groupBy("doc_id").agg(min_text_row)
        )
    return deduplicated.select("row.*")
