"""Link 64-bit fingerprints within a small Hamming distance using a self-join of binary tries.

Trie nodes are traversed in pairs, and a pair is pruned once the distance between its prefixes
exceeds the budget. Allowing the full budget at the root would prune almost no upper-level pairs,
so the budget grows with depth. Split the bits into ``k + 1`` blocks: if two fingerprints differ
in at most ``k`` bits, then in some rotation of the blocks the first ``j`` contain fewer than ``j``
of those bits, for every ``j`` (the cycle lemma). One trie per rotation therefore finds every pair.

The first block must match exactly, so the subtrees below it are independent. Spark partitions by
subtree, splits the skewed ones, and sorts within partitions; each task traverses many subtrees at once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr

from mailsieve.operators.lookup import lookup
from mailsieve.runtime import checkpoint_to_shared_folder, get_shuffle_partitions

BITS = 64

# Bounds on the target part size when splitting a skewed subtree (more than four times the mean size).
MIN_PARTITION_SIZE = 1 << 10
MAX_PARTITION_SIZE = 1 << 20

# Batch size of one vectorised step, for both leaves and node pairs.
STEP_SIZE = 1 << 16

_PREFIX_MASKS = np.array(
    [((1 << depth) - 1) << (BITS - depth) for depth in range(BITS + 1)], np.uint64
)
_TILE_KEYS = ("subtree", "tile")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, min_part_size: int = MIN_PARTITION_SIZE
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialised and have a unique, non-null bigint ``fingerprint`` column.
    Tasks skip pairs that are already connected and emit one edge per fingerprint, so a dense
    cluster never produces a quadratic number of edges.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    tiles = _build_tiles(fingerprints, max(max_distance, 1) + 1, min_part_size)
    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "part", "key")
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, max_distance), "fingerprint bigint, linked bigint"
    )


def _build_tiles(
    fingerprints: DataFrame, n_blocks: int, min_part_size: int
) -> DataFrame:
    """Assign the rotated keys to subtrees and tiles. A tile pairs one part of a subtree with itself or another part."""
    prefix_bits = BITS // n_blocks
    shifts = [BITS * rotation // n_blocks for rotation in range(n_blocks)]
    rotations_sql = ", ".join(
        f"shiftleft(fingerprint, {n}) | shiftrightunsigned(fingerprint, {-n % BITS})"
        for n in shifts
    )
    keys = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({rotations_sql})) AS (turn, key)"
    ).selectExpr(
        f"shiftrightunsigned(key, {BITS - prefix_bits}) * {n_blocks} + turn AS subtree",
        "key",
        "fingerprint",
    )
    part_size = min(
        max(4 * fingerprints.count() >> prefix_bits, min_part_size), MAX_PARTITION_SIZE
    )
    skewed_subtrees = (
        keys.groupBy("subtree")
        .agg(ceil(count("*") / part_size).alias("parts"))
        .filter("parts > 1")
    )
    return (
        lookup(keys, checkpoint_to_shared_folder(skewed_subtrees), ["subtree"])
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(key), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .withColumn("tile", expr("least(part, other) * parts + greatest(part, other)"))
        .select(*_TILE_KEYS, "part", "key", "fingerprint")
    )


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    budgets = np.maximum((np.arange(BITS + 1) * (max_distance + 1) - 1) // BITS, 0)
    for rows in _iter_complete_tiles(batches):
        *_, keys, fingerprints = rows.T
        fingerprints, fingerprint_indices = np.unique(fingerprints, return_inverse=True)
        parent = np.arange(len(fingerprints))
        trie_starts = _run_starts(rows[:, :3])
        roots_a = _run_starts(rows[trie_starts, :2])
        roots_b = np.append(roots_a[1:], len(trie_starts)) - 1
        tries = _Tries(keys.astype(np.uint64), trie_starts)
        n_new_pairs = 0
        for leaves_a, leaves_b in tries.join(roots_a, roots_b, budgets):
            _union_sets(
                parent, fingerprint_indices[leaves_a], fingerprint_indices[leaves_b]
            )
            if (n_new_pairs := n_new_pairs + len(leaves_a)) > len(rows):
                tries.skip_pairs_within(_find_roots(parent, fingerprint_indices))
                n_new_pairs = 0
        component_min = fingerprints[_find_roots(parent, np.arange(len(parent)))]
        is_linked = component_min != fingerprints
        yield pa.record_batch(
            {"fingerprint": fingerprints[is_linked], "linked": component_min[is_linked]}
        )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the sorted rows into matrices that end on tile boundaries.

    The first two columns identify a tile, and the first three identify a trie.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        rows = np.column_stack([column.to_numpy() for column in batch.columns])
        if n_buffered >= STEP_SIZE and (split_idx := _run_starts(rows[:, :2])[-1]):
            yield np.concatenate([*buffer, rows[:split_idx]])
            buffer, n_buffered, rows = [], 0, rows[split_idx:]
        buffer.append(rows)
        n_buffered += len(rows)
    if n_buffered:
        yield np.concatenate(buffer)


def _run_starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))


class _Tries:
    """One path-compressed binary trie for each run of sorted, distinct keys. Node ``i`` is the root of run ``i``.

    Each node stores its key range, prefix length and left child index. The right child is at the next index.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        first = starts
        last = np.append(starts[1:], len(keys)) - 1
        levels, n_nodes = [], 0
        while len(first):
            n_nodes += len(first)
            depth = _leading_zeros(keys[first] ^ keys[last])
            is_internal = depth < BITS
            levels.append(
                (first, last, depth, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            split_idx = _find_prefix_end(
                keys, first, last, _PREFIX_MASKS[depth[is_internal] + 1]
            )
            first = np.column_stack([first, split_idx]).ravel()
            last = np.column_stack([split_idx - 1, last]).ravel()
        self._first, self._last, self._depth, self._left = map(
            np.concatenate, zip(*levels)
        )
        self._key = keys[self._first]
        self._group = -1 - np.arange(n_nodes)

    def skip_pairs_within(self, component_ids: np.ndarray) -> None:
        """Record each key's component so that the join prunes node pairs whose keys are all in the same one."""
        run_ids = np.cumsum(np.append(0, component_ids[1:] != component_ids[:-1]))
        self._group = np.where(
            run_ids[self._first] == run_ids[self._last],
            component_ids[self._first],
            self._group,
        )

    def join(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray, budgets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the key indices of leaf pairs below the given node pairs that stay within each depth's distance budget.

        Traversal is depth-first in bounded batches, so memory use does not depend on the number of pairs.
        """
        stack = [(nodes_a, nodes_b)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            # A node paired with itself expands to three child pairs: left-left, left-right and right-right.
            self_pair_left = self._left[
                nodes_a[(nodes_a == nodes_b) & (self._depth[nodes_a] < BITS)]
            ]

            is_deeper = self._depth[nodes_a] > self._depth[nodes_b]
            shallower = np.where(is_deeper, nodes_b, nodes_a)
            deeper = np.where(is_deeper, nodes_a, nodes_b)
            depth = self._depth[shallower]
            prefix_distance = np.bitwise_count(
                (self._key[shallower] ^ self._key[deeper]) & _PREFIX_MASKS[depth]
            )
            is_candidate = (self._group[shallower] != self._group[deeper]) & (
                prefix_distance <= budgets[depth]
            )
            is_leaf_match = is_candidate & (depth == BITS)
            should_descend = is_candidate & (depth < BITS)
            yield self._first[shallower[is_leaf_match]], self._first[
                deeper[is_leaf_match]
            ]

            left = self._left[shallower[should_descend]]
            deeper = deeper[should_descend]
            nodes_a = np.concatenate(
                [left, left + 1, self_pair_left, self_pair_left, self_pair_left + 1]
            )
            nodes_b = np.concatenate(
                [deeper, deeper, self_pair_left, self_pair_left + 1, self_pair_left + 1]
            )
            stack += [
                (nodes_a[i : i + STEP_SIZE], nodes_b[i : i + STEP_SIZE])
                for i in range(0, len(nodes_a), STEP_SIZE)
            ]


def _leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return BITS - np.bitwise_count(values)


def _find_prefix_end(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Binary search each range for the first key whose masked prefix differs from that of the key at ``low``."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        same_prefix = (keys[middle] ^ keys[low]) & masks == 0
        low = np.where(same_prefix, middle, low)
        high = np.where(same_prefix, high, middle)
    return high


def _union_sets(parent: np.ndarray, nodes_a: np.ndarray, nodes_b: np.ndarray) -> None:
    while len(nodes_a):
        nodes_a = _find_roots(parent, nodes_a)
        nodes_b = _find_roots(parent, nodes_b)
        nodes_a, nodes_b = nodes_a[nodes_a != nodes_b], nodes_b[nodes_a != nodes_b]
        np.minimum.at(
            parent, np.maximum(nodes_a, nodes_b), np.minimum(nodes_a, nodes_b)
        )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
        parent[nodes] = grandparents
    return grandparents
