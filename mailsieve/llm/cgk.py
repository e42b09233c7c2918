"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current symbol, then advances or stays based on a random bit derived from the step and
the symbol. Walks that diverge at an edit tend to realign, so a small edit distance maps to a small
Hamming distance. A few sampled coordinates of the embedding form a hash key on which similar sequences
often collide. Repeating with independent hash functions and samples raises recall to the target.

Sequences are concatenated into one symbol array, each terminated by ``END``.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# A walk never advances past END, so END pads the embedding. UNKNOWN represents words that occur in no pattern.
END, UNKNOWN, FIRST_WORD = 0, 1, 2

SAMPLED_COORDINATES = 4
RECALL_TRIALS = 1000

# Patterns that share a template hash to the same buckets. Buckets above this size are pruned with BigramFilter.
CROWDED_BUCKET = 8
_SCREEN_BITS = 16

_REPETITIONS_TO_TRY = (32, 128, 512)
_WALKS_AT_ONCE = 1 << 15
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class BigramBitmap:
    """Hashed bitmap of the bigrams in a set of patterns. Lookups may return false positives."""

    def __init__(self, patterns: Sequence[np.ndarray]):
        symbols = np.concatenate(patterns)
        self._bits = len(symbols).bit_length() + 3
        self._bitmap = np.zeros(1 << self._bits, bool)
        self._bitmap[_hash_bigrams(symbols, self._bits)] = True

    def count_before(self, symbols: np.ndarray) -> np.ndarray:
        """Count the known bigrams that end at or before each position."""
        return np.append(0, np.cumsum(self._bitmap[_hash_bigrams(symbols, self._bits)]))


class BigramFilter:
    """Vectorized prefilter for candidate patterns. No false negatives, since an edit breaks at most two bigrams."""

    def __init__(self, patterns: Sequence[np.ndarray], max_edits: int):
        max_length = max(map(len, patterns))
        self._reach = max_length + max_edits
        self._most_broken = 2 * max_edits
        self._hashes = np.zeros((len(patterns), max_length - 1), np.uint16)
        for row, pattern in zip(self._hashes, patterns):
            row[: len(pattern) - 1] = _hash_bigrams(pattern, _SCREEN_BITS)

    def possible(
        self, pattern_ids: np.ndarray, symbols: np.ndarray, pos: int
    ) -> np.ndarray:
        """Return the pattern ids with enough matching bigrams near ``pos``. The padding value 0 always matches."""
        context = symbols[max(pos - self._reach, 0) : pos + 2 * self._reach]
        is_absent = np.ones(1 << _SCREEN_BITS, bool)
        is_absent[0] = is_absent[_hash_bigrams(context, _SCREEN_BITS)] = False
        return pattern_ids[
            is_absent.take(self._hashes[pattern_ids]).sum(axis=1) <= self._most_broken
        ]


class Sequences:
    """Concatenated symbol sequences, with their start offsets in ``starts``."""

    def __init__(self, sequences: Sequence[np.ndarray], bigrams: BigramBitmap):
        sizes = np.array([len(sequence) for sequence in sequences])
        self.symbols = np.insert(
            np.concatenate(sequences).astype(np.uint32), np.cumsum(sizes), END
        )
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self._lasts = np.repeat(self.starts + np.maximum(sizes - 1, 0), sizes + 1)
        self._known_before = bigrams.count_before(self.symbols)

    def windows(self, size: int, max_edits: int) -> np.ndarray:
        """Return the start offsets of windows that could be within ``max_edits`` of a pattern.

        An edit breaks at most two bigrams, so windows with too few known bigrams are safe to skip.
        """
        ends = np.minimum(np.arange(len(self.symbols)) + size - 1, self._lasts)
        return np.flatnonzero(
            self._known_before[ends] - self._known_before >= size - 1 - 2 * max_edits
        )


def embed(
    symbols: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the embeddings of the walks from ``starts``, one (repetitions, starts) array per coordinate.

    ``multipliers`` has one value per step and repetition. A walk advances when the top bit of that
    value's product with the current symbol is set.
    """
    positions = np.tile(starts, (multipliers.shape[1], 1))
    for step_multipliers in multipliers:
        emitted = symbols.take(positions)
        yield emitted
        positions += (emitted * step_multipliers[:, None]) >> 31


class HashTables:
    """LSH index over patterns of similar length, for finding windows within ``max_edits`` of a pattern.

    The number of repetitions is calibrated to reach ``recall`` on trial copies with ``max_edits`` edits
    at random positions. Recall is higher with fewer edits, and exact matches are always found.
    """

    def __init__(
        self,
        patterns: Sequence[np.ndarray],
        bigrams: BigramBitmap,
        max_edits: int,
        recall: float,
        seed: int,
    ):
        self._size = min(map(len, patterns))
        self._max_edits = max_edits
        indexed = Sequences(patterns, bigrams)
        rng = np.random.default_rng([seed, max_edits])
        source_ids = rng.integers(len(patterns), size=RECALL_TRIALS)
        trials = Sequences(
            [_apply_random_edits(patterns[idx], max_edits, rng) for idx in source_ids],
            bigrams,
        )
        for repetitions in _REPETITIONS_TO_TRY:
            self._draw(indexed, repetitions, rng)
            keys = self._hash(indexed.symbols, indexed.starts)
            if (
                passing_indices := np.flatnonzero(
                    self._recall_curve(trials, keys[:, source_ids]) >= recall
                )
            ).size:
                break
        else:
            raise ValueError(
                f"a recall of {recall} is out of reach at {max_edits} edits in {self._size} words"
            )
        self.repetitions = int(passing_indices[0]) + 1
        self._coins, self._weights = (
            self._coins[:, : self.repetitions],
            self._weights[:, : self.repetitions],
        )
        keys = keys[: self.repetitions].ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = order % len(patterns)
        self._screen = BigramFilter(patterns, max_edits)

    def collisions(self, texts: Sequences) -> Iterator[tuple[int, int]]:
        """Yield candidate (pattern id, window start) pairs that share a hash key and pass the bigram filters."""

        def get_candidates(start: int, low: int, high: int) -> list[int]:
            pattern_ids = self._patterns[low:high]
            if len(pattern_ids) > CROWDED_BUCKET:
                pattern_ids = self._screen.possible(pattern_ids, texts.symbols, start)
            return pattern_ids.tolist()

        for starts, keys in self._window_keys(texts):
            bucket_starts = np.searchsorted(self._keys, keys)
            found = self._keys.take(bucket_starts, mode="clip") == keys
            bucket_ends = np.searchsorted(self._keys, keys[found], "right")
            buckets = zip(
                starts[np.nonzero(found)[1]].tolist(), bucket_starts[found], bucket_ends
            )
            yield from {
                (idx, start)
                for start, low, high in buckets
                for idx in get_candidates(start, low, high)
            }

    def _draw(
        self, patterns: Sequences, repetitions: int, rng: np.random.Generator
    ) -> None:
        """Sample the walk multipliers and key coordinates, excluding coordinates that are padding in any pattern.

        Keys then depend only on words inside the pattern, so one walk covers windows of every pattern length.
        """
        multipliers = rng.integers(
            1 << 32, size=(3 * self._size, repetitions), dtype=np.uint32
        )
        unpadded = sum(
            (emitted != END).all(axis=1)
            for emitted in embed(patterns.symbols, patterns.starts, multipliers)
        )
        self._coins = multipliers[: unpadded.max()]
        self._weights = np.zeros(self._coins.shape, np.uint64)
        for repetition, length in enumerate(unpadded):
            sampled = rng.permutation(length)[:SAMPLED_COORDINATES]
            self._weights[sampled, repetition] = rng.integers(
                1, 1 << 64, len(sampled), np.uint64
            )

    def _hash(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        keys = np.zeros((self._coins.shape[1], len(starts)), np.uint64)
        for emitted, weights in zip(embed(symbols, starts, self._coins), self._weights):
            for repetition in weights.nonzero()[0]:
                keys[repetition] += emitted[repetition] * weights[repetition]
        return keys

    def _window_keys(self, texts: Sequences) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        windows = texts.windows(self._size, self._max_edits)
        batch_size = _WALKS_AT_ONCE // self._coins.shape[1]
        for offset in range(0, len(windows), batch_size):
            starts = windows[offset : offset + batch_size]
            yield starts, self._hash(texts.symbols, starts)

    def _recall_curve(self, trials: Sequences, expected_keys: np.ndarray) -> np.ndarray:
        """Return the cumulative recall on ``trials`` after each repetition."""
        found = np.zeros(expected_keys.shape, bool)
        for starts, keys in self._window_keys(trials):
            trial_ids = np.searchsorted(trials.starts, starts, "right") - 1
            repetition, window = np.nonzero(keys == expected_keys[:, trial_ids])
            found[repetition, trial_ids[window]] = True
        return np.logical_or.accumulate(found).mean(axis=1)


def _hash_bigrams(symbols: np.ndarray, bits: int) -> np.ndarray:
    bigrams = symbols[:-1].astype(np.uint64) << 32 | symbols[1:].astype(np.uint64)
    return (bigrams * _GOLDEN_RATIO >> 64 - bits).astype(np.intp)


def _apply_random_edits(
    pattern: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of the pattern with random substitutions, insertions and deletions."""
    words = pattern.tolist()
    for pos in sorted(rng.permutation(len(words))[:n_edits], reverse=True):
        words[pos : pos + 1] = ([UNKNOWN], [UNKNOWN, words[pos]], [])[rng.integers(3)]
    return np.array(words)
