"""Detect benchmark contamination: documents containing an exact or near-exact copy of a benchmark item.

Texts are tokenised into lower-cased words: runs of letters, marks and digits, or single ideographs
and kana. An item-sized sliding window over each document is hashed with the CGK embedding, and
hash collisions with an item are verified by exact edit distance.

The benchmark is indexed in blocks of bounded size, and the corpus is scanned once per block.
Documents are never shuffled, so duplicates and common passages cause no skew.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from mailsieve.llm.cgk import FIRST_WORD, UNKNOWN, HashTables, BigramBitmap, Sequences
from mailsieve.llm.columns import map_texts, encode_utf8
from mailsieve.runtime import checkpoint_to_shared_folder

# Longer items are hashed in segments. By the pigeonhole principle, at least one segment has no more
# than its proportional share of the edits.
MAX_WINDOW_WORDS = 64

_LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: int, similarity: double, start: bigint, end: bigint>>"
_LETTERS_END = 0x32400
_UNSPACED_SCRIPTS = ((0x3040, 0x9FFF), (0x20000, _LETTERS_END))


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching thresholds and index settings for leak detection.

    A passage leaks an item if their word-level edit distance is at most ``max_edit_share`` of the
    item's length. ``recall`` is the target recall for passages exactly at that threshold; exact
    matches are always found. Items shorter than ``min_words`` words, such as "yes", are ignored
    because they are no evidence of a leak. Each index holds up to ``block_bytes`` of items, or a
    single larger item.
    """

    max_edit_share: float = 0.15
    recall: float = 0.99
    min_words: int = 4
    block_bytes: int = 16 << 20
    seed: int = 42

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.recall < 1
            and self.min_words > 0
        ):
            raise ValueError(
                "max_edit_share must lie in [0, 0.5), recall in (0, 1), and min_words above 0"
            )

    def max_edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for a sequence of ``n_words`` words."""
        return math.floor(n_words * self.max_edit_share + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per matching pair of document row and benchmark item (``item_id``, ``text``).

    Each row has both ids, the ``edits`` and ``similarity`` of the closest passage found (the first
    on a tie), and its ``start`` and ``end`` offsets in code points. Null and empty texts never
    match, null ids are passed through, and benchmark rows are deduplicated.
    """
    leak_dfs = [
        checkpoint_to_shared_folder(docs.select("doc_id", inline(leaks)))
        for leaks in _leak_columns(benchmark, config)
    ]
    return reduce(
        DataFrame.union,
        leak_dfs,
        docs.limit(0).select("doc_id", inline(lit(None).cast(_LEAKS_SCHEMA))),
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, evaluating each row on its own text."""
    for block_idx, leaks in enumerate(_leak_columns(benchmark, config)):
        docs = (checkpoint_to_shared_folder(docs) if block_idx else docs).filter(
            F.size(leaks) == 0
        )
    return docs


def _leak_columns(benchmark: DataFrame, config: LeakSearchConfig) -> Iterator[Column]:
    """Yield one column expression per benchmark block, listing that block's leaks in the ``text`` column."""
    for block in _iter_benchmark_blocks(benchmark, config.block_bytes):
        index = _BenchmarkIndex(block, config)
        yield map_texts("text", lambda index=index: index.leaks, _LEAKS_SCHEMA)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    items = benchmark.select(
        col("item_id").cast("bigint"), encode_utf8("text").alias("text")
    ).distinct()
    block, size = [], 0
    for item_id, text in items.orderBy("item_id", "text").toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + 8
    if block:
        yield block


class _BenchmarkIndex:
    """Index of one benchmark block: its items as token ids, with hash tables for each edit distance threshold."""

    def __init__(self, items: list[tuple[int, bytes]], config: LeakSearchConfig):
        self._search = config
        self._letters = np.array(
            [
                _normalise_character(chr(code_point))
                for code_point in range(_LETTERS_END + 1)
            ],
            np.uint32,
        )
        self._ids, texts = zip(*items)
        words, spans = self._split(texts)
        self._vocabulary = pc.unique(words)
        self._items = self._symbols(words, spans)
        self._pairs = BigramBitmap(self._items)

        segments_by_max_edits = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            if len(item) >= config.min_words:
                for positions in np.array_split(
                    np.arange(len(item)), math.ceil(len(item) / MAX_WINDOW_WORDS)
                ):
                    segments_by_max_edits[config.max_edits(len(positions))].append(
                        (item[positions], (item_idx, int(positions[0])))
                    )
        self._tables = []
        for max_edits, segments in segments_by_max_edits.items():
            patterns, origins = zip(*segments)
            self._tables.append(
                (
                    HashTables(
                        patterns, self._pairs, max_edits, config.recall, config.seed
                    ),
                    origins,
                )
            )

    def leaks(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the leaks in each text, verified by exact edit distance."""
        words, spans = self._split(texts)
        token_ids = self._symbols(words, spans)
        leaks = [[] for _ in texts]
        for (text_idx, item_idx), starts in sorted(
            self._candidates(Sequences(token_ids, self._pairs)).items()
        ):
            item = self._items[item_idx].tolist()
            if passage := _closest_passage(
                item, token_ids[text_idx], starts, self._search.max_edits(len(item))
            ):
                edits, start_word, end_word = passage
                span = spans[text_idx][start_word, 0], spans[text_idx][end_word - 1, 1]
                leaks[text_idx].append(
                    (self._ids[item_idx], edits, 1 - edits / len(item), *span)
                )
        return leaks

    def _candidates(self, texts: Sequences) -> dict[tuple[int, int], set[int]]:
        """Return the approximate start positions of candidate matches, keyed by (text index, item index)."""
        candidates = defaultdict(set)
        for tables, origins in self._tables:
            for pattern_idx, start in tables.collisions(texts):
                text_idx = int(texts.starts.searchsorted(start, "right")) - 1
                item_idx, offset = origins[pattern_idx]
                candidates[text_idx, item_idx].add(
                    start - int(texts.starts[text_idx]) - offset
                )
        return candidates

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, list[np.ndarray]]:
        """Tokenise the texts, returning a flat array of all words and the word spans of each text."""
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        letters = self._letters.take(code_points, mode="clip")
        is_letter = letters != 0
        can_extend_word = reduce(
            np.logical_and,
            (
                (code_points < low) | (code_points > high)
                for low, high in _UNSPACED_SCRIPTS
            ),
            is_letter,
        )
        is_boundary = ~(can_extend_word[:-1] & can_extend_word[1:])
        spans = np.column_stack(
            [
                np.flatnonzero(is_boundary & is_letter[1:]),
                np.flatnonzero(is_boundary & is_letter[:-1]),
            ]
        )

        offsets = np.append(0, np.cumsum(spans[:, 1] - spans[:, 0])) * letters.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters[is_letter])]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in decoded[:-1])])
        spans_by_text = np.split(spans, np.searchsorted(spans[:, 0], text_starts[1:]))
        words = pa.Array.from_buffers(pa.large_binary(), len(spans), buffers)
        return words, [
            text_spans - start for text_spans, start in zip(spans_by_text, text_starts)
        ]

    def _symbols(self, words: pa.Array, spans: list[np.ndarray]) -> list[np.ndarray]:
        token_ids = (
            pc.add(pc.index_in(words, self._vocabulary), FIRST_WORD)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        return np.split(
            token_ids.astype(np.uint32),
            np.cumsum([len(text_spans) for text_spans in spans])[:-1],
        )


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _closest_passage(
    item: list[int], text: np.ndarray, candidate_starts: set[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start word, end word) of the best match near a candidate start, or None if it exceeds ``max_edits``."""
    margin = min(len(item), MAX_WINDOW_WORDS) + max_edits
    regions = []
    for start in sorted(candidate_starts):
        low, high = max(start - margin, 0), start + len(item) + margin
        regions.append(
            (regions.pop()[0] if regions and low <= regions[-1][1] else low, high)
        )
    edits, low, end_offset = min(
        (edits, low, end)
        for low, high in regions
        for edits, end in [_find_best_match_end(item, text[low:high].tolist())]
    )
    if edits > max_edits:
        return None
    end_word = low + end_offset
    return (
        edits,
        end_word
        - _find_best_match_end(item[::-1], text[low:end_word][::-1].tolist())[1],
        end_word,
    )


def _find_best_match_end(item: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the item to any passage of the text, and the end of the first such passage.

    Uses the bit-parallel algorithm of Myers (1999), which stores each column of the edit distance
    matrix as two bit vectors of deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    all_rows_mask = (1 << len(item)) - 1
    last_row_mask = 1 << (len(item) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(item)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        if distance < best[0]:
            best = distance, end
    return best
