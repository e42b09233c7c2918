"""Test benchmark leak detection against a dynamic programming edit distance reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from mailsieve.llm import cgk, queries
from mailsieve.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated_documents,
    find_leaks,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    table,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def benchmark(spark, rows):
    return spark.createDataFrame(table(rows, item_id=pa.int64(), text=pa.string()))


def min_edit_distance(item: list[str], text: list[str]) -> int:
    """Return the minimum word-level edit distance between the item and any passage of the text."""
    positions = np.arange(len(text) + 1)
    text = np.array(text)
    dp_row = np.zeros_like(positions)
    for prefix_len, word in enumerate(item, 1):
        dp_row = np.append(
            prefix_len, np.minimum(dp_row[:-1] + (text != word), dp_row[1:] + 1)
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return int(dp_row.min())


def apply_random_edits(item: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edited = list(item)
    for word in words(rng.random(), n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[], [word], [word, edited[pos]]])
    return edited


def test_finds_edited_items_with_exact_edit_distance(spark):
    rng, config = random.Random(3), LeakSearchConfig()
    items = [words(size, size) for size in (8, 15, 22, 30, 41, 55, 64, 150)]
    texts = []
    for n in range(400):
        item = items[n % len(items)]
        n_edits = config.max_edits(len(item)) + rng.choice([0, 0, 0, 1, 4])
        texts.append(
            words(1000 + n, n % 30)
            + apply_random_edits(item, n_edits, rng)
            + words(2000 + n, n % 7)
        )
    distances = {
        (n, i): min_edit_distance(item, text)
        for n, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= config.max_edits(len(items[pair[1]]))
    }

    doc_rows, item_rows = (
        list(enumerate(map(" ".join, sequences))) for sequences in (texts, items)
    )
    leaks = find_leaks(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    ).collect()

    assert 250 < len(expected) < len(texts) and len(leaks) >= 0.97 * len(expected)
    for leak in leaks:
        passage = doc_rows[leak.doc_id][1][leak.start : leak.end].split()
        assert (
            leak.edits
            == expected[leak.doc_id, leak.item_id]
            == min_edit_distance(items[leak.item_id], passage)
        )


def test_finds_verbatim_leaks_in_sample_without_false_positives(spark, sample_dir):
    texts = dict(sample_rows(sample_dir))
    items = {row.item_id: row.text for row in read_rows(sample_dir, "benchmark")}
    leaks = {
        (row.doc_id, row.item_id): row.edits
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    verbatim = {
        (n, i) for n, text in texts.items() for i, item in items.items() if item in text
    }
    assert verbatim and verbatim <= leaks.keys()
    for (doc_id, item_id), edits in leaks.items():
        item, text = (
            re.findall(r"[^\W_]+", raw_text.lower())
            for raw_text in (items[item_id], texts[doc_id])
        )
        assert edits == min_edit_distance(item, text) <= 0.15 * len(item)


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_handles_edge_cases_in_documents_and_benchmark(spark, block_bytes):
    question = "Which river flows through the old town?"
    cjk_question = "日本で一番高い山は何ですか"
    items_df = benchmark(
        spark,
        [
            (1, question),
            (1, question),
            (None, cjk_question),
            (2, None),
            (3, ""),
            (4, "a tie"),
        ],
    )
    contaminated_rows = [
        (1, "😀 WHICH river\nflows, through the old -- town"),
        (2, f"{question} {question}"),
        (2, f"{question} {question}"),
        (None, f"問題{cjk_question}答え"),
        (3, f"{generate_text(5, 50_000)} {question}"),
    ]
    clean_rows = [
        *edge_case_rows(),
        (4, "Which river flows"),
        (5, "through the old town?"),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    config = LeakSearchConfig(block_bytes=block_bytes)

    end = len(contaminated_rows[-1][1]) - 1
    expected = [
        (1, 1, 2, 44),
        (2, 1, 0, 38),
        (2, 1, 0, 38),
        (None, None, 2, 15),
        (3, 1, end - 38, end),
    ]
    assert_same_rows(
        find_leaks(docs_df, items_df, config).select(
            "doc_id", "item_id", "start", "end"
        ),
        expected,
    )
    assert_same_rows(
        drop_contaminated_documents(docs_df, items_df, config),
        documents(spark, clean_rows),
    )


def test_prunes_shared_template_candidates_without_losing_matches(monkeypatch):
    rng, max_edits = np.random.default_rng(1), 6
    template, filler = rng.integers(cgk.FIRST_WORD, 5000, (2, 26))
    *patterns, unindexed = (
        np.append(template, rng.integers(cgk.FIRST_WORD, 5000, 14 + n % 5))
        for n in range(1001)
    )
    copies = [
        np.delete(pattern, range(n % 9, 40, 7)[:max_edits])
        for n, pattern in enumerate(patterns[:50])
    ]
    bigrams = cgk.BigramBitmap(patterns)
    texts = cgk.Sequences(
        [
            np.concatenate([filler, copy, *[filler] * 4])
            for copy in [*copies, unindexed]
        ],
        bigrams,
    )
    hash_tables = cgk.HashTables(patterns, bigrams, max_edits, recall=0.99, seed=1)

    def find_candidates() -> set[tuple[int, int]]:
        return {
            (pattern_id, texts.starts.searchsorted(start, "right") - 1)
            for pattern_id, start in hash_tables.collisions(texts)
        }

    filtered = find_candidates()
    monkeypatch.setattr(cgk, "CROWDED_BUCKET", len(patterns) * hash_tables.repetitions)
    unfiltered = find_candidates()
    true_matches = {
        (pattern_id, text_id)
        for pattern_id, text_id in unfiltered
        if pattern_id == text_id
    }
    assert len(true_matches) >= 48 and true_matches <= filtered <= unfiltered
    assert len(filtered) < len(unfiltered) / 100


def test_benchmark_without_words_matches_nothing(spark):
    assert (
        find_leaks(
            documents(spark, [(1, None), (2, "a b")]), benchmark(spark, [(1, "?!")])
        ).collect()
        == []
    )


def test_cgk_embedding_maps_small_edit_distance_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    original, unrelated = rng.integers(cgk.FIRST_WORD, 1000, (2, 100))
    sequences = cgk.Sequences(
        [original, np.delete(original, 10), unrelated], cgk.BigramBitmap([original])
    )
    random_bits = rng.integers(1 << 32, size=(300, 200), dtype=np.uint32)
    embedded = np.array(
        list(cgk.embed(sequences.symbols, sequences.starts, random_bits))
    )
    _, deletion_distance, unrelated_distance = np.median(
        (embedded != embedded[..., :1]).sum(axis=0), axis=0
    )
    assert deletion_distance < 15 and unrelated_distance > 150
