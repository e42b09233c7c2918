"""Test BPE encoding and token counts against tiktoken and Hugging Face tokenizers."""

import hashlib
import random
import time

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from mailsieve.llm import bpe, queries, token_counts
from mailsieve.llm.pretokens import SPLIT_PATTERN, make_splitter
from mailsieve.llm.tables import resolve_tokenizer_path
from mailsieve.llm.token_counts import count_tokens
from mailsieve.sources.versioned import save
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows
from tests.support.compare import assert_same_rows

# Tokenization of these texts depends on each character's class: letter, number, whitespace or other.
ALL_UNICODE_TEXTS = [
    "".join(
        f"{chr(code)}'s  {chr(code)}\n"
        for code in range(start, start + 256)
        if not 0xD800 <= code < 0xE000
    )
    for start in (*range(0, 0x20000, 256), *range(0x2A600, 0x33500, 256))
]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_encoding_matches_reference(ranks, texts):
    encoder = bpe.Encoder(ranks, make_splitter())
    reference_encode = make_reference_encoder(ranks)
    assert [
        text[:40]
        for text in texts
        if np.frombuffer(encoder.encode(text), "<u4").tolist() != reference_encode(text)
    ] == []


def test_encoding_digests_match_tiktoken(spark, mixed_corpus, ranks):
    data_dir, rows = mixed_corpus
    encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text in rows:
        ids = np.array(encode(text or ""), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(x).hexdigest() for x in (ids, (text or "").encode())),
            )
        )
    assert_same_rows(queries.encoding_digests(spark, data_dir), expected)


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_backtracking_matches_tiktoken_on_real_vocabularies(name):
    ranks = bpe.read_ranks(resolve_tokenizer_path(name))
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    concatenated = ["".join(rng.choices(tokens, k=6)) for _ in range(2000)]
    repeated = [
        unit * count
        for unit in ("a", "=", " ", "0", "ab", "-=", "é", "\n")
        for count in range(1, 140)
    ]
    assert_encoding_matches_reference(
        ranks, concatenated + repeated + EDGE_CASE_TEXTS[1:]
    )


def test_unicode_pretokenization_matches_tiktoken(ranks):
    assert_encoding_matches_reference(ranks, ALL_UNICODE_TEXTS)


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_on_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randrange(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    assert_encoding_matches_reference(
        ranks,
        [
            "".join(rng.choices("abc", [4, 2, 1], k=rng.randrange(40)))
            for _ in range(300)
        ],
    )


def test_encodes_long_pretoken_in_linear_time(ranks):
    text = "".join(random.Random(1).choices("aet", k=400_000))
    start_time = time.process_time()
    assert_encoding_matches_reference(ranks, [text])
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, ranks, packed):
    encoded_df = bpe.encode_documents(
        documents(spark, edge_case_rows()), ranks, packed=packed
    )
    assert_same_rows(
        bpe.decode_documents(encoded_df, ranks),
        [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()],
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [
        (1, None),
        (2, [ranks[b"a"], None]),
        (3, [10**6]),
        (4, [-1]),
        (5, []),
        (6, [ranks[b"\xc3"]]),
    ]
    decoded_df = bpe.decode_documents(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>").coalesce(1), ranks
    )
    assert_same_rows(
        decoded_df, [(1, None), (2, None), (3, None), (4, None), (5, b""), (6, b"\xc3")]
    )


def reference_token_counts(rows) -> list[tuple]:
    encode = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    ).encode
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]


def test_token_counts_match_reference_tokenizer(spark, mixed_corpus):
    data_dir, rows = mixed_corpus
    assert_same_rows(
        queries.token_counts(spark, data_dir),
        [(*row, row[2] > 512) for row in reference_token_counts(rows)],
    )


def test_token_counts_are_independent_of_common_pretokens(spark):
    rows = [*edge_case_rows(), *enumerate(ALL_UNICODE_TEXTS)]
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        n_common=0,
    )
    assert_same_rows(counts_df, reference_token_counts(rows))


def test_frequent_long_pretokens_are_not_shuffled(spark, monkeypatch):
    shuffled_pretokens = set()

    def save_spy(df, folder):
        saved_df = save(df, folder)
        if "pretoken" in saved_df.columns:
            shuffled_pretokens.update(row.pretoken for row in saved_df.collect())
        return saved_df

    monkeypatch.setattr(token_counts, "save", save_spy)
    rows = [(n, f"{'=' * 80} {'é' * 32} {'😀' * 31} {n}") for n in range(30)] + [
        (30, "-" * 80)
    ]
    assert_same_rows(
        count_tokens(
            documents(spark, rows), resolve_tokenizer_path(queries.TOKENIZER_FILE)
        ),
        reference_token_counts(rows),
    )
    assert shuffled_pretokens == {"-" * 80, *(f" {n}" for n in range(30))}


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode_documents(documents(spark, []), {b"a": 0})
