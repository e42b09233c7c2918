"""Count document tokens without fully encoding each document.

A byte-level BPE encodes each pre-token independently, so a text's token count is the sum, over its
distinct pre-tokens, of frequency times number of subword pieces. The piece count of each distinct
pre-token in the corpus is computed once and joined to the frequencies.

Pre-tokens are heavily skewed, so the join is split in two. Common pre-tokens, identified from a
sample, are joined map-side. Only the rare ones are shuffled, and those are evenly distributed.
Sampling affects only the join strategy used for a pre-token, never the counts.
"""

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    inline,
    length,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)
from tokenizers import Tokenizer

from mailsieve.llm.columns import map_texts, encode_utf8
from mailsieve.llm.pretokens import make_splitter
from mailsieve.runtime import checkpoint_to_shared_folder
from mailsieve.sources.folders import scratch_folder
from mailsieve.sources.versioned import save

# Together these bound the lookup table sent to every task: longer pre-tokens are keyed by their SHA-256 digest.
COMMON_PRETOKENS = 300_000
SPELLED_CHARACTERS = 32

SAMPLE_DOCUMENTS = 20_000

# Maps a pre-token, or the digest of a long one, to its piece count.
PieceCounts = dict[str | bytes, int]


def count_tokens(
    docs: DataFrame, tokenizer_path: Path | str, n_common: int = COMMON_PRETOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates and null ids.

    The tokenizer must be a byte-level BPE in the JSON format of the ``tokenizers`` library. Counts
    match that library's with ``add_special_tokens=False``. A special token that appears in the
    text counts as one token. Null text is treated as empty.
    """
    tokenizer = _ByteLevelTokenizer(Path(tokenizer_path))
    frequencies = tokenizer.frequencies(
        _precompute_piece_counts(docs, tokenizer, n_common)
    ).alias("split")
    split_docs = docs.select(
        "doc_id",
        length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        frequencies,
    )
    with scratch_folder(docs.sparkSession) as scratch:
        row_no = monotonically_increasing_id().alias("row_no")
        doc_frequencies = save(
            split_docs.select(row_no, "doc_id", "n_bytes", "split.*"),
            scratch / "frequencies",
        )
        rare_pretokens = doc_frequencies.select("row_no", inline("others"))
        piece_counts = (
            rare_pretokens.select("pretoken")
            .distinct()
            .withColumn("n_pieces", tokenizer.n_pieces())
        )
        rare_token_counts = (
            rare_pretokens.join(
                save(piece_counts, scratch / "pieces").hint("merge"), "pretoken"
            )
            .groupBy("row_no")
            .agg(F.sum(col("frequency") * col("n_pieces")).alias("rare_tokens"))
        )
        counts = doc_frequencies.join(rare_token_counts, "row_no", "left")
        return checkpoint_to_shared_folder(
            counts.selectExpr(
                "doc_id", "n_bytes", "known_tokens + nvl(rare_tokens, 0) AS n_tokens"
            )
        )


class _ByteLevelTokenizer:
    """Column expressions for a tokenizer's two stages: pre-tokenization and counting subword pieces."""

    def __init__(self, path: Path):
        definition = json.loads(path.read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = definition["pre_tokenizer"] or {}
        added_tokens = definition["added_tokens"]
        if (
            definition["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{path.name} is not a plain byte-level BPE, so its pre-tokens cannot be counted apart"
            )
        self._definition = json.dumps(definition)
        self._special = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )

    def frequencies(self, piece_counts: PieceCounts) -> Column:
        """Sum ``known_tokens`` for the pre-tokens of ``text`` in ``piece_counts``; count the rest in ``others``."""
        split = make_splitter()
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._special)) or '(?!)'})"
        )

        def count_pretokens(text: bytes) -> tuple[int, list[tuple[str, int]]]:
            parts = special_pattern.split(text.decode(errors="replace"))
            counts = Counter(parts[1::2])
            for plain_text in parts[::2]:
                for pretokens in split(plain_text):
                    counts.update(pretokens)
            known_tokens, unmatched = 0, []
            for entry, n_pieces in zip(counts.items(), map(piece_counts.get, counts)):
                if not n_pieces and len(entry[0]) > SPELLED_CHARACTERS:
                    n_pieces = piece_counts.get(
                        hashlib.sha256(entry[0].encode()).digest()
                    )
                if n_pieces:
                    known_tokens += entry[1] * n_pieces
                else:
                    unmatched.append(entry)
            return known_tokens, unmatched

        def process_batch(texts: list[bytes]) -> list[tuple]:
            return [count_pretokens(text) for text in texts]

        return_type = "struct<known_tokens: bigint, others: array<struct<pretoken: string, frequency: int>>>"
        return map_texts("text", lambda: process_batch, return_type)

    def n_pieces(self) -> Column:
        """Return the number of tokens that ``pretoken`` encodes to."""
        definition = self._definition

        def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = Tokenizer.from_str(definition).encode
            for batch in batches:
                yield pa.array(
                    [
                        len(encode(text, add_special_tokens=False))
                        for text in batch.to_pylist()
                    ],
                    pa.int64(),
                )

        return arrow_udf(count_pieces, "bigint")("pretoken")


def _precompute_piece_counts(
    docs: DataFrame, tokenizer: _ByteLevelTokenizer, limit: int
) -> PieceCounts:
    """Compute piece counts for the pre-tokens with the highest document frequency in a sample."""
    sample = docs.select("text").sample(
        min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1)), seed=0
    )
    pretokens = sample.select(
        explode(tokenizer.frequencies({})["others"]["pretoken"]).alias("pretoken")
    )
    common_pretokens = pretokens.groupBy("pretoken").count().filter("count > 1")
    is_long = length("pretoken") > SPELLED_CHARACTERS
    piece_counts = common_pretokens.select(
        "count",
        when(~is_long, col("pretoken")).alias("spelled"),
        when(is_long, unhex(sha2("pretoken", 256))).alias("digest"),
        tokenizer.n_pieces().alias("n_pieces"),
    )
    table = (
        piece_counts.orderBy(desc("count"), "spelled", "digest")
        .limit(limit)
        .toArrow()
        .to_pydict()
    )
    return {
        pretoken or digest: n
        for pretoken, digest, n in zip(
            table["spelled"], table["digest"], table["n_pieces"]
        )
    }
