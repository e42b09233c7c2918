"""Linear-time byte-level BPE encoding, and the corresponding decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: re-encoding the pair's bytes yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder therefore starts with the longest match, tries
shorter ones until one is compatible with the previous token, and backtracks if none is. Only one
such sequence ends at any position, so the encoder never advances to the same position twice.

Bytes are stored as Latin-1 strings, one character per byte, because the Aho-Corasick automaton takes strings.
"""

import base64
import struct
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from mailsieve.llm.columns import map_texts, slice_by_size
from mailsieve.llm.pretokens import SPLIT_PATTERN, Splitter, make_splitter

# Per-task cache limits: entries per cache, and maximum length of a cached pre-token.
CACHE_MAX_ENTRIES = 1 << 19
CACHE_MAX_CHARS = 64

# Packed ids are little-endian unsigned 32-bit integers, the format that training data loaders memory-map.
PACKED_ID_DTYPE = np.dtype("<u4")


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line holds a base64-encoded token and its rank, which is also its id."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _BoundedCache(dict):
    """Memoization cache that is cleared when it reaches ``CACHE_MAX_ENTRIES``."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Hashable):
        result = self._function(key)
        if len(self) >= CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= CACHE_MAX_CHARS:
            self[key] = result
        return result


class Encoder:
    """Encodes text as packed token ids. Each pre-token is encoded independently."""

    def __init__(self, ranks: dict[bytes, int], splitter: Splitter):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._split = splitter
        self._shorter = _BoundedCache(self._longest_proper_prefix)
        self._compatible = _BoundedCache(self._survives_merging)
        self._packed = _BoundedCache(self._encode_pretoken)

    def encode(self, text: str) -> bytes:
        """Return the packed token ids for ``text``."""
        return b"".join(
            b"".join(map(self._packed.__getitem__, pretokens))
            for pretokens in self._split(text)
        )

    def _encode_pretoken(self, pretoken: str) -> bytes:
        data = pretoken.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _backtrack(self, data: str) -> list[str]:
        size = len(data)
        longest_match = [""] * (size + 1)
        for end, (offset, token) in self._automaton.iter(data):
            longest_match[end - offset] = token

        is_compatible = self._compatible
        longest_prefix = self._shorter
        tokens, pos, token = [""], 0, longest_match[0]
        while pos < size:
            if not token:
                token = tokens.pop()
                pos -= len(token)
                token = longest_prefix[token]
            elif is_compatible[tokens[-1], token]:
                tokens.append(token)
                pos += len(token)
                token = longest_match[pos]
            else:
                token = longest_prefix[token]
        return tokens[1:]

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self._ranks
            ),
            "",
        )

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether applying BPE merges by rank, leftmost first, reproduces the token pair.

        The left token is empty at the start of a pre-token.
        """
        left, right = pair
        get_rank, no_merge = self._ranks.get, float("inf")
        parts, boundary = list(left + right), len(left)
        merge_ranks = [
            get_rank(first + second, no_merge)
            for first, second in zip(parts, parts[1:])
        ]
        while (min_rank := min(merge_ranks, default=no_merge)) < no_merge:
            idx = merge_ranks.index(min_rank)
            if idx + 1 == boundary:
                return False
            boundary -= idx < boundary
            parts[idx] += parts.pop(idx + 1)
            del merge_ranks[idx]
            for pair_idx in range(max(idx - 1, 0), min(idx + 1, len(merge_ranks))):
                merge_ranks[pair_idx] = get_rank(
                    parts[pair_idx] + parts[pair_idx + 1], no_merge
                )
        return parts[-1] == right and boundary <= 1


class Decoder:
    """Decodes batches of token id lists into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ids = pa.array(ranks.values(), pa.int32())
        self._tokens = pa.array(ranks.keys(), pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to bytes, or to null if the list is null or contains a null or unknown id."""
        tokens = self._tokens.take(pc.index_in(id_lists.flatten(), self._ids))
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def encode_documents(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row, including duplicates and null document ids.

    Null text is treated as empty, and special tokens are encoded as ordinary text. ``ids`` is an array
    or, if ``packed``, a binary buffer of ``PACKED_ID_DTYPE`` values. With ``round_trip``, the ids are
    also decoded in the same pass into the binary column ``decoded``.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary has a token for every single byte")
    splitter = make_splitter(pattern)

    def make_kernel():
        encoder = Encoder(ranks, splitter)
        decoder = Decoder(ranks)

        def encode(texts: list[bytes]) -> pa.StructArray:
            encoded = [encoder.encode(text.decode(errors="replace")) for text in texts]
            ids = pa.array(
                [np.frombuffer(buffer, "<i4") for buffer in encoded],
                pa.list_(pa.int32()),
            )
            fields = {
                "n_tokens": ids.value_lengths().cast("int64"),
                "ids": pa.array(encoded) if packed else ids,
            }
            if round_trip:
                fields["decoded"] = decoder.decode(ids)
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encode

    schema = (
        f"n_tokens: bigint, ids: {'binary' if packed else 'array<int>'}"
        + ", decoded: binary" * round_trip
    )
    return docs_df.select(
        "doc_id", map_texts("text", make_kernel, f"struct<{schema}>").alias("out")
    ).select("doc_id", "out.*")


def decode_documents(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's packed or unpacked ``ids``, returning ``doc_id`` and the binary column ``decoded``.

    ``decoded`` is null if ``ids`` is null, is truncated, or contains a null or unknown id. It is valid
    UTF-8 only if the ids end on a character boundary.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(ranks)
        for batch in batches:
            id_lists = batch if pa.types.is_list(batch.type) else _unpack_ids(batch)
            yield from map(
                decoder.decode,
                slice_by_size(id_lists, id_lists.value_lengths().fill_null(0)),
            )

    return encoded_df.select(
        "doc_id", arrow_udf(decode, "binary")("ids").alias("decoded")
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    buffers = (
        None if ids is None or len(ids) % PACKED_ID_DTYPE.itemsize else ids
        for ids in packed.to_pylist()
    )
    return pa.array(
        [ids if ids is None else np.frombuffer(ids, "<i4") for ids in buffers],
        pa.list_(pa.int32()),
    )
