"""Split text into pre-tokens, which a byte-level BPE tokenizer encodes independently."""

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched

import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# Matches contractions, words, numbers, other symbols and whitespace. This is the GPT-2 pattern,
# used to train the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Takes a text and yields all its pre-tokens in batches of bounded size.
Splitter = Callable[[str], Iterator[list[str]]]

_CHUNK_SIZE = 1 << 18

# Exclusive upper bounds of the Basic Multilingual Plane (BMP) and of the last plane with letters or numbers.
_BASIC_END, _LETTERS_END = 0x10000, 0x40000
_NON_BMP_PATTERN = re.compile(r"[^\x00-￿]")


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Build a splitter that yields the matches of ``pattern`` in batches."""
    if pattern == SPLIT_PATTERN:
        bmp_regex, full_regex = _compile_split_pattern(
            _BASIC_END
        ), _compile_split_pattern(_LETTERS_END)
    else:
        bmp_regex = full_regex = regex.compile(pattern)

    def split(text: str) -> Iterator[list[str]]:
        compiled = full_regex if _NON_BMP_PATTERN.search(text) else bmp_regex
        if len(text) <= _CHUNK_SIZE and not compiled.groups:
            yield compiled.findall(text)
        else:
            yield from map(
                list,
                batched((match[0] for match in compiled.finditer(text)), _CHUNK_SIZE),
            )

    return split


@cache
def _compile_split_pattern(end: int) -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` for code points below ``end``, using the character classes from ``tokenizers``.

    Python's own tables follow other Unicode versions and would split recently added letters
    differently. BMP-only character classes compile to bitmaps, which also halves the matching time.
    """
    characters = "".join(
        chr(code_point)
        for code_point in range(end)
        if not 0xD800 <= code_point < 0xE000
    )

    def expand_char_class(char_class: str) -> str:
        runs = Split(Regex(f"{char_class}+"), "removed", invert=True).pre_tokenize_str(
            characters
        )
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)

    letter, number, space = map(expand_char_class, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
