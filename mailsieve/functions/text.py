"""Text cleaning, line splitting, tokenisation and bigram extraction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    transform,
    trim,
    when,
)

from mailsieve.functions.binding import let

# Token delimiters. Non-breaking and other Unicode spaces are treated as ordinary text.
WHITE_SPACE = " \t\n\x0b\f\r"

# Placeholder for a missing subject, message or label.
MISSING_TEXT = "nan"


def fill_missing(text: Column | str, missing_text: str = MISSING_TEXT) -> Column:
    """Replace null with ``missing_text``."""
    return coalesce(text, lit(missing_text))


def clean_text(text: Column | str, missing_text: str = MISSING_TEXT) -> Column:
    """Fill nulls and trim leading and trailing spaces. Tabs, line endings and case are preserved."""
    return trim(fill_missing(text, missing_text))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return trim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~coalesce(text, lit("")).rlike(r"\S")


def lines(content: Column | str, keep_ends: bool = False) -> Column:
    """Split file content into lines on LF, CRLF or CR. With ``keep_ends``, line endings are kept as LF."""
    normalised = regexp_replace(coalesce(content, lit("")), r"\r\n?", "\n")
    return regexp_extract_all(
        normalised, lit(r"(?!\z)([^\n]*+)\n?"), 0 if keep_ends else 1
    )


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase tokens on each whitespace character.

    Leading and interior empty tokens are kept and trailing ones dropped, matching Spark ML's ``Tokenizer``.
    """

    def tokenise(trimmed: Column) -> Column:
        is_whitespace_only = (trimmed != "") & is_blank(trimmed)
        return when(is_whitespace_only, array()).otherwise(_split(trimmed))

    return let(clean_text(text), tokenise)


def without_stop_words(words: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove stop words, preserving token order and duplicates.

    The list is sent as one SQL expression to avoid a JVM call per word. Hex encoding avoids escaping.
    """
    in_list = ", ".join(f"string(X'{word.encode().hex()}')" for word in stop_words)
    return call_function(
        "filter",
        words,
        expr(f"token -> token NOT IN ({in_list})" if in_list else "token -> true"),
    )


def build_bigrams(words: Column) -> Column:
    """Join each pair of adjacent tokens with a space. Return an empty array for fewer than two tokens."""

    def join_adjacent(token_array: Column) -> Column:
        next_tokens = F.slice(token_array, 2, size(token_array))
        return transform(
            next_tokens,
            lambda token, index: concat(token_array[index], lit(" "), token),
        )

    return let(words, join_adjacent)


def bigrams(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Extract bigrams from raw text after stop-word removal. The result is never null."""
    return build_bigrams(without_stop_words(_split(clean_text(text)), stop_words))


def _split(text: Column) -> Column:
    return split(lower(rtrim(text, lit(WHITE_SPACE))), r"\s")
