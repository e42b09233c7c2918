"""Credential detection and redaction.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of strong
patterns are always reported. Weak matches, such as a user name or forty random characters, are
reported only if a complementary part occurs nearby in the same scope. A secret pairs with an
identifier or an endpoint, and vice versa.

Implemented entirely with DataFrame functions. Linking shuffles only the positions of candidates.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from mailsieve.functions.binding import let
from mailsieve.llm.columns import row_as_struct
from mailsieve.operators.lookup import lookup
from mailsieve.runtime import checkpoint_to_shared_folder

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum number of characters between two parts of the same credential.
MAX_PAIR_DISTANCE = 200

REDACTION = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPart:
    """Detection rule for one format of a credential part.

    Candidates are the leftmost non-overlapping matches of ``pattern`` that also match ``confirm``.
    Every match must contain one of the ``hints``, which act as a substring prefilter on the text.
    """

    kind: str
    role: str
    pattern: str
    hints: Sequence[str] = ("",)
    confirm: str = ""
    weak: bool = False


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_URL_CHAR = r"""[^\s"'<>]"""

CREDENTIAL_PARTS = (
    CredentialPart(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}({_VALUE_CHAR}+)",
        hints=_ASSIGNMENT_OPERATORS,
        confirm=rf"^\w+{_ASSIGNMENT}{_VALUE_CHAR}{{6}}",
    ),
    CredentialPart("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", hints=["AKIA"]),
    CredentialPart("hex", SECRET, r"[0-9a-f]{24,}"),
    CredentialPart(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        hints=["PRIVATE KEY"],
    ),
    CredentialPart(
        "service_token",
        SECRET,
        r"(?<!\w)(gh[pousr]_[A-Za-z0-9]{36,}|[sr]k_live_[A-Za-z0-9]{20,}|xox[abprs]-[A-Za-z0-9-]{20,})",
        hints=["_", "xox"],
    ),
    CredentialPart(
        "url_password",
        SECRET,
        r"(?<=://)[^\s/:@]{1,100}:[^\s/@]{1,200}(?=@)",
        hints=["://"],
    ),
    CredentialPart(
        "bare_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
        confirm=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    CredentialPart(
        "short_password",
        SECRET,
        rf"(?i)(?<![a-z])((pass|passphrase|pwd|pin){_ASSIGNMENT}{_VALUE_CHAR}{{4,}}"
        rf"|passw(or)?d{_ASSIGNMENT}{_VALUE_CHAR}{{3,5}}(?!{_VALUE_CHAR}))",
        hints=_ASSIGNMENT_OPERATORS,
        weak=True,
    ),
    CredentialPart(
        "session_access",
        IDENTIFIER,
        r"(?<!\w)ASIA[A-Z0-9]{16}(?!\w)",
        hints=["ASIA"],
        weak=True,
    ),
    CredentialPart(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(user(_?name)?|login|(client|account|app|key)_?id){_ASSIGNMENT}[\w.@+-]{{3,}}",
        hints=_ASSIGNMENT_OPERATORS,
        weak=True,
    ),
    CredentialPart(
        "url",
        ENDPOINT,
        rf"(?<!\w)[a-z][a-z0-9+]{{1,15}}://{_URL_CHAR}+",
        hints=["://"],
        weak=True,
    ),
    CredentialPart(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(host(name)?|server|endpoint){_ASSIGNMENT}[\w-]+\.[\w.:-]*\w",
        hints=_ASSIGNMENT_OPERATORS,
        weak=True,
    ),
)

# A scope ends at a blank line or a config section header.
_SCOPE_END = CredentialPart(
    "scope_end", "", r"\n[ \t\r]*+(?=\n|\[[\w .-]{1,80}\]\r?\n)"
)

# Results depend only on the text, so duplicate texts share this join key and are linked only once.
_TEXT_KEY = "text_key"


def find_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPart] = CREDENTIAL_PARTS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return ``doc_id`` and credential ``spans`` for every row, including duplicates and rows with null ids.

    A span has ``start`` and exclusive ``end`` in code points, ``kind``, ``role``, and whether it is
    ``linked`` to a complementary part. Spans are sorted by start, then by their order in ``parts``.
    Spans of different kinds may overlap. Null and empty texts have no spans.
    """
    spans = _spans_by_text(
        docs.select("text").filter(_may_contain_secret(parts)), parts, max_distance
    )
    joined = lookup(docs.select("doc_id", _text_key()), spans, [_TEXT_KEY], costly=True)
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPart] = CREDENTIAL_PARTS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return all rows with credential spans in ``text`` replaced by ``REDACTION``, merging overlapping spans.

    Texts without spans, including nulls, are unchanged. Only texts that may contain a secret are
    checkpointed and joined to their spans; the rest bypass the join.
    """
    candidate_docs = checkpoint_to_shared_folder(
        docs.filter(_may_contain_secret(parts))
    )
    spans = _spans_by_text(candidate_docs, parts, max_distance)
    joined = lookup(
        candidate_docs.select(row_as_struct(), _text_key()), spans, [_TEXT_KEY]
    )
    text = when(col("spans").isNull(), col("row.text")).otherwise(
        _redact_spans(col("row.text"), col("spans"))
    )
    redacted = joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    return docs.filter(~_may_contain_secret(parts)).union(redacted)


def _text_key() -> Column:
    return sha2("text", 256).alias(_TEXT_KEY)


def _has_hint(part: CredentialPart) -> Column:
    return reduce(or_, map(col("text").contains, part.hints))


def _may_contain_secret(parts: Sequence[CredentialPart]) -> Column:
    """Return whether ``text`` matches a strong part or a secret. Without either, it cannot produce any spans."""
    prefilter_parts = (part for part in parts if part.role == SECRET or not part.weak)
    has_match = reduce(
        or_,
        (_has_hint(part) & col("text").rlike(part.pattern) for part in prefilter_parts),
        lit(False),
    )
    return col("text").isNotNull() & has_match


def _spans_by_text(
    texts: DataFrame, parts: Sequence[CredentialPart], max_distance: int
) -> DataFrame:
    candidates = checkpoint_to_shared_folder(_candidates(texts, parts))
    linked = _filter_paired_candidates(candidates, max_distance).withColumn(
        "linked", lit(True)
    )
    detections = candidates.join(linked, [_TEXT_KEY, "rank", "start"], "left").filter(
        "linked OR NOT weak"
    )
    span = expr("struct(start, rank, end, kind, role, nvl(linked, false) AS linked)")
    spans = transform(sort_array(collect_list(span)), lambda x: x.dropFields("rank"))
    return checkpoint_to_shared_folder(
        detections.groupBy(_TEXT_KEY).agg(spans.alias("spans"))
    )


def _candidates(texts: DataFrame, parts: Sequence[CredentialPart]) -> DataFrame:
    """Return the candidates in each distinct text, with their offsets and scope index.

    Spark does not return match offsets, so they are computed as running sums of match and gap lengths.
    """
    parts = [*parts, _SCOPE_END]
    matches = texts.select(_text_key(), "text").select(
        _TEXT_KEY,
        inline(
            concat(*(_find_candidates(part, rank) for rank, part in enumerate(parts)))
        ),
    )
    text_window = Window.partitionBy(_TEXT_KEY)
    end_offset = F.sum(col("gap") + col("size")).over(
        Window.partitionBy(_TEXT_KEY, "rank").orderBy("place")
    )
    fields_by_rank = {
        name: lit([getattr(part, name) for part in parts])
        for name in ("kind", "role", "weak")
    }
    is_scope_end = col("rank") == len(parts) - 1
    return (
        matches.distinct()
        .repartition(_TEXT_KEY)
        .withColumn("end", end_offset)
        .withColumn("start", col("end") - col("size"))
        .withColumn("scope", count_if(is_scope_end).over(text_window.orderBy("start")))
        .filter(col("confirmed") & ~is_scope_end)
        .select(_TEXT_KEY, "scope", "start", "end", "rank")
        .withColumns(
            {name: values[col("rank")] for name, values in fields_by_rank.items()}
        )
    )


def _find_candidates(part: CredentialPart, rank: int) -> Column:
    def build_candidate(pair: Column, index: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            index.alias("place"),
            length(pair["gap"]).alias("gap"),
            length(pair["found"]).alias("size"),
            pair["found"].rlike(part.confirm).alias("confirmed"),
        )

    def matches_to_candidates(matches: Column) -> Column:
        pairs = arrays_zip(
            matches.alias("found"), split("text", part.pattern).alias("gap")
        )
        return when(
            size(matches) > 0,
            transform(F.slice(pairs, 1, size(matches)), build_candidate),
        )

    matches = when(_has_hint(part), regexp_extract_all("text", lit(part.pattern), 0))
    return coalesce(let(matches, matches_to_candidates), array())


def _filter_paired_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Keep candidates that have a complementary part nearby, using an interval join within each scope.

    Offsets are bucketed into bins of ``max_distance + 1`` characters, and only parts that share a bin
    are compared. Even a file with a million keys therefore needs only a few comparisons per key.
    """
    bin_size = max_distance + 1
    is_secret = f"role = '{SECRET}'"
    left = candidates.selectExpr(
        "*",
        f"{is_secret} AS side",
        f"explode(sequence(greatest(start - {bin_size}, 0) div {bin_size}, end div {bin_size} + 1)) AS cell",
    )
    right = candidates.selectExpr(
        _TEXT_KEY,
        "scope",
        f"NOT {is_secret} AS side",
        f"explode(sequence(start div {bin_size}, end div {bin_size})) AS cell",
        "start AS other_start",
        "end AS other_end",
    )
    return (
        left.join(right, [_TEXT_KEY, "scope", "side", "cell"])
        .filter(
            expr("greatest(other_start - end, start - other_end)").between(
                0, max_distance
            )
        )
        .select(_TEXT_KEY, "rank", "start")
        .distinct()
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Concatenate the text segments outside the spans, separated by ``REDACTION``.

    With starts and ends sorted independently, no span covers the gap between end n and start n + 1.
    Segments are sliced from UTF-32, whose fixed width allows random access without scanning the text.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], length(text))
    gaps = F.filter(
        arrays_zip(gap_starts.alias("low"), gap_ends.alias("high")),
        lambda gap: gap["low"] <= gap["high"],
    )
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def slice_text(utf32: Column, gap: Column) -> Column:
        code_units = substring(
            utf32,
            (4 * gap["low"] + 1).cast("int"),
            (4 * (gap["high"] - gap["low"])).cast("int"),
        )
        return decode(concat(byte_order_mark, code_units), "UTF-32")

    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    return array_join(
        let(
            utf32_text,
            lambda utf32: transform(gaps, lambda gap: slice_text(utf32, gap)),
        ),
        REDACTION,
    )
