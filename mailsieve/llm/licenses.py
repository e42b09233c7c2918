"""Detect licences and rights notices with prioritised regex rules.

Texts are normalised to words, so case, punctuation, comment markers and line breaks are ignored.
A rule's regex runs only if the text contains one of its keywords, so most texts skip regex matching
entirely. Overlapping detections are then resolved by priority and containment. No shuffle is needed.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from mailsieve.llm.columns import map_texts
from mailsieve.llm.license_rules import RULES, LicenseRule

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_BYTES = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()

_SCAN_SCHEMA = (
    "struct<n_words: bigint, detections: array<struct<"
    "first_word: bigint, end_word: bigint, label: string, pattern: string, confidence: double, suppressed: boolean>>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``detections`` for every row, including duplicates and null ids.

    Each detection has a zero-based ``first_word``, an exclusive ``end_word``, and its rule's ``label``,
    ``pattern`` and ``confidence``. It is ``suppressed`` if it overlaps an unsuppressed detection of
    higher priority, or is contained in one of equal priority; ties go to the earlier rule.
    Detections are sorted by position. Null and empty texts have no words and no detections.
    """

    def make_batch_scanner():
        scanner = _LicenseScanner(rules)
        return lambda texts: [scanner.scan(text) for text in texts]

    return docs.select(
        "doc_id", map_texts("text", make_batch_scanner, _SCAN_SCHEMA).alias("scan")
    ).select("doc_id", "scan.*")


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._expressions = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gated[keyword].append(rule_idx)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_WORD_BYTES).split()
        candidate_rules = {
            rule_idx
            for keyword in self._keywords.intersection(words)
            for rule_idx in self._gated[keyword]
        }
        normalised = b" ".join([b"", *words, b""]) if candidate_rules else b""
        matches = [
            (start, end, rule_idx)
            for rule_idx in candidate_rules
            for start, end in _find_word_spans(self._expressions[rule_idx], normalised)
        ]
        return len(words), sorted(self._resolved(matches))

    def _resolved(self, matches: list[tuple[int, int, int]]) -> Iterator[tuple]:
        """Resolve overlaps greedily by descending priority, then length. Only unsuppressed matches suppress others."""
        priority_at, end_at = {}, {}
        for start, end, rule_idx in sorted(
            matches, key=lambda x: (-self._rules[x[2]].priority, x[0] - x[1], x[2])
        ):
            rule, positions = self._rules[rule_idx], range(start, end)
            suppressed = end_at.get(start, 0) >= end or any(
                priority_at.get(pos, 0) > rule.priority for pos in positions
            )
            if not suppressed:
                for pos in positions:
                    priority_at[pos], end_at[pos] = rule.priority, max(
                        end_at.get(pos, 0), end
                    )
            yield start, end, rule.label, rule.pattern, rule.priority / 100, suppressed


def _find_word_spans(pattern: re.Pattern, text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end word index of each match. Every word must be preceded by a single space."""
    word_idx, byte_offset = 0, 0
    for match in pattern.finditer(text):
        word_idx += text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield word_idx, word_idx + match[0].count(b" ")
