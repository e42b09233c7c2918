"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

from mailsieve.llm import queries
from mailsieve.llm.secrets import (
    CREDENTIAL_PARTS,
    MAX_PAIR_DISTANCE,
    SECRET,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    uses_python_workers,
    sample_rows,
    table,
    write_corpus,
)
from tests.support.compare import assert_same_rows

ACCESS = "AKIA" + "MADEUP01" * 2
BARE_KEY = "madeUp/Key0123456789" * 2
HEX = "0123456789abcdef" * 2

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(2)
    fragments = [
        ACCESS,
        ACCESS[:19],
        BARE_KEY,
        HEX,
        HEX[:23],
        "token=",
        "PassWord' : \"",
        "apiKey",
        "=",
        "abcde",
        "x",
    ]
    fragments += [
        "user: ann",
        "pwd=1234",
        "https://db.test/a",
        "😀é",
        "to\u212aen=",
        " ",
        " ",
        "\n",
        "\n\n",
        " " * 150,
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_base_rule_spans_match_python_regex(spark, sample_dir, tmp_path):
    rows = [
        *sample_rows(sample_dir),
        *edge_case_rows(),
        *enumerate(generate_fuzz_texts(300), start=-300),
    ]
    rows += [
        (None, ACCESS),
        (-400, HEX),
        (-400, HEX),
        (-401, f"😀 {ACCESS} token={HEX}\n" * 5000),
    ]
    expected = []
    for doc_id, text in rows:
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                BASE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        digest = hashlib.sha256(
            ",".join(span for *_, span in sorted(spans)).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[1] == rule_index for span in spans)
                    for rule_index in range(3)
                ),
                digest,
            )
        )

    report_df = queries.secret_report(
        spark, write_corpus(tmp_path, documents=table(rows))
    )

    assert not uses_python_workers(report_df)
    assert_same_rows(report_df.drop("spans"), expected)


def test_weak_credential_parts_require_nearby_counterpart(spark):
    cases = {
        BARE_KEY: [],
        "user=ann at https://db.test/x": [],
        f"{BARE_KEY} pwd=1234": [],
        f"{ACCESS}\n{BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS}{' ' * MAX_PAIR_DISTANCE}{BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS}{' ' * (MAX_PAIR_DISTANCE + 1)}{BARE_KEY}": ["access"],
        f"{ACCESS}\r\n\r\n{BARE_KEY}": ["access"],
        "[one]\nuser=ann\n[two]\npwd=1234\n": [],
        "db_host=db.test:5432 db_user=ann db_pass=1234": [
            "host",
            "account",
            "short_password",
        ],
        f"https://code.test/commit/{HEX}": ["hex"],
        "postgres://ann:madeup@db.test/x": ["url_password"],
        "-----BEGIN RSA PRIVATE KEY-----\nmade+up\n\n==\n-----END RSA PRIVATE KEY-----": [
            "private_key"
        ],
        "ghp_" + "madeUp" * 6: ["service_token"],
    }
    findings = sorted(find_secrets(documents(spark, list(enumerate(cases)))).collect())
    assert (
        dict(zip(cases, ([span.kind for span in row.spans] for row in findings)))
        == cases
    )


def test_credential_links_match_brute_force(spark, nothing_fits_in_a_broadcast):
    def find_expected_spans(text: str) -> list[tuple]:
        matches = [
            (m, p)
            for p in CREDENTIAL_PARTS
            for m in re.finditer(p.pattern, text, re.ASCII)
            if re.search(p.confirm, m[0])
        ]

        def is_linked(match: re.Match, role: str) -> bool:
            for other, part in matches:
                first, second = sorted((match.span(), other.span()))
                is_near = 0 <= second[0] - first[
                    1
                ] <= MAX_PAIR_DISTANCE and not re.search(
                    r"\n *\n", text[first[0] : second[0]]
                )
                if is_near and (role == SECRET) != (part.role == SECRET):
                    return True
            return False

        candidates = [
            (m, part, is_linked(m, part.role))
            for m, part in sorted(matches, key=lambda entry: entry[0].start())
        ]
        return [
            (*m.span(), part.kind, part.role, linked)
            for m, part, linked in candidates
            if linked or not part.weak
        ]

    rows = list(enumerate(generate_fuzz_texts(400)))
    assert_same_rows(
        find_secrets(documents(spark, rows)),
        [(doc_id, find_expected_spans(text)) for doc_id, text in rows],
    )


def test_redaction_replaces_only_secret_spans(spark):
    cases = [
        (1, f"\ufeff😀 token = '{HEX}' é\ufeff", "\ufeff😀 [REDACTED]' é\ufeff"),
        (2, f"{ACCESS} {BARE_KEY}", "[REDACTED] [REDACTED]"),
        (3, f"{BARE_KEY} password=abc", f"{BARE_KEY} password=abc"),
        (4, f"é {HEX}" * 20_000, "é [REDACTED]" * 20_000),
        *[(None, f"a {ACCESS}{HEX}!", "a [REDACTED]!")] * 2,
        *((doc_id, text, text) for doc_id, text in edge_case_rows()),
    ]
    redacted_df = redact_secrets(documents(spark, [case[:2] for case in cases]))
    assert redacted_df.columns == table([]).column_names and not uses_python_workers(
        redacted_df
    )
    assert_same_rows(redacted_df, documents(spark, [case[::2] for case in cases]))
