"""Small test tables that cover edge cases.

All emails, payloads, files and log lines are synthetic, and many are intentionally malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

STOP_WORDS = ["the", "a", "is", "at", "now", "-"]
WORDS = {
    "ham": "meeting notes agenda lunch report draft the is at".split(),
    "spam": "win free prize claim cash now a -".split(),
}

TEXTS = [
    None,
    "",
    " ",
    "\t",
    " \n \r ",
    "word",
    "nan",
    "the a is",
    "Win a FREE prize - claim now",
    "  padded  with  doubled  spaces  ",
    "\tleading tab\x0bvertical\x0cfeed\r\nend\n\n",
    "ends with empty  the",
    "no\u00a0break \u2003em space\u0085next\u2028line",
    "GRÖSSE Ελλάδα Привет 雲箱 🙂 🙂",
    "the, -- 'a' \"quoted\" back\\slash",
    "win free " * 400,
]
LABELS = [
    "ham",
    "spam",
    " ham",
    "spam  ",
    "Ham",
    "spam\t",
    "",
    None,
    "unsure",
    "\u00a0ham",
]


def message(rng: random.Random, label: str, n_words: int = 12) -> str:
    return " ".join(rng.choices(WORDS[label], k=n_words))


def make_envelope(*records: dict) -> str:
    return json.dumps(dict(enumerate(records)))


def email_record(subject, body, label) -> dict:
    return {"feature0": subject, "feature1": body, "feature2": label}


PAYLOADS = [
    None,
    "",
    " \t\x0b\x0c",
    "{}",
    " [ ] ",
    "{\x0b}",
    "null",
    "7",
    '"text"',
    '{"0": {}}',
    '{"0": null}',
    '{"0": ""}',
    '{"0": [1]}',
    '{"0": {"feature2": "ham"}, "1": 5}',
    '{"0": {"feature2": "ham"}, "0": {"feature2": "spam"}}',
    '{"01": {"feature2": "ham"}}',
    '{"-1": {"feature2": "ham"}}',
    '{"1\\n": {"feature2": "ham"}}',
    '{"1234567890": {"feature2": "ham"}}',
    '{"999999999": {"feature2": "ham"}, "\\u0031": {"feature2": " spam "}}',
    '{0: {"feature2": "ham"}}',
    '{"0": {5: "ham"}}',
    "{'0': {'feature2': 'ham'}}",
    '{"0": {"feature2": "ham"},}',
    '{"0": {"feature2": "ham"}',
    '{"0": {"feature2": "ham"}, "1": {"feature0": "cut \\"of',
    '{"0": {"feature2": "ham"}} trailing',
    '{"0": {"feature2": "ham"}}{"0": {"feature2": "ham"}}',
    '{"0": {"feature2": "ham"}},{"end":{}}',
    '{"0": {"feature2": "ham"}}]',
    '{"0": {"feature2": "ham"}}\x0c',
    '[{"0": {"feature2": "ham"}}]',
    '{"0": {"feature0": Infinity, "feature2": "ham"}}',
    '{"0": {"feature0": 01, "feature2": "ham"}}',
    '{"0": {"feature0": 1., "feature2": "ham"}}',
    '{"0": {"feature0": "bad \\x escape", "feature2": "ham"}}',
    ' \r\n{"10": {"feature2": "ham", "feature1": " raw\ttab\nline ", "feature0": NaN}, "9": {"feature2": "Ham"}}\n',
    '{"0": {"feature0": 1.50, "feature1": -2E+3, "feature2": "spam"}, "1": {"feature0": true, "feature2": "ham"}}',
    '{"0": {"feature0": [1, 2.50, "a |b|", NaN, null], "feature1": {"k|": {"x": ""}}, "feature2": "ham"}}',
    '{"0": {"feature0": "NaN", "feature1": "\\"NaN\\": NaN, |", "feature2": "ham"}, "1": {"feature0": "12|", "": ""}}',
    '{"0": {"feature2": "spam", "feature1": "first", "feature1": "\\u00e9 \\ud83d\\ude42 \\\\", "feature2": "ham"}}',
    '{"0": {"feature0": null, "feature1": "", "feature2": NaN}, "1": {"feature2": ["ham"]}}',
    '["one\\n", "", "\\n", "two\\n\\n", "raw\ttab", "one\\n", "cr\\r\\n"]',
    '["one", 2]',
    '["one", null]',
    '["one", ["two"]]',
    '["one", "cut',
    '["one"] x',
    '["one",]',
    '["bad \\q"]',
    make_envelope(
        {f"feature{i}": i for i in reversed(range(12))} | {"label": 3},
        {"label": 0, "feature0": -(2**31)},
    ),
    make_envelope(
        {"feature0": 1, "feature2": 2, "label": 1},
        {"feature1": 1, "label": 1},
        {"label": 1},
        {"feature0": 1},
    ),
    make_envelope(
        {"feature0": "1", "label": 1},
        {"feature0": 1.0, "label": 1},
        {"feature0": None, "label": 1},
    ),
    make_envelope(
        {"feature0": 2**31, "label": 1},
        {"feature0": 1, "label": 2**31},
        {"feature0": 1, "label": "1"},
    ),
    make_envelope(
        {"feature00": 1, "label": 1},
        {"feature0": 1, "other": 2, "label": 1},
        {"feature0": 1, "label": True},
    ),
    make_envelope(
        {"img": [[[1, 2], [3]], [], [[], [-4]]], "label": 2, "note": "kept"},
        {"img": [], "label": 0},
    ),
    make_envelope(
        {"img": [[1]], "label": 1},
        {"img": [[[[1]]]], "label": 1},
        {"img": [[[None]]], "label": 1},
    ),
    make_envelope(
        {"img": "[[[1]]]", "label": 1},
        {"img": [[[1.5]]], "label": 1},
        {"img": [[[2**31]]], "label": 1},
    ),
    make_envelope(
        {"img": None, "feature0": 1, "label": 1},
        {"img": [[["1"]]], "label": 1},
        {"img": [[[1]]]},
    ),
    '{"0": {"feature0": "x", "feature1": 2, "feature0": 7, "l\\u0061bel": 4}}',
]

CSV_FILES = [
    ("spam", "train", None),
    ("spam", "train", ""),
    ("spam", "train", "subject,message,label"),
    (
        "spam",
        "train",
        '\ufeff"sub,ject",message,label\r\n"a, b","line\r\n\r\nbreak ""q"" \\",spam\r\n\r\n x ,,ham',
    ),
    (
        "spam",
        "train",
        '\n\ns,m,l\nNA,"NA",""\ntoo,few\none,too,many,cells\n \n,,\n""\n"""",na, NA\n',
    ),
    ("spam", "train", "s,m,l\nsame,row,ham\nsame,row,ham\n"),
    ("spam", "test", 'two,columns\n1,"[2]"\n'),
    ("spam", "test", "a,b,c,d\n007,é🙂,spam,extra\n"),
    ("spam", None, "s,m,l\nno,split,ham\n"),
    ("spam", "", "s,m,l\nempty,split,ham\n"),
    (
        "spam",
        "train",
        "s,m,l\n"
        + "".join(
            f'win {n},"free prize\n{n}",{("ham", "spam")[n % 2]}\n' for n in range(192)
        ),
    ),
    ("spam", "train", 's,m,l\nlong,"' + 'a ""b"", c\n' * 20_000 + '",ham\n'),
    (
        "crime",
        "train",
        "i,d,e,gap,none,long\n1,+07.,1e5,1,,1234567890123456789\n-20,-.50,-00.0E-2,NA,NA,1\n",
    ),
    ("crime", "test", "i,d,e,gap,none,long\n3,2024-01-01, 1,2,,2\n"),
    ("moods", "valid", "one\nx\n\ny\n"),
]

TEXT_FILES = [
    None,
    "",
    "\n",
    "one",
    "a\r\nb\rc\n\n\r\r\nd",
    ' "q" \\ \t\x0b\x0c\u0085\u2028🙂\n',
]
TEXT_FILES += ["x\n" * 199, "y\r" * 98]

LOG_PATHS = [
    "1k/mNB.csv",
    "10K/BNB.CSV",
    "10k/SGD.csv",
    "sgd/SGD_10K.csv",
    "tuning/SGD_10k_allpha0.50.csv",
    "tuning/mNB_10k_alpha.5.csv",
    "tuning/bNB_10k_alpha2.csv",
    "5k/mNB_15k.csv",
    "5k/mNB_alpha0.5.csv",
    "2k/bNB.csv",
    "KMC.csv",
    "1k/mNB.csv.bak",
    "console.txt",
]
LOG_LINES = [
    None,
    "",
    " \t",
    "Score,Accuracy,Precision,Recall,F1 Score",
    "0.1,0.2,0.3,0.4",
    "0.1,0.2,0.3,0.4,",
    "0.1,0.2,0.3,0.4,0.5,0.6",
    "0.1, 0.2,0.3,0.4,0.5",
    "0.1,inf,0.3,0.4,0.5",
    "0.1,1e999,0.3,0.4,0.5",
    "0.1,1d,0.3,0.4,0.5",
    " -1.5e-1,.5,1.,+0,NaN\r",
    "nan,NAN,nan,nAn,nan",
    "0.5,0.5,0.5,0.5,0.5",
    "0.5,0.5,0.5,0.5,0.5",
]


def emails(rng: random.Random) -> list[tuple]:
    contents = [
        (text, rng.choice(TEXTS), label)
        for text in TEXTS
        for label in rng.sample(LABELS, 3)
    ]
    contents += [
        (rng.choice(TEXTS), text, label) for text in TEXTS for label in ("ham", "spam")
    ]
    contents += [
        (message(rng, label, 4), message(rng, label), label)
        for label in ["ham", "spam"] * 150
    ]
    ids = [*rng.sample(range(-3000, 3000), len(contents) - 3), 2**62, -(2**62), 2**40]
    splits = ["train"] * 12 + ["test"] * 4 + ["Train"]
    rows = [
        (n, rng.choice([-1, 0, 3, 2**33]), rng.choice(splits), *content)
        for n, content in zip(ids, contents)
    ]
    # The first batch has only a held-out row, the second has a single class, and the last has no bigrams.
    return [
        *rows,
        (3003, -7, "test", "win free", "", "spam"),
        (3000, -5, "train", "x", "lunch notes", "ham"),
        (3002, 2**34, "train", None, "", "ham"),
    ]


def envelopes(rng: random.Random) -> list[tuple]:
    payloads = [(rng.choice([0, 2, 5]), payload) for payload in PAYLOADS]
    payloads += [
        (
            2,
            make_envelope(
                email_record(text, text, "ham"), email_record(text, text, "spam")
            ),
        )
        for text in TEXTS
    ]
    for batch_id in [0, 2, 5] * 8:
        labels = rng.choices(["ham", "spam"], k=6)
        records = [
            email_record(message(rng, label, 4), message(rng, label), label)
            for label in labels
        ]
        payloads.append((batch_id, make_envelope(*records)))
    # Add a batch with no records, one with no emails, and one with a single email that has no bigrams.
    payloads += [
        (3, "{}"),
        (4, make_envelope({"feature0": 1})),
        (9, make_envelope(email_record("x", None, "ham"))),
    ]
    rows = [
        (
            envelope_id,
            batch_id,
            START_TIME + timedelta(seconds=rng.uniform(0, 6)),
            payload,
        )
        for envelope_id, (batch_id, payload) in enumerate(payloads)
    ]
    return _with_duplicates(rng, rows)


def feature_rows(rng: random.Random) -> list[tuple]:
    def sample_features(label: float) -> list[float]:
        return [
            min(
                1.0,
                max(0.0, rng.gauss(0.3 + 0.4 * (label if dim % 3 else 1 - label), 0.3)),
            )
            for dim in range(10)
        ]

    valid = sample_features(0)
    invalid = [
        None,
        [],
        valid[:9],
        [*valid, 0.5],
        *([*valid[:9], last] for last in (None, NAN, INF, -0.01, 1.01)),
    ]
    contents = [(label, sample_features(label)) for label in [0.0, 1.0] * 150]
    contents += [
        (1.0, features)
        for features in [*invalid, [0.0] * 10, [0.5] * 10, [1.0] * 10] * 2
    ]
    contents += [
        (label, sample_features(1)) for label in (None, 2.0, 0.5, NAN, -1.0) * 2
    ]
    ids = [*rng.sample(range(-3000, 3000), len(contents) - 2), 2**62, -(2**62)]
    rows = [
        (row_id, rng.choice([0, 1, 4, 2**35]), *content)
        for row_id, content in zip(ids, contents)
    ]
    # The first batch has only a held-out row, the second has a single training row, and another has no valid rows.
    return _with_duplicates(
        rng,
        [
            *rows,
            (3003, -7, 1.0, sample_features(1)),
            (3000, -5, 1.0, sample_features(1)),
            (3002, 2, 0.0, None),
        ],
    )


def metric_logs(rng: random.Random) -> list[tuple]:
    def random_log_line() -> str:
        return ",".join(rng.choice([str(rng.random())] * 4 + ["nan"]) for _ in range(5))

    logs = {
        (1, path): [random_log_line(), *LOG_LINES, random_log_line()]
        for path in LOG_PATHS
    }
    logs |= {
        (2, "1k/mNB.csv"): ["0,1,1,1,0.5"],
        (2, "1k/bNB.csv"): ["0,0,1,1,0.4999999999"],
    }
    logs |= {(3, "KMC.csv"): ["nan," * 4 + "nan"]}
    batch_lines = ["1, 0.5 ,0.9\r", "", "2", "3,nan", "4,1e999", "5,x", "6,.25"]
    logs |= {
        (1, "clusters/kmeans.csv"): [None, " ", "n, acc\t,acc\r", *batch_lines],
        (2, "clusters/kmeans.csv"): ["n,spread", "1,0.5"],
        (3, "clusters/kmeans.csv"): ["acc"],
        (9, "clusters/kmeans.csv"): ["acc", "0.75"],
    }
    rows = [
        (*run_key, line_no, START_TIME + timedelta(hours=rng.uniform(0, 48)), text)
        for run_key, lines in logs.items()
        for line_no, text in zip(
            sorted(rng.sample(range(-5, 2**31 - 1), len(lines))), lines
        )
    ]
    return _with_duplicates(rng, rows)


def centroid_files(rng: random.Random) -> list[tuple]:
    def random_coords(count: int = 20, sep: str = " ") -> str:
        return sep.join(f"{rng.uniform(-1, 1):.6e}" for _ in range(count))

    malformed = [None, "", random_coords(19), random_coords(40), random_coords(sep=",")]
    malformed += [f"{random_coords(19)} {last}" for last in ("nan", "1e999", "1d")]
    files = [
        (1, "1", random_coords()),
        (1, "2", random_coords(sep="\r\n")),
        (1, "02", f"\t{random_coords(sep=' \t')}\n"),
    ]
    files += [(1, "1", content) for content in malformed]
    files += [
        (1, "5000000000", random_coords()),
        (2, "3", random_coords()),
        (2, "7", random_coords()),
        (4, "4", random_coords()),
    ]
    rows = [
        (experiment, f"clusters/batch{batch}_kmeans.txt", content)
        for experiment, batch, content in files
    ]
    unmatched_paths = (
        "clusters/batch1_kmeans.txt.bak",
        "clusters/batch_kmeans.txt",
        "batch1_kmeans.txt",
    )
    rows += [(1, path, random_coords()) for path in unmatched_paths]
    return [(snapshot_id, *row) for snapshot_id, row in enumerate(rows)]


def saved_models(rng: random.Random) -> list[tuple]:
    def random_matrix(
        n_rows: int, low: float, high: float, last: float | None = 0.0
    ) -> list[list[float]]:
        return [
            [*(rng.uniform(low, high) for _ in range(9)), last] for _ in range(n_rows)
        ]

    valid = [
        ("sgd", None, [[0.0] * 10], 0.0),
        ("sgd", None, random_matrix(1, -1, 1), -0.25),
        ("bnb", [20, 30], random_matrix(2, 0, 20, last=20.0), None),
        ("mnb", [20, 30], random_matrix(2, 0, 20), None),
        ("kmc", [20, 30], random_matrix(2, 0, 1, last=-0.5), None),
    ]
    invalid = [
        ("sgd", None, random_matrix(1, -1, 1), intercept) for intercept in (None, NAN)
    ]
    invalid += [("bnb", [20, 30], random_matrix(2, 0, 20, last=25.0), None)]
    invalid += [("mnb", [20, 30], random_matrix(2, 0, 20, last=-1.0), None)]
    for learner, counts, params, intercept in valid[1:]:
        invalid_params = [
            None,
            [],
            [None] * len(params),
            params * 2,
            [row[:9] for row in params],
        ]
        invalid_params += [
            random_matrix(len(params), 0, 1, last) for last in (None, NAN, INF)
        ]
        invalid += [(learner, counts, matrix, intercept) for matrix in invalid_params]
        invalid += [
            (learner, invalid_counts, params, None)
            for invalid_counts in (None, [20], [20, 0], [20, None], [20, 30, 40])
        ]
    return [
        (model_id, *model)
        for model_id, model in enumerate([*valid, *invalid, ("SGD", *valid[1][1:])])
    ]


def bigram_vectors(rng: random.Random) -> list[tuple]:
    def random_vector() -> list[float]:
        return [*(rng.randrange(-900, 900) / 1024 for _ in range(4)), 0.0]

    bigrams = sorted(
        {f"{a} {b}" for words in WORDS.values() for a in words for b in words}
        | {"padded ", " with"}
    )
    rows = [
        (field, bigram, random_vector())
        for field in ("subject", "message")
        for bigram in bigrams
        if rng.random() < 0.7
    ]
    invalid = {
        "leading tab": [],
        "tab vertical": [1.0] * 6,
        "vertical feed": [NAN] * 5,
        " leading": [None] * 5,
    }
    return [
        *rows,
        *(("message", *entry) for entry in invalid.items()),
        ("body", "win free", random_vector()),
    ]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    files = [*CSV_FILES, *(("text", None, content) for content in TEXT_FILES)]
    flat_images = [
        ("a", None, 1),
        ("a", [], 1),
        ("a", [1, 2, 3], None),
        ("a", [4, 5], 1),
        ("a", [6, None, 8, 9], 2),
    ]
    flat_images += [
        ("b", [], 0),
        *(("c", list(range(n, n + 12)), n % 10) for n in range(199)),
    ]
    nested_images = [
        ("a", None, 1),
        ("a", [[[1]]], None),
        ("a", [], 0),
        ("a", [None, [None, [], [1, None]]], 3),
    ]
    nested_images += [("b", [[[n, 0], [1, 2]]], n % 10) for n in range(198)]
    embeddings = [[0.25, *(rng.uniform(-3, 3) for _ in range(63))] for _ in range(5)]
    embeddings += [
        None,
        [],
        [9.0] * 63,
        [9.0] * 65,
        *([9.0] * 63 + [last] for last in (None, NAN, -INF)),
    ]
    return {
        "emails": emails(rng),
        "envelopes": envelopes(rng),
        "dataset_files": [(n * 5000 - 9000, *file) for n, file in enumerate(files)],
        "feature_rows": feature_rows(rng),
        "metric_logs": metric_logs(rng),
        "centroid_files": centroid_files(rng),
        "flat_images": [(n**3 - 50, *image) for n, image in enumerate(flat_images)],
        "nested_images": [(n * 7, *image) for n, image in enumerate(nested_images)],
        "embeddings": list(enumerate(embeddings)),
        "stop_words": [(word,) for word in STOP_WORDS],
        "bigram_vectors": bigram_vectors(rng),
        "saved_models": saved_models(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = [*rows, *rng.choices(rows, k=len(rows) // 4)]
    return rng.sample(all_rows, len(all_rows))
