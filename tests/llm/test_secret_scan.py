"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import re
from collections import Counter

from doorstep.llm.queries import secret_spans
from doorstep.llm.secret_scan import CLASSES, AllowList, scan_secrets
from doorstep.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zr2LxV9kTb4WmC8yHd3NfJ6sPg1AeU"
EMPTY_ALLOW_LIST = AllowList(patterns=())


def plain_matches(text):
    text = text or ""
    matches = [
        *[
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        *[("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        *[("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


def recounted_spans(text):
    spans = []
    for char_class in CLASSES:
        hit_mask = [" "] * len(text)
        for start in range(len(text) - char_class.window + 1):
            window = text[start : start + char_class.window]
            probabilities = [
                count / char_class.window for count in Counter(window).values()
            ]
            entropy = -sum(p * math.log2(p) for p in probabilities)
            if (
                set(window) <= set(char_class.alphabet)
                and entropy >= char_class.min_bits - 1e-9
            ):
                hit_mask[start : start + char_class.window] = "x" * char_class.window
        spans += [
            (char_class.kind, *run.span())
            for run in re.finditer("x+", "".join(hit_mask))
        ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(spark, texts, **kwargs):
    results = collect_by_id(scan_secrets(documents(spark, texts), **kwargs))
    return [list(map(tuple, results[doc_id].spans)) for doc_id in range(len(texts))]


def test_pattern_spans_match_reference_scan(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        '\U0001f600é API_KEY\' :  "abcdefghijkl" token=elevenchars Secret=0123456789abcdef0',
        "token=secret: abcdefghijklmnop and toKen=abcdefghijklmnop",
        f"AKIA{'A' * 13} AKIAAKIA{'1' * 16} {'f' * 15} {'f' * 16}",
        f"é {'ab' * 8} " * 20_000,
    ]
    assert scan_spans(spark, texts, classes=()) == list(map(plain_matches, texts))


def test_incremental_entropy_matches_per_window_recomputation(spark):
    rng = random.Random(5)
    alphabets = [char_class.alphabet for char_class in CLASSES] + [
        "a",
        "ab01",
        " é\U0001f600",
    ]

    def make_random_segment():
        return "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60)))

    texts = ["".join(make_random_segment() for _ in range(8)) for _ in range(60)]
    actual = scan_spans(spark, texts, patterns=(), allow_list=EMPTY_ALLOW_LIST)
    assert actual == list(map(recounted_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        char_class.kind for char_class in CLASSES
    }


def test_detects_key_inside_long_low_entropy_run(spark):
    [[(kind, start, end)]] = scan_spans(spark, ["z" * 5000 + RANDOM_KEY + "z" * 5000])
    assert kind == "entropy_base64" and 4990 <= start <= 5000 and 5032 <= end <= 5042


def test_reports_each_secret_once_in_long_list(spark):
    [spans] = scan_spans(spark, [f"{hashlib.md5().hexdigest()} {RANDOM_KEY}\n" * 4000])
    assert Counter(kind for kind, *_ in spans) == {"hex": 4000, "entropy_base64": 4000}


def test_allow_list_suppresses_only_entropy_spans(spark):
    texts = [f"sha256-{RANDOM_KEY}", "TheQuickBrownFoxJumpsOverLazyDog", RANDOM_KEY]
    assert all(scan_spans(spark, texts, allow_list=EMPTY_ALLOW_LIST))
    assert scan_spans(spark, texts) == [[], [], [("entropy_base64", 0, 32)]]
    allow_list = AllowList(values=[RANDOM_KEY])
    assignment_spans = [("assign", 0, 39)]
    assert scan_spans(
        spark, [RANDOM_KEY, f"token: {RANDOM_KEY}"], allow_list=allow_list
    ) == [[], assignment_spans]
    assert scan_spans(spark, [f"token: {RANDOM_KEY}"]) == [assignment_spans]


def test_entropy_distinguishes_random_key_from_human_chosen_password(spark):
    # Both credentials are fake test values.
    texts = [f"password={RANDOM_KEY}", "password=changemepleasechangemeplease1"]
    results = collect_by_id(scan_secrets(documents(spark, texts)))
    assert [(len(results[n].spans), results[n].n_random) for n in (0, 1)] == [
        (1, 1),
        (1, 0),
    ]


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert [row.spans for row in scan_secrets(docs.union(docs)).collect()] == [[]] * 14
    assert scan_spans(spark, []) == []


def test_query_hashes_matches_without_python_udf_or_shuffle(spark, medium_data):
    result_df = secret_spans(spark, medium_data)
    assert not re.search(
        "Python|Arrow|Exchange", result_df._jdf.queryExecution().simpleString()
    )
    rows_by_id = collect_by_id(result_df)
    for doc in read_table(spark, medium_data, "documents").collect():
        matches, row = plain_matches(doc.text), rows_by_id[doc.doc_id]
        serialized_spans = [":".join(map(str, span)) for span in matches]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        kinds = [kind for kind, *_ in matches]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert set(serialized_spans) <= set(row.spans.split(","))
