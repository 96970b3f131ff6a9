"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import base64
import hashlib
import re
import string
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, create_docs_df
from wherewhen.llm.queries import secret_scanner, secret_spans
from wherewhen.llm.secret_scan import find_secrets, redact_secrets

FAKE_API_KEY = "q7Xv2LmZ9pTb4RwK8sNd3FhY6cJg"


def collect_secrets(spark, texts):
    rows = sorted(
        find_secrets(
            create_docs_df(spark, enumerate(texts)), secret_scanner()
        ).collect()
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def spans_by_plain_patterns(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(), 0, "assign")
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    spans += [
        (*match.span(), 1, "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        (*match.span(), 2, "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, _, kind in sorted(spans, key=lambda span: span[::2])
    ]


def reference_token_count(value, ranks):
    """Count BPE tokens in each run of letters or digits, always applying the lowest-ranked merge first."""
    total = 0
    for run in re.findall(rb" ?[A-Za-z]+|[0-9]+", value.encode()):
        parts = [bytes([byte]) for byte in run]
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        total += len(parts)
    return total


def reference_is_random(value, ranks):
    parts = re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+", value)
    words = [part.lower() for part in parts if part.isalpha()]
    num_splits = sum(
        min(reference_token_count(prefix + word, ranks) for prefix in ("", " ")) - 1
        for word in words
    )
    is_identifier = (
        len(value) >= 4 * len(parts) and len("".join(words)) >= 4 * num_splits
    )
    return (
        len(value) >= 20
        and len(value) / reference_token_count(value, ranks) < 1.9
        and not is_identifier
    )


def test_random_string_detection_matches_reference(spark):
    lines = map(str.split, Path(secret_scanner().vocabulary).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    rng = Random(3)
    fragments = [
        "Stream",
        "reader",
        "Window",
        "x",
        "Zq",
        "wkj",
        "7",
        "2048",
        "VZ",
        "qzxv",
    ]
    values = ["".join(rng.choices(fragments, k=rng.randint(3, 14))) for _ in range(600)]
    expected = [
        ("random", value) for value in values if reference_is_random(value, ranks)
    ]
    assert (
        collect_secrets(spark, [" é ".join(values)]) == [expected]
        and 50 < len(expected) < 400
    )


def test_secret_patterns_and_minimum_lengths(spark):
    cases = {
        "\U0001f600 é \"API_KEY\" : 'abcdefghijkl'": [("assign", "abcdefghijkl")],
        "password=abcdefghijk and ſecret=abcdefghijklm": [],
        "token=secret: abcdefghijklmnop": [],
        "token:\tabcdefghijklmnop": [],
        "AKIAEXAMPLEEXAMPL AKIAEXAMPLEEXAMPLE": [("access", "AKIAEXAMPLEEXAMPLE")],
        "0123456789abcde 0123456789abcdef": [("hex", "0123456789abcdef")],
        "passwd=0123456789abcdef.": [
            ("assign", "0123456789abcdef."),
            ("hex", "0123456789abcdef"),
        ],
    }
    assert collect_secrets(spark, cases) == list(cases.values())


def test_detects_random_alphanumeric_and_base64_keys(spark):
    rng = Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 80)))
        for _ in range(300)
    ]
    detected = collect_secrets(spark, [f"Use « {key} » to sign in." for key in keys])
    assert sum(spans == [("random", key)] for spans, key in zip(detected, keys)) >= 294


def test_detects_single_case_keys(spark):
    rng = Random(3)
    for alphabet in (
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ):
        keys = [
            "".join(rng.choices(alphabet, k=length)) for length in (20, 32, 40) * 100
        ]
        detected = collect_secrets(
            spark, [f"Use « {key} » to sign in." for key in keys]
        )
        assert (
            sum(spans == [("random", key)] for spans, key in zip(detected, keys)) >= 297
        )


def test_detects_keys_inside_url_path_or_after_prefix(spark):
    templates = [
        "https://example.com/services/notifications/incoming/{}/messages",
        "é billing_service_production_key_{}",
    ]
    rng = Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(200)
    ]
    for template in templates:
        detected = collect_secrets(spark, map(template.format, keys))
        assert all(
            len(spans) == 1 and key in spans[0][1] for spans, key in zip(detected, keys)
        )
    non_secrets = ["AbstractSingletonProxyFactoryBean", "01ARZ3NDEKTSV4RRFFQ69G5FAV"]
    assert (
        collect_secrets(
            spark,
            [template.format(name) for template in templates for name in non_secrets],
        )
        == [[]] * 4
    )


def test_ignores_digests_identifiers_and_words(spark):
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        f"commit/{hashlib.sha1(b'x').hexdigest().upper()}",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "123e4567-e89b-12d3-a456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean getElementsByTagNameNS2 MAX_PARTITION_BYTES_V2 is_it_ok_to_go_on_or_not",
        "/usr/local/lib/python3/site-packages/x86_64-linux-gnu",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "-" * 80,
    ]
    assert collect_secrets(spark, non_secrets) == [[]] * len(non_secrets)


def test_random_string_inside_assignment_is_reported_once(spark):
    assert collect_secrets(spark, [f"secret = {FAKE_API_KEY} or {FAKE_API_KEY}"]) == [
        [("assign", FAKE_API_KEY), ("random", FAKE_API_KEY)]
    ]


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    docs = create_docs_df(
        spark,
        [
            (1, f'é token = "{"ab12" * 10}" and {FAKE_API_KEY}.'),
            (2, "plain"),
            (3, None),
        ],
    )
    redacted_df = redact_secrets(docs, secret_scanner())
    expected_text = 'é token = "[SECRET]" and [SECRET].'
    assert [(row.text, row.n_chars) for row in sorted(redacted_df.collect())] == [
        (expected_text, 34),
        ("plain", 5),
        (None, None),
    ]
    assert (
        find_secrets(redacted_df, secret_scanner())
        .filter("size(secrets) > 0")
        .isEmpty()
    )


def test_detects_secret_at_end_of_very_long_text(spark):
    assert collect_secrets(spark, ["ü " * 1_500_000 + FAKE_API_KEY]) == [
        [("random", FAKE_API_KEY)]
    ]


def test_edge_case_rows_and_empty_input_pass_through_unchanged(odd_docs, no_docs):
    assert [
        row.secrets for row in find_secrets(odd_docs, secret_scanner()).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert normalize_rows(
        redact_secrets(odd_docs, secret_scanner()).collect()
    ) == normalize_rows(odd_docs.collect())
    assert redact_secrets(no_docs, secret_scanner()).collect() == []


def test_sample_documents_match_reference_regexes(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    rows = secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 0
    for row in rows:
        spans = spans_by_plain_patterns(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == spans


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        "\U0001f600 é \"API_KEY\" : 'abcdefghijkl'": "assign:5:29",
        "passwd=0123456789abcdef.": "assign:0:24,hex:7:23",
        "0123456789abcdefapikey=abcdefghijkl": "hex:0:17,assign:16:35",
        "token=secret: abcdefghijklmnop": "",
        None: "",
    }
    create_docs_df(spark, enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in cases.values()
    ]


def test_fuzzed_secret_fragments_match_reference_regexes(spark, tmp_path):
    fragments = [
        "Token",
        "passwd",
        "api_KEY",
        "ſecret",
        "AKIA",
        "EXAMPL7" * 2,
        "deadbeef",
        *"==:  \"'\t\n\0é\U0001f600./",
    ]
    rng = Random(4)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(5_000)
    ]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert all(sum(counts) > 50 for counts in zip(*(row[1:4] for row in rows)))
    for row, spans in zip(rows, map(spans_by_plain_patterns, texts), strict=True):
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
