"""Tests for secret detection and redaction. All credentials here are synthetic."""

import math
import re
import string
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from starload.llm.secret_scan import find_secrets, peak_entropy
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def known_forms(text: str) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(
            [
                ("assign", f"(?ia){ASSIGNMENT_PATTERN}", 2, 12),
                ("access", "AKIA[A-Z0-9]+", 0, 18),
                ("hex", "[0-9a-f]+", 0, 16),
            ]
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_texts(spark, texts) -> list:
    return (
        find_secrets(with_conflicting_columns(table(spark, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


def test_rule_based_spans_and_redaction_match_reference(spark):
    rng = Random(0)
    fragments = ["Token", "api_key", "secret", "=", ": ", '"', " ", "😀", "AKIA"]
    fragments += ["Q7" * 4, "0af9" * 2, "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    texts += ["😀 deadbeefdeadbeef" * 1500, "word " * 200_000 + "passwd=made-up-value"]
    results = scan_texts(spark, texts)
    assert {span.kind for row in results for span in row.spans} >= {
        "assign",
        "access",
        "hex",
    }
    for text, row in zip(texts, results, strict=True):
        rule_spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.entropy is None
        ]
        assert rule_spans == known_forms(text or "")
        masked_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        assert row.redacted == "".join(
            "*" if n in masked_positions else c for n, c in enumerate(text or "")
        )


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("abcdefgh"[:n], k=8 + 7 * n)) for n in range(1, 9)]

    def entropy(window: str) -> float:
        return -sum(n / 12 * math.log2(n / 12) for n in Counter(window).values())

    entropy_df = table(spark, enumerate(texts)).select(
        "text", peak_entropy(F.col("text"), 12)
    )
    for text, peak in entropy_df.collect():
        windows = (text[start : start + 12] for start in range(len(text) - 11))
        assert peak == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_high_entropy_strings_are_classified_by_alphabet(spark):
    rng = Random(2)
    alphabets = {
        "entropy_hex": "0123456789ABCDEF",
        "entropy_base32": string.ascii_uppercase + "234567",
        "entropy_base64": string.ascii_letters + string.digits + "+/",
    }
    kinds = [*alphabets] * 40
    texts = [
        f"ñ {'A' * 30}{''.join(rng.choices(alphabets[kind], k=32))} x" for kind in kinds
    ]
    detected = [
        (kind, 2, 64) in [(span.kind, span.start, span.end) for span in row.spans]
        for kind, row in zip(kinds, scan_texts(spark, texts))
    ]
    assert sum(detected) >= 0.97 * len(kinds)


def test_entropy_uses_whole_string_when_shorter_than_window(spark):
    # These keys are synthetic.
    keys = {
        "9F3A7C1E5B0D48E2": "entropy_hex",
        "9F3A7C1E5B0D48E2A6C17B3": "entropy_hex",
        "K5QW7ZT2MX4RB6HD": "entropy_base32",
        "q7Zp+2LmX9vK4tRb8Wc": "entropy_base64",
    }
    non_secrets = [
        "K5QW7ZT2MX4RB6H",
        "A2A2A2A2B3B3B3B3",
        "misunderstandings",
        "getUserAccountName",
    ]
    results = scan_texts(spark, [*keys, *non_secrets])
    for (key, kind), row in zip(keys.items(), results):
        entropy = -sum(
            n / len(key) * math.log2(n / len(key)) for n in Counter(key).values()
        )
        assert (0, len(key), kind, pytest.approx(entropy, abs=1e-6)) in map(
            tuple, row.spans
        )
    assert [row.redacted for row in results] == [
        *("*" * len(key) for key in keys),
        *non_secrets,
    ]


def test_allow_list_suppresses_false_positives(spark):
    non_secrets = [
        "Zwolfboxkampferjagtviktor",
        "quickBrownFoxJumpsOverLazyDogs",
        "/usr/local/share/fonts/big-jumpy_v2",
        "3F2504E0-4F89-41D3-9A0C-B305E82C7A61",
        "sha256-Zx81Kq0pLmW3vRt9YbN6cE4uHs7JdA2f",
        "Zx81Kq0pLmW3vRt9EXAMPLEKEY",
    ]
    docs = table(spark, enumerate(non_secrets))
    assert all(row.spans for row in find_secrets(docs, allow_list=()).collect())
    assert not any(row.spans for row in find_secrets(docs).collect())


def test_redacts_key_adjacent_to_placeholder(spark):
    # The key and the blob are synthetic.
    key = "q7Zp2LmX9vK4tRb8WcN5yH3sD6fJ1gA0eUoIwTkB"
    blob = "".join(Random(3).choices(string.ascii_letters + string.digits, k=100_000))
    affixes = [
        ("example", ""),
        ("123456789012", ""),
        ("example", ""),
        ("", "CHANGEME"),
        ("", ""),
    ]
    secrets = [f"/{key}", f"/{key}", key, f"{key}_", blob]
    texts = [
        prefix + secret + suffix for (prefix, suffix), secret in zip(affixes, secrets)
    ]
    for text, secret, row in zip(texts, secrets, scan_texts(spark, texts)):
        assert row.redacted == text.replace(secret, "*" * len(secret))


def test_scans_rows_independently_without_python_udfs_or_shuffle(spark, capsys):
    assert find_secrets(table(spark, [])).isEmpty()
    result_df = find_secrets(table(spark, [(1, "a" * 16), (1, "a" * 16), (None, None)]))
    assert [(row.doc_id, len(row.spans)) for row in result_df.collect()] == [
        (1, 1),
        (1, 1),
        (None, 0),
    ]
    result_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
