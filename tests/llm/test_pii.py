"""Tests for PII detection and redaction. All personal data here is synthetic."""

import re
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from starload.llm.pii import find_pii, fit_pii_model
from starload.llm.pii_candidates import find_strict_spans
from starload.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, prose, table


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [(doc_id, prose(Random(doc_id), 60)) for doc_id in range(50)])


@pytest.fixture(scope="module")
def model(docs):
    return fit_pii_model(generate_synthetic_examples(with_conflicting_columns(docs)))


def by_plain_patterns(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card(value):
        luhn_digits = [
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        ]
        return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    def is_ip(value):
        return max(map(int, value.split("."))) <= 255

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_strict_spans_match_reference_regexes():
    rng = Random(0)
    fragments = [
        *"@._+- (a😀٣0",
        "a.b",
        "@x.y",
        "1.",
        "25.",
        "256",
        "4111",
        "1111",
        "+1",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(4000)]
    texts += ["".join(rng.choices("0123456789 -", k=22)) for _ in range(2000)]
    expected = [by_plain_patterns(text) for text in texts]
    assert len({span[0] for spans in expected for span in spans}) == 4
    assert [list(find_strict_spans(text)) for text in texts] == expected


def test_trees_learn_interaction_and_platt_scaling_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(12_000, 4))
    true_probs = np.where((features[:, 0] > 2) ^ (features[:, 1] > 6), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = BoostedTrees.fit(features[:8000], labels[:8000], trees=20, depth=2)
    margins = 3 * trees.margins(features[8000:])
    calibrated = sigmoid(np.polyval(fit_platt_scaling(margins, labels[8000:]), margins))
    assert np.abs(calibrated - true_probs[8000:]).mean() < 0.03


def test_precision_and_recall_on_unseen_examples(docs, model):
    examples = generate_synthetic_examples(docs, 1500, seed=9).withColumn(
        "doc_id", F.xxhash64("text")
    )
    true_spans, predicted_spans = (
        {(row.doc_id, *span[:3]) for row in df.collect() for span in row.spans}
        for df in (examples, find_pii(examples, model))
    )
    assert len(true_spans & predicted_spans) >= 0.95 * len(true_spans)
    assert len(true_spans & predicted_spans) >= 0.93 * len(predicted_spans)


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "ñ write to ana.b@mail.example.com now": "ñ write to [EMAIL] now",
        "ask ana [at] example [dot] org today": "ask [EMAIL] today",
        "dial +1 (555) 555-0134 or (212) 555-0199": "dial [PHONE] or [PHONE]",
        "paid by 378282246310005 then": "paid by [CARD] then",
        "paid by 4111111111111112 then": None,
        "her phone: 2125550199.": "her phone: [PHONE].",
        "the invoice: 2125550199.": None,
        "was born 14/03/1985 here": "was born [BIRTH_DATE] here",
        "was released 14/03/1985 here": None,
        "to DE89 3704 0044 0532 0130 00 please": "to [IBAN] please",
        "look at example.com in version 4.0.": None,
    }
    results = (
        find_pii(table(spark, enumerate(cases)), model).orderBy("doc_id").collect()
    )
    assert [row.redacted for row in results] == [
        expected or text for text, expected in cases.items()
    ]


def test_emails_with_spelled_out_at_are_classifier_candidates(spark, model):
    # These addresses are synthetic.
    texts = ["email: jane.doe at example.com", "email: ana AT ñandú-1.example.org"]
    zero_threshold_model = replace(
        model, thresholds=dict.fromkeys(model.thresholds, 0.0)
    )
    results = find_pii(table(spark, enumerate(texts)), zero_threshold_model).collect()
    assert [row.redacted for row in results] == ["email: [EMAIL]"] * 2


def test_edge_cases_return_one_row_per_input_row(spark, model):
    long_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "0" * 9000 + ".1.1.1",
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (3, "one"), (None, "a@b.c")]
    results = find_pii(with_conflicting_columns(table(spark, rows)), model).collect()
    assert [row.doc_id for row in results] == [doc_id for doc_id, _ in rows]
    assert [row.redacted for row in results if row.spans] == ["[IP]", "[EMAIL]"]
    assert results[0].redacted == ""

    empty_df = table(spark, [])
    assert find_pii(
        empty_df, fit_pii_model(generate_synthetic_examples(empty_df, 500))
    ).isEmpty()
