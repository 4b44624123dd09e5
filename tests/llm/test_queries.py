"""Tests that run the operators on the sample corpus with their production settings."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from starload.crosscheck import load_crosscheck_sql
from starload.llm import queries
from tests.llm.corpus import assert_matches_sql, stored_rows, split_words
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_pii import by_plain_patterns
from tests.llm.test_secret_scan import known_forms


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.infilling_examples,
        queries.jaccard_join,
        queries.source_divergence,
        queries.substring_dedup,
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_matches_sql(
        query(spark, sample_folder), sample_folder, load_crosscheck_sql(query.__name__)
    )


@pytest.mark.parametrize(
    "query, plain",
    [(queries.personal_data, by_plain_patterns), (queries.secret_scan, known_forms)],
)
def test_scans_detect_known_patterns_without_flagging_clean_texts(
    spark, sample_folder, query, plain
):
    expected = {row["doc_id"]: plain(row["text"]) for row in stored_rows(sample_folder)}
    for row in query(spark, sample_folder).collect():
        spans = expected.pop(row.doc_id)
        labels = [":".join(map(str, span)) for span in spans]
        counts = {
            name[2:]: count
            for name, count in row.asDict().items()
            if name.startswith("n_")
        }
        assert Counter(counts) == Counter(kind for kind, _, _ in spans)
        assert row.base_sha256 == sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(",")) and bool(labels) == bool(
            row.spans
        )
    assert not expected


def test_html_extraction_returns_article_text(spark, sample_folder):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in stored_rows(sample_folder, "pages")
    }
    results = queries.html_extraction(spark, sample_folder).collect()
    assert {row.page_id: row.text for row in results} == expected
    assert all(row.n_chars == len(row.text) for row in results)


def test_recall_against_brute_force(spark, large_folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in stored_rows(large_folder, "embeddings")
    }
    results = queries.nearest_neighbours(spark, large_folder).collect()
    assert len(results) == 20 * sum(vec_id % 20 == 0 for vec_id in vectors)
    assert compute_recall(results, vectors, 20) >= 0.9


def test_language_id_accuracy_on_held_out_documents(spark, sample_folder):
    true_labels = {row["doc_id"]: row["lang"] for row in stored_rows(sample_folder)}
    held_out = queries.language_id(spark, sample_folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in true_labels if crc32(b"%d" % n) % 4 == 2
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)


def test_quality_classifier_recall_on_held_out_documents(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored_rows(sample_folder, "labels")
    }
    rows = queries.quality_classifier(spark, sample_folder).collect()
    assert len(rows) == len(stored_rows(sample_folder))
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_source_mix_meets_targets_within_tolerance(spark, sample_folder):
    word_counts = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in stored_rows(sample_folder)
    }
    mixed_rows = queries.source_mix(spark, sample_folder).collect()
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in mixed_rows} == word_counts
    for row in mixed_rows:
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(word_counts.values())
    )
    assert all(
        words == pytest.approx(target, 0.05)
        for (_, target), words in sampled_words.items()
    )


def test_packing_has_low_padding_overhead(spark, sample_folder):
    plan = queries.length_bucket_packing(spark, sample_folder)
    ((total_tokens, total_padded_length),) = (
        plan.groupBy().sum("n_tokens", "padded_length").collect()
    )
    assert total_tokens > 0.9 * total_padded_length
