import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm import substring_dedup
from starload.llm.corpus import read_table
from starload.llm.quotations import verify_quotations, quotations
from starload.llm.recompression import window_anchors
from starload.llm.substring_dedup import remove_duplicate_substrings
from starload.llm.words import mix_hash
from starload.operators.lookups import BROADCAST_ROWS_CONF
from starload.operators.skew import SAMPLE_FRACTION_CONF
from starload.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    edited,
    prose,
    table,
    split_words,
    write_documents,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def brute_force_dedup(texts: dict, window: int) -> dict:
    first_doc_by_window, deduplicated = {}, {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                duplicate_positions.update(range(start, start + window))
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def make_repetitive_corpus() -> dict:
    rng = Random(5)
    passage = prose(rng, 60)
    long_text = prose(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{prose(rng, 9)}\n{long_text[-3000:]}",
    ]
    texts += ["a " * size for size in (12, 13, 14, 500)] + [
        "a b " * size for size in (6, 7, 90)
    ]
    texts += [" ".join(rng.choices("xy", k=200)) for _ in range(20)]
    texts += [edited(rng, passage, num_edits) for num_edits in range(6)] + [
        passage
    ] * 30
    for size in range(10, 18):
        excerpt = " ".join(passage.split()[size : 2 * size])
        texts.append(f"{prose(rng, 20)}\t{excerpt}  {prose(rng, size % 3)}")
    return dict(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


@pytest.mark.parametrize("window, broadcast_rows", [(13, 10**6), (2, 0), (50, 10**6)])
def test_dedup_matches_brute_force(spark, window, broadcast_rows):
    texts = make_repetitive_corpus()
    rows = [*texts.items(), *list(texts.items())[-20:], (None, "a " * 99)]
    with session_settings(spark, {BROADCAST_ROWS_CONF: broadcast_rows}):
        actual = remove_duplicate_substrings(
            with_conflicting_columns(table(spark, rows)), window
        ).collect()
    assert len(actual) == len(texts)
    assert {row.doc_id: split_words(row.text) for row in actual} == brute_force_dedup(
        texts, window
    )
    for row in actual:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed or row.text == (texts[row.doc_id] or "")


def test_texts_are_shuffled_once_above_broadcast_threshold(spark, tmp_path):
    rng = Random(1)
    passage = prose(rng, 200)
    rows = [(doc_id, edited(rng, passage, 3), "en", "a") for doc_id in range(20)]
    docs_df = read_table(spark, write_documents(tmp_path, rows))
    with session_settings(spark, {BROADCAST_ROWS_CONF: 0}):
        result_df = remove_duplicate_substrings(docs_df)
        assert sum(row.n_removed > 0 for row in result_df.collect()) == len(rows) - 1
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", plan)
    assert "SortMergeJoin" not in plan and "BroadcastExchange" not in plan


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    for hash_func_name in ("window_anchors", "window_hashes"):
        monkeypatch.setattr(
            substring_dedup, hash_func_name, lambda words, *_: np.zeros_like(words)
        )
    rng = Random(2)
    texts = [prose(rng, 150) for _ in range(12)]
    actual = remove_duplicate_substrings(
        table(spark, list(enumerate([texts[0], *texts])))
    ).collect()
    assert {row.doc_id: row.n_removed for row in actual if row.n_removed} == {1: 150}


def test_passage_is_verified_only_if_all_words_match(spark):
    source = [f"w{i}" for i in range(200)]
    quote = source[50:]
    mismatches = [[*quote[:i], "other", *quote[i + 1 :]] for i in (0, 13, 14, 100, 149)]
    docs_df = table(
        spark, list(enumerate(map("\t ".join, [source, quote, *mismatches])))
    )
    candidates = [(doc_id, 0, 150, 0, 50) for doc_id in range(1, 7)]
    candidates += [
        (1, 0, 20, 0, 51),
        (1, 0, 30, 0, 500),
        (1, 0, 40, 99, 50),
        (2, 1, 14, 0, 50),
    ]
    schema = "doc_id long, start int, end int, source long, shift int"
    candidates_df = spark.createDataFrame(candidates, schema)
    actual = verify_quotations(
        docs_df.join(quotations(candidates_df), "doc_id")
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 0, 150), (2, 1, 14)]


def test_frequent_passage_is_deduplicated_in_salted_groups(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        substring_dedup,
        "quotations",
        lambda df: captured_dfs.append(df) or quotations(df),
    )
    docs_df = table(spark, list(enumerate([prose(Random(3), 13)] * 48))).repartition(24)
    with session_settings(spark, {SAMPLE_FRACTION_CONF: 1}):
        actual = remove_duplicate_substrings(docs_df).collect()
    assert [row.doc_id for row in actual if row.text] == [0]
    assert (
        max(row["count"] for row in captured_dfs[0].groupBy("source").count().collect())
        < 20
    )


def test_salting_does_not_change_results(spark, monkeypatch):
    def mark_even_keys_as_hot(sample_df, key_col):
        return [
            {
                key: 3
                for (key,) in sample_df.select(key_col)
                .filter(key_col % 2 == 0)
                .collect()
            }
        ]

    monkeypatch.setattr(substring_dedup, "frequent_in_sample", mark_even_keys_as_hot)
    texts = {
        doc_id: text
        for doc_id, text in make_repetitive_corpus().items()
        if len(text or "") < 5000
    }
    with session_settings(spark, {SAMPLE_FRACTION_CONF: 1}):
        actual = remove_duplicate_substrings(
            table(spark, list(texts.items())).repartition(16)
        ).collect()
    assert {row.doc_id: split_words(row.text) for row in actual} == brute_force_dedup(
        texts, 13
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    actual = remove_duplicate_substrings(table(spark, rows)).collect()
    assert [row.n_removed for row in actual] == [0] * len(rows)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), *[SEQUENCES] * 4)
def test_window_anchor_is_independent_of_context(
    window, prefix_a, suffix_a, prefix_b, suffix_b
):
    def get_anchor(prefix, suffix):
        return window_anchors(
            mix_hash(np.array([*prefix, *window, *suffix])), len(window)
        )[len(prefix)]

    assert (
        get_anchor(prefix_a, suffix_a)
        == get_anchor(prefix_b, suffix_b)
        == get_anchor([], [])
    )


def test_distinct_anchors_are_far_fewer_than_windows():
    word_hashes = mix_hash(np.random.default_rng(0).zipf(1.2, 50_000))
    assert len(set(window_anchors(word_hashes, 13))) < 0.4 * len(word_hashes)
