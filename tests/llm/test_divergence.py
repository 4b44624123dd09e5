import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from starload.llm import divergence
from starload.llm.divergence import audit_sources
from starload.operators.lookups import BROADCAST_ROWS_CONF
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, prose, table

SCHEMA = "text string, lang string, source string"


def reference_audit(counts: dict[str, dict[str, Counter]]) -> list[tuple]:
    """Compute the audit over full vocabularies from retained term counts by language and source."""

    def rank_by_score(scores: dict) -> list[tuple]:
        sorted_items = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*item, rank) for rank, item in enumerate(sorted_items, 1)]

    def smooth_distribution(term_counts: Counter, vocabulary: Counter) -> dict:
        smoothed_total = term_counts.total() + 2 * len(vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // smoothed_total
            for term in vocabulary
        }

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    rows = []
    for lang, source_counts in counts.items():
        lang_counts = sum(source_counts.values(), Counter())
        lang_dist, source_dists = smooth_distribution(lang_counts, lang_counts), {
            source: smooth_distribution(c, lang_counts)
            for source, c in source_counts.items()
        }
        for source, p in source_dists.items():
            pair_scores = {
                other: sum(term_divergence(p[t], q[t]) for t in lang_counts)
                for other, q in source_dists.items()
                if other != source
            }
            term_scores = {
                t: term_divergence(p[t], lang_dist[t])
                for t in source_counts[source]
                if p[t] > lang_dist[t]
            }
            rows += [(lang, source, "pair", *row) for row in rank_by_score(pair_scores)]
            rows += [
                (lang, source, "term", *row) for row in rank_by_score(term_scores)[:10]
            ]
    return sorted(rows)


def count_retained_terms(rows: list[tuple]) -> dict[str, dict[str, Counter]]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )

    doc_freq = Counter(
        (lang or "", term) for text, lang, _ in rows for term in set(tokenize(text))
    )
    counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        retained_terms = (
            term for term in tokenize(text) if doc_freq[lang or "", term] >= 10
        )
        counts[lang or ""][source or ""].update(retained_terms)
    return counts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(2)
    sources = [None, "", "hot", "hot", "hot", "b", "B", "ｚ", "😀", "a/b=c"]
    return [
        *(
            (prose(rng, 40, lang), lang, rng.choice(sources))
            for lang in ["en", "de"] * 90
        ),
        *((text, None, rng.choice(sources)) for text in EDGE_CASE_TEXTS * 10),
        *[("ÑANDÚ İ K_k9k ｚ 😀 nine", "", "capitals")] * 9,
        ("ÑANDÚ İ k ｚ 😀", "", "capitals"),
        ("th er " * 100_000, "en", "long"),
        ("12 34", "en", "no terms"),
        (None, "en", "no text"),
        *[("rare words", "few", source) for source in "xyz"],
        *[("5", "no terms", source) for source in "xy"],
        *[("alone", "one source", "x")] * 10,
    ]


def test_audit_matches_dense_reference(spark, rows):
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS term", "2 AS slice"
    )
    assert sorted(map(tuple, audit_sources(docs_df).collect())) == reference_audit(
        count_retained_terms(rows)
    )


def test_slicing_tiling_and_shuffle_joins_do_not_change_results(spark, rows, settings):
    settings(BROADCAST_ROWS_CONF, 0)
    actual = audit_sources(
        table(spark, rows, SCHEMA), slice_terms=800, tile_sources=3
    ).collect()
    assert sorted(map(tuple, actual)) == reference_audit(count_retained_terms(rows))


def test_arithmetic_stays_exact_at_trillions_of_words(spark, monkeypatch):
    counts = {
        "a": Counter(the=7 * 10**13 + 1, of=3),
        "b": Counter(the=10**13, rare=10**12 + 7),
    }
    lang_counts = sum(counts.values(), Counter())
    count_rows = [
        ("en", source, term, [*lang_counts].index(term), count, lang_counts[term])
        for source, term_counts in counts.items()
        for term, count in term_counts.items()
    ]
    schema = "lang string, source string, term string, term_id long, count long, lang_count long"
    counts_df = table(spark, count_rows, schema)
    monkeypatch.setattr(divergence, "term_counts", lambda *_: counts_df)
    actual = audit_sources(counts_df.withColumn("text", F.lit(""))).collect()
    assert sorted(map(tuple, actual)) == reference_audit({"en": counts})


def test_empty_input_returns_no_rows(spark):
    result_df = audit_sources(table(spark, [], SCHEMA))
    assert (
        result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
        and result_df.isEmpty()
    )
