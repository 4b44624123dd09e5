from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starload.llm.corpus import read_table
from starload.scratch import materialize, get_shared_folder
from tests.llm.corpus import with_conflicting_columns, edited, prose, write_documents


def test_each_stage_takes_effect_and_filters_keep_clean_documents(spark, tmp_path):
    rng = Random(0)
    languages = ["en", "de", "es"] * 30
    clean_rows = [
        (n, prose(rng, 150, lang), lang, "ab"[n % 2])
        for n, lang in enumerate(languages)
    ]
    clean_rows += [(90, prose(rng, 8000), None, None), (91, "thing", "en", "a")]
    undetermined_rows = [
        (100, None, "en", "a"),
        (101, "", None, "a"),
        (102, "12 + 34", "de", None),
    ]
    duplicates = [
        (110, clean_rows[1][1].replace(" ", "\n "), "de", "a"),
        clean_rows[2],
        (None, "on", "en", "a"),
    ]
    near_duplicates = [
        (120 + n, edited(rng, clean_rows[3][1], 1), "en", "b") for n in range(3)
    ]
    folder = write_documents(
        tmp_path, [*near_duplicates, *duplicates, *undetermined_rows, *clean_rows]
    )

    docs = with_conflicting_columns(read_table(spark, folder))
    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert not stage_id_counts or docs.dtypes == read_table(spark, folder).dtypes
        docs = materialize(stage(spark, docs, folder))
        first_chunks = (
            docs.filter("token_start = 0") if "token_start" in docs.columns else docs
        )
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in first_chunks.select("doc_id").collect())
        )

    language_filtered, exact_deduped, near_deduped, mixed, packed = stage_id_counts
    assert language_filtered == Counter(
        row[0] for row in [*near_duplicates, *duplicates, *clean_rows]
    )
    assert exact_deduped == Counter(row[0] for row in [*near_duplicates, *clean_rows])
    assert near_deduped == Counter(row[0] for row in clean_rows)
    assert {mixed[doc_id] for doc_id in near_deduped} == {0, 1, 2}
    assert packed == mixed


def test_drops_texts_in_unknown_languages(spark, tmp_path):
    rng = Random(2)
    clean_rows = [
        (n, prose(rng, 80, lang), lang, "a") for n, lang in enumerate(["en", "de"] * 20)
    ]
    clean_rows += [(40, prose(rng, 30) + " " + prose(rng, 30, "de"), None, "a")]

    # Generate synthetic gibberish from Latin, Cyrillic and Han characters.
    def make_random_word(base_char: str) -> str:
        chars = (
            chr(ord(base_char) + rng.randrange(26)) for _ in range(rng.randint(3, 8))
        )
        return "".join(chars)

    noise = [
        " ".join(make_random_word(base_char) for _ in range(40))
        for base_char in "aа一" * 20
    ]
    rows = [
        *clean_rows,
        *((doc_id, text, None, "a") for doc_id, text in enumerate(noise, 100)),
    ]
    folder = write_documents(tmp_path, rows)
    filtered_df = corpus_pipeline.keep_identified(
        spark, read_table(spark, folder), folder
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in clean_rows
    ]


@pytest.mark.parametrize(
    "stage, ids",
    [
        ("exact_dedup", [1, 3]),
        ("jaccard_join", [1, 2, 3]),
        ("source_mix", [3]),
        ("packing", [3, 3]),
    ],
)
def test_downstream_stages_handle_null_empty_and_duplicate_rows(
    spark, tmp_path, stage, ids
):
    rows = [(1, None, None, None), (2, "", "en", "a"), (None, None, "en", "a")]
    folder = write_documents(tmp_path, [*rows, *[(3, "some words", None, None)] * 2])
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, with_conflicting_columns(read_table(spark, folder)), folder
    )
    assert (
        sorted(
            row.doc_id for row in result_df.collect() if row.asDict().get("n_tokens", 1)
        )
        == ids
    )


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()


def test_run_leaves_no_text_or_streaming_state_in_shared_storage(spark, tmp_path):
    rng = Random(1)
    folder = write_documents(
        tmp_path, [(n, prose(rng, 50), "en", "a") for n in range(12)]
    )
    shared_folder = Path(get_shared_folder(spark))
    existing_paths = set(shared_folder.iterdir())
    assert corpus_pipeline.run(spark, folder).count() == 12

    leftover_files = [
        file
        for path in set(shared_folder.iterdir()) - existing_paths
        for file in path.rglob("*")
    ]
    columns_per_file = [
        pq.read_schema(file).names
        for file in leftover_files
        if file.suffix == ".parquet"
    ]
    assert columns_per_file and not any(
        "text" in columns for columns in columns_per_file
    )
    assert not any(file.suffix == ".sst" for file in leftover_files)
