import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starload.files import Folder
from starload.llm import exact_dedup
from starload.llm.exact_dedup import DedupStream, find_exact_duplicates
from starload.operators.lookups import BROADCAST_ROWS_CONF
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, table


def write_batch(source_dir, filename: str, texts_by_id: dict) -> None:
    source_dir.mkdir(exist_ok=True)
    columns = dict.fromkeys(["doc_id", "_metadata", "digest"], [*texts_by_id])
    pq.write_table(
        pa.table(columns | {"text": [*texts_by_id.values()]}), source_dir / filename
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_groups_edge_case_rows_by_whitespace_normalized_text(
    spark, settings, monkeypatch, broadcast_rows
):
    settings(BROADCAST_ROWS_CONF, broadcast_rows)
    monkeypatch.setattr(exact_dedup, "_MOST_FILES_NAMED", broadcast_rows)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "one\ttwo",
        " one two",
        "one \r\n two",
        "ab " * 300_000,
    ]
    texts += ["hot"] * 40
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (None, "hot"),
        (None, "alone"),
        (99, "ab " * 300_000),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        ]

    actual = find_exact_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()


def test_state_recovers_after_crash_and_hash_collisions_do_not_merge_texts(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "arriving files"

    def make_stream() -> DedupStream:
        return DedupStream(
            spark,
            str(source_dir),
            str(tmp_path / "state"),
            digest=lambda text: F.left(text, F.lit(1)),
        )

    def simulate_crash(*_):
        raise OSError("stopped before publishing")

    write_batch(source_dir, "first.parquet", {10: "apple", 11: "avocado", 12: "bean"})
    make_stream().catch_up()
    write_batch(
        source_dir,
        "second.parquet",
        {1: "avocado", 2: "bean", 20: "apple", 21: "almond"},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", simulate_crash)
        make_stream().catch_up()
    resumed_stream = make_stream().catch_up()

    first_seen_ids = dict(
        resumed_stream.decisions().select("doc_id", "first_id").collect()
    )
    assert first_seen_ids == {10: 10, 11: 10, 12: 12, 1: 10, 2: 12, 20: 10, 21: 10}
    canonical_ids = sorted(
        resumed_stream.groups().select("doc_id", "keep_id").collect()
    )
    assert canonical_ids == [
        (1, 1),
        (2, 2),
        (10, 10),
        (11, 1),
        (12, 2),
        (20, 10),
        (21, 21),
    ]
    assert list((tmp_path / "state" / "checkpoint").rglob("*.sst"))
