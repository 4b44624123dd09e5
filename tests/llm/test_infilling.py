import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.fenwick import FenwickForest
from starload.llm.infilling import (
    UNITS,
    BlockIndex,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    prose,
    table,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_example(doc_id, text, unit="code_point") -> tuple:
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[unit], text)
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if hash_values[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=40), st.integers(0, 70)))
)
def test_fenwick_descent_matches_prefix_sums(trees):
    blocks = [[(count, count + 7) for count in counts] for counts, _ in trees]
    sizes = np.array([*map(len, blocks)], int)
    limits = np.array([limit for _, limit in trees], int)
    forest = FenwickForest.of(np.array(sum(blocks, []), int).reshape(-1, 2), sizes)
    for (counts, limit), prefix_len, prefix_sums in zip(trees, *forest.descend(limits)):
        assert prefix_len == max(
            n for n in range(len(counts) + 1) if sum(counts[:n]) <= limit
        )
        assert list(prefix_sums) == [
            sum(counts[:prefix_len]),
            sum(counts[:prefix_len]) + 7 * prefix_len,
        ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab \n\tñ€😀", max_size=30), max_size=5),
    st.sampled_from(list(UNITS)),
    st.integers(1, 9),
)
def test_finds_all_unit_boundaries_regardless_of_block_size(texts, unit, block_bytes):
    index = BlockIndex.of(pa.array(texts, pa.string()), unit, block_bytes)
    units_per_text = [re.findall(UNIT_PATTERNS[unit], text or "") for text in texts]
    assert index.trees.totals().tolist() == [
        [len(u), len(t or "")] for u, t in zip(units_per_text, texts)
    ]
    for count in range(31):
        boundaries = index.boundaries(
            np.array([min(count, len(units)) for units in units_per_text], int)
        )
        for units, start, end, code_points in zip(
            units_per_text, index.offsets, *boundaries
        ):
            prefix = "".join(units[:count])
            assert (index.data[start:end].decode(), code_points) == (
                prefix,
                len(prefix),
            )


@pytest.mark.parametrize("unit", UNITS)
def test_examples_match_reference_and_round_trip(spark, unit):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<P>b",
        "<M>",
        "<<S<P",
        "P>S>M>",
        "é" * 40,
        "\r\n" * 70,
    ] * 8
    texts += [prose(rng, 150, "de").replace(" ge", "\nge") for _ in range(100)]
    rows = [*enumerate(texts, -5), (None, "no id"), (7, "twice"), (7, "twice")]
    rows += [(2**62, "ñ 😀\n" * 600_000)]
    docs_df = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS form", "2 AS n", "3 AS OUTPUT"
    )
    result_df = fill_in_middle(docs_df, unit=unit)
    added_columns = ["n", "form", "prefix_chars", "middle_chars", "output"]
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, *added_columns]
    actual = result_df.select(
        "doc_id", "text", *added_columns, restore_text()
    ).collect()
    expected = ((*row, *reference_example(*row, unit), row[1] or "") for row in rows)
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)


def test_rates_seed_and_sentinels_are_configurable(spark):
    sentinels = Sentinels("[before]", "[after]", "[between]")
    docs_df = table(spark, [(doc_id, "some <P> text") for doc_id in range(2000)])
    result_df = fill_in_middle(
        docs_df, percent=50, suffix_first_percent=50, sentinels=sentinels, seed=9
    )
    form_counts = Counter(row.form for row in result_df.collect())
    assert form_counts == pytest.approx(
        {"plain": 1000, "psm": 500, "spm": 500}, rel=0.15
    )
    assert result_df.filter(restore_text(marks=sentinels) != result_df.text).isEmpty()
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(docs_df, sentinels=Sentinels("|p|", "|s|", "|m|"))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    actual = fill_in_middle(table(spark, rows)).drop("doc_id", "text").collect()
    assert [*map(tuple, actual)] == [(0, "plain", None, None, "")] * len(rows)
