from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.packing import (
    fill_batches,
    find_optimal_bucket_bounds,
    pack_sequences,
)
from starload.llm.tokens import SPLIT_PATTERN, Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, prose, table


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def encode(tokenizer):
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": tokenizer.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **settings).encode_ordinary


def padded_size(histogram: dict, bounds) -> int:
    return sum(
        n * min(b for b in bounds if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 999), min_size=1, max_size=10),
    st.data(),
)
def test_bucket_bounds_minimise_padding(histogram, data):
    num_buckets = data.draw(st.integers(1, 5))
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    bounds = find_optimal_bucket_bounds(histogram, num_buckets)
    assert len(bounds) <= num_buckets
    assert padded_size(histogram, bounds) == min(
        padded_size(histogram, (*candidate, max_length)) for candidate in candidates
    )


def test_per_word_encoding_matches_tiktoken(tokenizer, encode):
    rng = Random(0)
    fragments = [
        *"ab1.é'",
        "'s",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=size % 40)) for size in range(2000)),
    ]
    (batch,) = tokenizer.encode([pa.record_batch({"text": texts})])
    assert batch["ids"].to_pylist() == [encode(text or "") for text in texts]


def test_encoding_long_unbroken_strings_matches_tiktoken(tokenizer, encode):
    rng = Random(2)
    comma_separated = prose(rng, 35_000, "de").replace(" ", ",")
    concatenated = prose(rng, 3000).replace(" ", "")
    han = "".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(5000))
    texts = [
        f"a {comma_separated} b",
        f"{concatenated}'s 1",
        han,
        "x" * 9001,
        f"a{' ' * 5000}b\n{'=' * 4099}",
    ]
    (batch,) = tokenizer.encode([pa.record_batch({"text": texts})])
    assert len(comma_separated) > 200_000 and batch["ids"].to_pylist() == [
        *map(encode, texts)
    ]


@pytest.mark.parametrize(
    "texts", [[None], ["\0 \0 \0", " ", "\0"], ["a" + "😀é" * 50_000, "b"]]
)
def test_encoding_round_trip_is_lossless(tokenizer, texts):
    id_to_token = {rank: token for token, rank in tokenizer.ranks.items()}
    (batch,) = tokenizer.encode(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    )
    decoded = [
        b"".join(map(id_to_token.get, ids)).decode() for ids in batch["ids"].to_pylist()
    ]
    assert decoded == [text or "" for text in texts]


def test_batches_contain_every_token_once_within_budget(spark, tokenizer, encode):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        prose(rng, 9000),
        *(prose(rng, n % 50) for n in range(200)),
    ]
    rows = [
        *enumerate(texts),
        *[(30, texts[30])] * 90,
        (30, "same id"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    plan = pack_sequences(docs, tokenizer, max_length=64, token_budget=300, buckets=4)
    packed_rows = plan.filter("n_tokens > 0").collect()
    assert plan.filter("batch_id IS NULL").count() == sum(not text for _, text in rows)

    histogram = Counter(row.n_tokens for row in packed_rows)
    min_padded_size = padded_size(histogram, find_optimal_bucket_bounds(histogram, 4))
    assert sum(row.padded_length for row in packed_rows) == min_padded_size
    slots = defaultdict(list)
    for row in packed_rows:
        slots[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots) == list(range(len(slots)))
    assert all(sorted(used) == list(range(len(used))) for used in slots.values())
    assert sum(len(used) != 300 // length for (_, length), used in slots.items()) <= 4

    sequence_counts = Counter()
    for batch in fill_batches(docs, plan, tokenizer).collect():
        assert len({len(ids) for ids in batch.tokens}) == 1
        assert sum(map(len, batch.tokens)) <= 300
        for length, ids in zip(batch.lengths, batch.tokens):
            assert set(ids[length:]) <= {tokenizer.padding_id}
            sequence_counts[tuple(ids[:length])] += 1
    encoded = [encode(text or "") for _, text in rows]
    expected_sequences = (
        ids[start : start + 64] for ids in encoded for start in range(0, len(ids), 64)
    )
    assert sequence_counts == Counter(map(tuple, expected_sequences))

    repartitioned_plan = pack_sequences(
        docs.repartition(5), tokenizer, max_length=64, token_budget=300, buckets=4
    )
    assert repartitioned_plan.exceptAll(plan).isEmpty()


def test_empty_input_returns_no_batches(spark, tokenizer):
    assert pack_sequences(table(spark, []), tokenizer).isEmpty()
