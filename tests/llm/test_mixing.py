from collections import Counter
from itertools import product
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.flow import solve_min_cost_flow
from starload.llm.mixing import compute_capped_targets, mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, table

PATTERNS = [("a",), ("a", "b"), ("b", None), (None,)]


def test_excess_over_cap_is_redistributed_by_weight():
    limits = {"a": 10, "b": 24, "c": 999, "d": 999, "e": 999}
    targets = compute_capped_targets(
        {"a": 5, "b": 2, "c": 1, "d": 2, "e": 0}, limits, 100
    )
    assert targets == {"a": 10, "b": 24, "c": 22, "d": 44, "e": 0}


@settings(deadline=None, max_examples=40)
@given(st.tuples(*[st.integers(1, 2)] * 4), st.tuples(*[st.integers(0, 3)] * 3))
def test_solver_maximises_flow_then_minimises_repeats(sizes, demands):
    pools = dict(zip(PATTERNS, sizes))
    quotas = dict(zip(("a", "b", None), demands))
    arcs = [(pool, source) for pool in pools for source in pool]

    def compute_objective(amounts) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pool, source), amount in zip(arcs, amounts):
            outflow[pool] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * pools[p] for p in pools) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return (-1, 0)
        return sum(amounts), -sum(
            max(outflow[pool] - size, 0) for pool, size in pools.items()
        )

    flow = solve_min_cost_flow(pools, quotas, max_repeats=2)
    optimum = max(
        map(
            compute_objective,
            product(*(range(quotas[source] + 1) for _, source in arcs)),
        )
    )
    assert compute_objective([flow[pool][source] for pool, source in arcs]) == optimum


def test_shared_documents_are_assigned_to_avoid_repeats(spark):
    shared_memberships = [["web", "books"], ["books", "web", "web"]] * 20
    memberships = [["web"]] * 50 + shared_memberships + [["books"]] * 10
    rows = [(doc_id, "word " * 10, tags) for doc_id, tags in enumerate(memberships)]
    docs = table(spark, rows, "doc_id long, text string, tags array<string>")
    mixed_rows = mix_sources(
        docs, {"web": 1, "books": 1}, sources="tags"
    ).documents.collect()
    assert {row.copies for row in mixed_rows} == {1}
    assert all(
        row.credited == ["books" if "books" in row.sources else "web"]
        for row in mixed_rows
    )


def test_source_totals_are_within_half_a_document_of_targets(spark):
    rng = Random(2)
    source_names = ["hot"] * 6 + ["b", "Z", "é", None]
    rows = [
        (n, "w " * rng.randint(1, 40), rng.choice(source_names)) for n in range(400)
    ]
    rows += [(400 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (500, None, "void")
    ]
    schema = "doc_id long, text string, source string"
    docs = with_conflicting_columns(
        table(spark, [*rows, *rows[:9], (None, "no id", "b")], schema)
    )
    mix = mix_sources(docs, (5, 2, 1))
    mixed_rows = mix.documents.collect()
    sources = mix.sources.collect()

    assert sorted(row.doc_id for row in mixed_rows) == [row[0] for row in rows]
    assert [row.source for row in sources] == ["Z", "b", "hot", "void", "é", None]
    assert [row.weight for row in sources] == [5, 2, 1, 5, 2, 1]
    assert round(sum(source.target for source in sources)) == sum(
        row.size for row in mixed_rows
    )
    assert all(
        row.taken == row.copies * row.size and row.copies <= 3 for row in mixed_rows
    )
    for source in sources:
        sampled_words = sum(
            row.taken for row in mixed_rows if row.sources == [source.source]
        )
        assert source.target <= 3 * source.source_size
        assert abs(sampled_words - source.target) <= 21
    assert sorted(
        mix_sources(docs.repartition(7), (5, 2, 1)).documents.collect()
    ) == sorted(mixed_rows)


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(table(spark, [], "doc_id long, text string, source string"), (1,))
    assert mix.documents.isEmpty() and mix.sources.isEmpty()
