"""Tests for recovering the source IDs of adopted facts so that their keys can be repaired."""

from datetime import date

import pytest

from starload.cli import main
from starload.operators.lookups import BROADCAST_ROWS_CONF
from starload.plans import recovery, repairs
from starload.plans.dimensions import OPERATOR, TARIFF
from starload.plans.facts import INITIAL_USAGE, with_natural_keys
from starload.plans.full_load import full_load
from starload.plans.incremental import refresh_dimension
from starload.plans.model import FACT_ROAMING
from starload.plans.recovery import recover_source_ids
from tests.support import sorted_rows


def make_events(
    charge: int, *ids: tuple[str | None, int | None], time="2024-01-15"
) -> list[tuple]:
    return [
        (operator, tariff, time, charge, "0", "2024-01-15") for operator, tariff in ids
    ]


# The dimensions initially contain only operator A and tariff 1. Each charge identifies a test case.
UNAMBIGUOUS_EVENTS = [
    *make_events(1, ("A", 1), (" b", 1), ("B", 1), ("C", 1), (None, 1), ("X" * 300, 1)),
    *make_events(2, ("A", 2), ("B", 1), ("C", 3), (None, None), time=None),
]
LOADED_EVENTS = [
    *UNAMBIGUOUS_EVENTS,
    *make_events(3, ("B", 1)),
    *make_events(4, ("B", 1)),
    *make_events(5, ("A", 1), ("?", 1)),
]
CURRENT_EVENTS = [
    *UNAMBIGUOUS_EVENTS,
    *make_events(3, ("B", 1), ("B", 1)),
    *make_events(4, ("B", 1), ("C", 1)),
    *make_events(5, ("A", 1)),
]


@pytest.fixture
def adopted(sources_of, warehouse):
    """Return a warehouse whose facts have no source IDs."""
    dimension_rows = {
        "operadores": [("A",)],
        "tarifas": [(1, "gprs", "1", "SDR", "2024-01-01")],
    }
    sources = sources_of(byte_camel_sv=LOADED_EVENTS, **dimension_rows)
    full_load(sources, warehouse, facts=[INITIAL_USAGE])
    warehouse.replace(FACT_ROAMING, warehouse.read(FACT_ROAMING))
    return warehouse


def test_recovers_only_unambiguous_source_ids(sources_of, adopted, settings):
    settings(BROADCAST_ROWS_CONF, 0)
    before = sorted_rows(adopted.read(FACT_ROAMING))
    assert recover_source_ids(sources_of(byte_camel_sv=CURRENT_EVENTS), adopted) == 7
    assert sorted_rows(adopted.reopen().read(FACT_ROAMING)) == before
    id_columns = [*FACT_ROAMING.carried]
    recovered_df = adopted.read(FACT_ROAMING, for_upkeep=True).dropna(
        how="all", subset=id_columns
    )
    assert sorted_rows(recovered_df, "monto_sdr", *id_columns) == [
        (1, "B", None),
        (1, "B", None),
        (1, "C", None),
        (2, "B", None),
        (2, "C", 3),
        (2, None, 2),
        (3, "B", None),
    ]


def test_repair_with_ids_from_sources_updates_adopted_facts(sources_of, adopted):
    tariffs = [(n, "gprs", "1", "SDR", "2024-01-01") for n in (1, 2)]
    sources = sources_of(
        byte_camel_sv=CURRENT_EVENTS, operadores=[("A",), ("B",)], tarifas=tariffs
    )
    for dimension in (OPERATOR, TARIFF):
        refresh_dimension(sources, adopted, dimension, date(2024, 2, 1))
    assert main(["repair", adopted.root.path, "--ids-from", sources.origin.folder]) == 0

    facts_df = with_natural_keys(adopted.reopen(), FACT_ROAMING)
    repaired_df = facts_df.filter("nk_id_operador = 'B' OR nk_id_tarifa = 2")
    expected = [(1, "B", 1), (1, "B", 1), (2, "A", 2), (2, "B", 1), (3, "B", 1)]
    assert (
        sorted_rows(repaired_df, "monto_sdr", "nk_id_operador", "nk_id_tarifa")
        == expected
    )
    before = adopted.contents(FACT_ROAMING)
    assert recover_source_ids(sources, adopted) == 0
    assert adopted.contents(FACT_ROAMING) == before


def test_recovery_returns_zero_for_empty_warehouse(sources_of, warehouse):
    assert recover_source_ids(sources_of(byte_camel_sv=CURRENT_EVENTS), warehouse) == 0


def test_numbers_only_ambiguous_facts_and_joins_only_facts_missing_ids(
    sources_of, adopted, monkeypatch
):
    row_counts = []

    def spy_on(func):
        def wrapper(df, *args, **kwargs):
            assert "file_path" not in df.columns
            row_counts.append(df.count())
            return func(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(recovery, "number_within", spy_on(recovery.number_within))
    monkeypatch.setattr(repairs, "attach", spy_on(repairs.attach))
    assert recover_source_ids(sources_of(byte_camel_sv=CURRENT_EVENTS), adopted) == 7
    # Five records with charge 1 and two with charge 2 differ only in their missing source IDs.
    assert row_counts == [7, 7, len(LOADED_EVENTS) - 2]
