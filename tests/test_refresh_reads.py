"""Test that a refresh scans its sources once, even when the new rows need multiple passes."""

from datetime import date

from starload.plans import incremental
from starload.plans.full_load import full_load
from starload.plans.loading import add_facts
from starload.plans.model import FACT_ROAMING
from tests.support import sorted_rows


def test_refresh_loads_facts_and_rejects_in_single_scan(
    sources_of, warehouse, monkeypatch
):
    times = ["2024-01-10", "2024-01-12", "2036-02-07"]
    events = [("A", 1, time, "1", "0", min(time, times[1])) for time in times]
    sources = sources_of(byte_camel_sv=events)
    input_files = []
    full_load(sources.registered_by(date(2024, 1, 10)), warehouse)

    def spy_add_facts(target, batches, *args):
        input_files.extend(
            path for batch in batches for path in batch.screened.inputFiles()
        )
        return add_facts(target, batches, *args)

    monkeypatch.setattr(incremental, "add_facts", spy_add_facts)
    incremental.refresh(sources, warehouse, date(2024, 1, 12))
    assert input_files and not any(
        sources.origin.folder in path for path in input_files
    )
    facts = sorted_rows(warehouse.read(FACT_ROAMING), "id_hecho", "sk_fecha")
    assert facts == [(1, 20240110), (2, 20240112)]
    assert sorted_rows(warehouse.read(FACT_ROAMING.rejects), "date_key") == [
        (20360207,)
    ]
