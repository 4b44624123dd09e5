"""Test that reloading changed days scans the sources for rejected rows only once."""

from starload.plans import changed_days
from starload.plans.facts import INITIAL_USAGE
from starload.plans.full_load import full_load
from starload.plans.model import FACT_ROAMING
from starload.plans.screening import rejects
from tests.support import sorted_rows


def test_reload_compares_and_updates_rejects_in_single_scan(
    sources_of, warehouse, monkeypatch
):
    times = ["2024-01-10", "1970-01-01", "2036-02-07", "2036-02-07"]
    events = [("A", 1, time, "1", "0", times[0]) for time in times]
    scans = []
    full_load(sources_of(byte_camel_sv=events[:3]), warehouse, facts=[INITIAL_USAGE])

    def spy_rejects(df, day):
        scans.append(df)
        return rejects(df, day)

    monkeypatch.setattr(changed_days, "rejects", spy_rejects)
    sources = sources_of(byte_camel_sv=events)
    reloaded = changed_days.reload_changed_days(sources, warehouse, [INITIAL_USAGE])
    assert reloaded == {FACT_ROAMING: []} and len(scans) == 1
    rejected_rows = sorted_rows(warehouse.read(FACT_ROAMING.rejects), "date_key")
    assert rejected_rows == [(19700101,), (20360207,), (20360207,)]
