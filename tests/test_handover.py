"""Test that the batch-to-streaming handover inserts exactly the facts missing from batch loads."""

from datetime import date

import pytest
from starload.operators.ordered import running_in_time
from starload.plans.dimensions import OPERATOR
from starload.plans.facts import INITIAL_TRANSMISSIONS
from starload.plans.full_load import full_load
from starload.plans.model import FACT_ENVIO_TAP, FACT_ROAMING
from starload.plans.screening import accepted
from starload.sources.schemas import SCHEMAS, TRANSMISSIONS
from starload.streaming import handover
from starload.streaming.handover import add_missing_facts


def make_transmission(operator_id: str, created_day: int, arrival_day: int) -> tuple:
    values = {
        "id_operador": operator_id,
        "fecha_creacion": f"2024-01-{created_day:02}",
        "monto_total_sdr": "5",
        "fecha_registro": f"2024-01-{arrival_day:02}",
    }
    return tuple(map(values.get, SCHEMAS[TRANSMISSIONS].names))


def test_sorts_only_groups_with_missing_records(sources_of, warehouse, monkeypatch):
    transmissions = [make_transmission("A", day, day) for day in range(1, 21)] + [
        make_transmission("A", 3, 25)
    ]
    sources = sources_of(byte_envio_tap_log=transmissions)
    rules = INITIAL_TRANSMISSIONS
    row_counts = []
    full_load(sources.registered_by(date(2024, 1, 20)), warehouse, [OPERATOR], [rules])

    def spy_running_in_time(df, *args):
        row_counts.append(df.count())
        return running_in_time(df, *args)

    monkeypatch.setattr(handover, "running_in_time", spy_running_in_time)
    assert add_missing_facts(warehouse, rules, rules.extract(sources)).rows_added == 1
    assert row_counts == [3]
