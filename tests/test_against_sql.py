"""Cross-check every job expressible in SQL against DuckDB, on sample and edge-case data."""

from functools import partial

import pytest

from starload.legacy import loads as legacy
from starload.operators.lookups import BROADCAST_ROWS_CONF
from starload.plans import (
    archive_loads,
    full_load,
    repairs,
    usage,
)
from starload.quality import charge_audits, identities, load_audits
from starload.reports import billing, prices, rates, revaluation, revenue, traffic
from starload.session import run_in_parallel
from starload.streaming import monitors
from tests.support import assert_same_table, run_crosscheck, sorted_rows

# Reports that read the star schema, so they run on a loaded warehouse as well as on the sources.
STAR_REPORTS = [
    billing.tap_daily_backlog,
    billing.tap_delivery_scorecard,
    billing.tap_send_lag,
    billing.usage_tap_reconciliation,
    prices.charges_in_tariff_currency,
    revenue.country_daily_trend,
    revenue.monthly_usage_by_country_service,
    revenue.revenue_subtotals,
    revenue.top_operators_by_country,
    traffic.usage_calendar,
]

# Jobs whose query plan changes when keys are skewed or dimensions are too large to broadcast.
SKEW_AWARE = [
    billing.tap_failure_streaks,
    billing.usage_billing_delay,
    charge_audits.mispriced_usage,
    charge_audits.usd_conversion_audit,
    identities.operator_identity_groups,
    load_audits.overcount_by_natural_keys,
    load_audits.rate_rule_comparison,
    monitors.stream_high_usage_alerts,
    revaluation.convert_usage_intraday,
    revaluation.revalue_usage_intraday,
    traffic.operator_busy_hour,
    traffic.peak_concurrent_calls,
]

# Jobs that return a subset of reloaded or updated facts, so IDs are only checked for uniqueness.
REPROCESSED_FACTS = {
    archive_loads.backfill_late_transmissions: "backfilled_transmission_facts",
    repairs.repair_unknown_keys: "repaired_usage_facts",
}


def job_name(job) -> str:
    return f"{job.__module__.split('.')[1]}.{job.__name__}"


@pytest.fixture(scope="module")
def loaded_folder(spark, odd_folder, tmp_path_factory) -> str:
    warehouse_path = str(tmp_path_factory.mktemp("loaded"))
    full_load.warehouse_full_load(spark, odd_folder, warehouse_path)
    return warehouse_path


@pytest.fixture
def on_both(spark, sample_folder, odd_folder):
    """Run a check on the sample and edge-case datasets, in parallel to save time."""
    folders = sample_folder, odd_folder
    return lambda check: run_in_parallel(
        spark, (partial(check, folder) for folder in folders)
    )


@pytest.mark.parametrize("job", REPROCESSED_FACTS, ids=job_name)
def test_reprocessed_facts_match_sql_and_have_unique_ids(spark, on_both, job):
    def check(folder: str) -> None:
        facts_df = job(spark, folder)
        assert_same_table(
            facts_df.drop("id_hecho"), run_crosscheck(folder, REPROCESSED_FACTS[job])
        )
        ids = sorted_rows(facts_df, "id_hecho")
        assert len(set(ids)) == len(ids) > 0

    on_both(check)
