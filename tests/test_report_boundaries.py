"""Boundary tests for reports, using small synthetic inputs and hand-calculated results."""

from datetime import date, datetime

from starload.reports.billing import tap_daily_backlog, tap_failure_streaks
from starload.reports.revenue import revenue_subtotals
from starload.reports.traffic import operator_busy_hour
from tests.support import sorted_rows, write_sources

PARTNERS = {
    "pais": [("SV", "El Salvador", "503")],
    "operadores": [("A", "First", "ACTIVO", "SV"), ("B", "Second", "ACTIVO", "SV")],
    "tarifas": [(1, "SMS", "1", "SDR", "2023-01-01", None)],
}


def make_transmission(operator, created, sent=None, status="PEN", sdr=1) -> tuple:
    return operator, created, sent, status, 1, sdr, 1, created


def make_event(operator, time, sdr=1, tariff=1) -> tuple:
    return operator, tariff, time, sdr, sdr, "2024-05-01"


def test_backlog_includes_creation_date_and_excludes_send_date(spark, tmp_path):
    log = [
        make_transmission("A", "2024-02-28 23:59:59.999999", "2024-03-01", sdr=10),
        make_transmission("A", "2024-02-29", "2024-02-29 23:00", sdr=200),
        make_transmission("B", "2024-02-29", sdr=None),
        make_transmission("B", "2024-03-02", "2024-02-27", sdr=300),
        make_transmission("UNLISTED", "2024-03-02", sdr=5),
    ]
    folder = write_sources(tmp_path, **PARTNERS, byte_envio_tap_log=log)
    assert sorted_rows(tap_daily_backlog(spark, folder)) == [
        ("N/A", date(2024, 3, 2), 1, 5, 0),
        ("SV", date(2024, 2, 28), 1, 10, 0),
        ("SV", date(2024, 2, 29), 2, 10, 1),
        ("SV", date(2024, 3, 1), 1, 0, 1),
        ("SV", date(2024, 3, 2), 1, 0, 2),
    ]


def test_failure_streak_ends_only_on_success_and_success_sorts_first_on_ties(
    spark, tmp_path
):
    outcomes = [
        (1, "ERR"),
        (2, "PEN"),
        (2, " rech"),
        (3, "ERR"),
        (4, "ERR"),
        (4, "ENV"),
    ]
    outcomes += [(5, "ERR"), (5, "ERR")]
    log = [
        make_transmission("A", f"2024-01-0{day}", status=status)
        for day, status in outcomes
    ]
    log += [make_transmission("B", "2024-01-01", status="ERR")] * 2
    folder = write_sources(tmp_path, byte_envio_tap_log=log)
    assert sorted_rows(tap_failure_streaks(spark, folder)) == [
        ("A", datetime(2024, 1, 1), datetime(2024, 1, 3), 3, 3, datetime(2024, 1, 4)),
        ("A", datetime(2024, 1, 4), datetime(2024, 1, 5), 3, 3, None),
    ]


def test_busy_hour_spans_month_boundary_and_is_end_exclusive(spark, tmp_path):
    times = [
        "2024-01-05",
        "2024-01-31 23:30",
        "2024-02-01 00:29:59.999999",
        "2024-02-01 00:30",
    ]
    times += ["2024-02-09"] * 2
    folder = write_sources(
        tmp_path, byte_camel_sv=[make_event("A", time) for time in times]
    )
    assert sorted_rows(operator_busy_hour(spark, folder)) == [
        ("A", 202401, datetime(2024, 1, 31, 23, 30), 2, 2),
        ("A", 202402, datetime(2024, 2, 1, 0, 29, 59, 999999), 2, 4),
    ]


def test_subtotals_sum_measures_and_count_distinct_operators(spark, tmp_path):
    events = [
        make_event("A", "2024-03-31 23:59:59.999999", 1),
        make_event("A", "2024-04-01", 2),
    ]
    events += [make_event(None, "2024-04-01", 4, tariff=None), make_event("B", None, 8)]
    folder = write_sources(tmp_path, **PARTNERS, byte_camel_sv=events)
    subtotals = {
        row[:3]: row[3:6] for row in sorted_rows(revenue_subtotals(spark, folder))
    }
    assert sum(records for records, _, _ in subtotals.values()) == 3 * 16
    assert subtotals["2024-Q1", "all", "all"] == (1, 1, 1)
    assert subtotals["2024-Q2", "all", "all"] == (2, 2, 6)
    assert subtotals["2024-04", "N/A", "N/A"] == (1, 1, 4)
    assert subtotals["2024", "SV", "all"] == (2, 1, 3)
    assert subtotals["all", "all", "all"] == (3, 2, 7)
