"""End-to-end tests of the warehouse lifecycle against a row-by-row reference implementation."""

from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

from starload.functions.dates import OPEN_END, OPEN_START, key_from_date
from starload.plans.archive_loads import warehouse_incremental_runs
from starload.plans.drills import warehouse_refresh_restart
from starload.plans.rollback import roll_back_bad_run
from tests.support import assert_rows, run_crosscheck, collect_records, sorted_rows

# Maps each dimension to (prepared extracts, natural key, tracked columns, start column, end column).
DIMENSIONS = {
    "dim_operador": ("screened_operators", "nk_id_operador", ["status"], None, None),
    "dim_tarifa": (
        "screened_tariffs",
        "nk_id_tarifa",
        ["costo_unidad", "tipo_trafico"],
        "fecha_inicio_vigencia",
        "fecha_fin_vigencia",
    ),
    "dim_tasa_cambio": (
        "screened_rates",
        "nk_id_tasa",
        ["factor_cambio"],
        "fecha_desde",
        "fecha_hasta",
    ),
}


def as_date(value: date) -> date:
    return value.date() if isinstance(value, datetime) else value


class ReferenceWarehouse:
    def __init__(self, folder: str):
        self.extracts = {
            table: [
                row
                for row in collect_records(run_crosscheck(folder, spec[0]))
                if row["fecha_corte"]
            ]
            for table, spec in DIMENSIONS.items()
        }
        self.usage = collect_records(run_crosscheck(folder, "all_usage"))
        self.log = collect_records(run_crosscheck(folder, "screened_transmissions"))
        self.days = sorted(
            {row["fecha_corte"] for rows in self.extracts.values() for row in rows}
        )
        self.versions = {table: defaultdict(list) for table in DIMENSIONS}
        self.facts = {"fact_roaming": [], "fact_envio_tap": []}

    def all_versions(self, table: str) -> list[dict]:
        return [
            version for history in self.versions[table].values() for version in history
        ]

    def mark(self, table: str) -> int:
        return max((day for day, _, _ in self.facts[table]), default=19000101)

    def run(self, day: date) -> list[tuple]:
        is_initial = day == self.days[0]
        report = [self.refresh(table, day, is_initial) for table in DIMENSIONS]
        for table, build_facts in zip(
            self.facts, (self.usage_facts, self.transmission_facts)
        ):
            added = list(build_facts(day, is_initial, self.mark(table)))
            self.facts[table] += added
            totals = sum(sdr for _, sdr, _ in added), sum(
                not resolved for _, _, resolved in added
            )
            stored_rows = len(self.facts[table])
            report.append(
                (day, table, len(added), 0, stored_rows, self.mark(table), *totals)
            )
        return report

    def refresh(self, table: str, day: date, is_initial: bool) -> tuple:
        _, natural_key, tracked_cols, start_col, end_col = DIMENSIONS[table]
        added, closed = int(is_initial), 0
        for row in self.extracts[table]:
            if row["fecha_corte"] != day or row["outcome"] != "accepted":
                continue
            history = self.versions[table][row[natural_key]]
            current = next(
                (version for version in history if version["end"] == OPEN_END), None
            )
            if current and all(
                current[column] == row[column] for column in tracked_cols
            ):
                continue
            if current:
                current["end"], closed = day - timedelta(1), closed + 1
            valid_from = as_date(row.get(start_col, OPEN_START)) if is_initial else day
            history.append(
                row | {"start": valid_from, "end": as_date(row.get(end_col, OPEN_END))}
            )
            added += 1
        return (
            day,
            table,
            added,
            closed,
            len(self.all_versions(table)) + 1,
            None,
            None,
            None,
        )

    def knows(
        self, table: str, natural_key, event_time: datetime, is_initial: bool
    ) -> bool:
        if is_initial:
            normalized = (
                natural_key.strip().upper()
                if isinstance(natural_key, str)
                else natural_key
            )
            return normalized in self.versions[table]
        history = self.versions[table].get(natural_key, [])
        return any(
            version["start"] <= event_time.date() <= version["end"]
            for version in history
        )

    def usage_facts(self, day: date, is_initial: bool, watermark: int):
        periods = [
            (
                rate["start"],
                datetime.max if is_initial else datetime.combine(rate["end"], time.min),
            )
            for rate in self.all_versions("dim_tasa_cambio")
            if rate["moneda_origen"] == "SDR"
            and (is_initial or rate["moneda_destino"] == "USD")
        ]
        for row in self.usage:
            event_time = row["fecha_transaccion"]
            date_key = key_from_date(event_time) if event_time else -1
            is_valid = event_time is None or 2020 <= event_time.year <= 2030
            if (
                is_valid
                and row["fecha_registro"].date() <= day
                and (is_initial or date_key > watermark)
            ):
                resolved = (
                    event_time is not None
                    and self.knows(
                        "dim_operador", row["id_operador"], event_time, is_initial
                    )
                    and self.knows(
                        "dim_tarifa", row["id_tarifa_aplicada"], event_time, is_initial
                    )
                    and any(
                        start <= event_time.date() and event_time <= end
                        for start, end in periods
                    )
                )
                yield date_key, row["monto_sdr"] or 0, resolved

    def transmission_facts(self, day: date, is_initial: bool, watermark: int):
        for row in self.log:
            date_key = row["sk_fecha_creacion"]
            created_at = row["fecha_creacion"]
            is_eligible = (
                row["fit_at_first"]
                if is_initial
                else row["fit_later"] and date_key > watermark
            )
            if is_eligible and row["fecha_registro"].date() <= day:
                has_dates = (
                    created_at is not None and row["fecha_envio_ftp"] is not None
                )
                resolved = has_dates and self.knows(
                    "dim_operador", row["id_operador"], created_at, is_initial
                )
                yield date_key, row["monto_total_sdr"] or 0, resolved

    def rows_per_day(self) -> list[tuple]:
        amounts = defaultdict(list)
        for table in DIMENSIONS:
            for start in [
                OPEN_START,
                *(version["start"] for version in self.all_versions(table)),
            ]:
                amounts[table, key_from_date(start)].append(0)
        for table, facts in self.facts.items():
            for day, sdr, _ in facts:
                amounts[table, day].append(sdr)
        return [
            (
                table,
                day,
                len(values),
                len(values),
                sum(values) if table in self.facts else None,
            )
            for (table, day), values in amounts.items()
        ]


def test_incremental_runs_match_reference(spark, folder):
    reference = ReferenceWarehouse(folder)
    expected = [row for day in reference.days for row in reference.run(day)]
    assert_rows(sorted_rows(warehouse_incremental_runs(spark, folder)), expected)


def test_restarted_refresh_matches_uninterrupted_refresh(spark, folder):
    reference = ReferenceWarehouse(folder)
    reference.run(reference.days[0])
    reference.run(reference.days[-1])
    assert_rows(
        sorted_rows(warehouse_refresh_restart(spark, folder)), reference.rows_per_day()
    )


def test_rollback_is_equivalent_to_skipping_the_run(spark, odd_folder):
    def compute_metrics(skipped: set[int]) -> list[tuple]:
        reference = ReferenceWarehouse(odd_folder)
        open_counts = Counter()
        unresolved_counts = Counter()
        for day in (
            day for index, day in enumerate(reference.days) if index not in skipped
        ):
            reference.run(day)
        for table in DIMENSIONS:
            starts = (
                v["start"]
                for v in reference.all_versions(table)
                if v["end"] == OPEN_END
            )
            open_counts.update(
                (table, key_from_date(start)) for start in (OPEN_START, *starts)
            )
        for table, facts in reference.facts.items():
            unresolved_counts.update(
                (table, day) for day, _, resolved in facts if not resolved
            )
        return [
            (
                *key,
                rows,
                *(
                    (open_counts[key], None)
                    if sdr is None
                    else (None, unresolved_counts[key])
                ),
                sdr,
            )
            for table, day, rows, _, sdr in reference.rows_per_day()
            for key in [(table, day)]
        ]

    actual = roll_back_bad_run(spark, odd_folder, bad_date=date(2024, 1, 16))
    phases = {"loaded": set(), "undone": {1, 2, 3}, "resumed": {1}}
    expected = [
        (phase, *row)
        for phase, skipped in phases.items()
        for row in compute_metrics(skipped)
    ]
    assert_rows(sorted_rows(actual), expected)
