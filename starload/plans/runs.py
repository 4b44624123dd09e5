"""Run the steps of a load in order and record their metrics in the run log."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from starload.session import run_in_parallel
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUNS = "runs"
LOG_SCHEMA = """
    run_id string, job string, run_date date, table_name string, extracted bigint, rejected bigint,
    rows_added bigint, versions_closed bigint, stored_rows bigint, mark int,
    sdr_added decimal(38,4), unknown_key_rows bigint, changes map<string, map<string, bigint>>,
    seconds double, error string
"""


@dataclass
class StepReport:
    """Metrics for one load step. ``changes`` counts new and changed members per extract."""

    table_name: str
    extracted: int = 0
    rejected: int = 0
    rows_added: int = 0
    versions_closed: int = 0
    stored_rows: int = 0
    mark: int | None = None
    sdr_added: Decimal | None = None
    unknown_key_rows: int | None = None
    changes: dict[str, dict[str, int]] = field(default_factory=dict)
    seconds: float = 0.0
    error: str | None = None

    def __str__(self) -> str:
        metrics = {
            name: value
            for name, value in asdict(self).items()
            if value not in (None, {})
        }
        table_name = metrics.pop("table_name")
        return f"{table_name}: " + ", ".join(
            f"{name}={value}" for name, value in metrics.items()
        )


@dataclass(frozen=True)
class Run:
    """A finished run and the reports of its steps."""

    id: str
    steps: list[StepReport]


class LoadError(RuntimeError):
    """Raised when a load step fails. The original exception is chained."""


# Independent steps, keyed by target table.
Phase = Mapping[Table, Callable[[], StepReport]]


def run_phases(
    warehouse: Warehouse,
    job: str,
    phases: Iterable[Phase],
    run_date: date | None = None,
) -> Run:
    """Run the phases in order, with each phase's steps in parallel. A failure skips later phases.

    The run is logged in the warehouse whether it succeeds or not.
    """
    run = Run(
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", []
    )
    warehouse.root.make(RUNS)
    try:
        for phase in phases:
            steps = (
                partial(_run_step, run, table, step) for table, step in phase.items()
            )
            run_in_parallel(warehouse.spark, steps)
    finally:
        context = {"run_id": run.id, "job": job, "run_date": run_date}
        lines = (json.dumps(context | asdict(step), default=str) for step in run.steps)
        warehouse.root.create_text(f"{RUNS}/{run.id}.json", "\n".join(lines))
    return run


def _run_step(run: Run, table: Table, step: Callable[[], StepReport]) -> None:
    start_time = time.monotonic()
    report = StepReport(table.name, error="interrupted")
    try:
        report = step()
    except Exception as error:
        report.error = f"{type(error).__name__}: {error}"
        raise LoadError(f"loading {table.name} failed: {error}") from error
    finally:
        report.seconds = round(time.monotonic() - start_time, 3)
        run.steps.append(report)
        log.log(logging.ERROR if report.error else logging.INFO, "%s", report)


def read_run_log(warehouse: Warehouse, runs: Iterable[Run] | None = None) -> DataFrame:
    """Return one row per step of the given runs, or of all logged runs by default."""
    paths = [RUNS] if runs is None else [f"{RUNS}/{run.id}.json" for run in runs]
    return warehouse.spark.read.schema(LOG_SCHEMA).json(
        [warehouse.root / path for path in paths]
    )
