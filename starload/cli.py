"""Command-line interface: ``python -m starload COMMAND``."""

import argparse
import logging
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload.functions.dates import ONE_DAY, Calendar, date_from_key
from starload.legacy import migration
from starload.legacy import model as legacy_model
from starload.legacy.loads import legacy_load
from starload.legacy.model import open_legacy_warehouse
from starload.models import charges, failures, forecast, segments
from starload.operators.constraints import ConstraintError
from starload.plans import operator_history, upkeep
from starload.plans.adoption import import_star
from starload.plans.calendar import get_stored_calendar
from starload.plans.calendar_extension import widen_calendar
from starload.plans.changed_days import reload_changed_days
from starload.plans.compaction import compact
from starload.plans.deliveries import LANDED_USAGE, ingest_delivery
from starload.plans.dimensions import OPERATOR, TARIFF
from starload.plans.export import declare_star, export_star, sync_star
from starload.plans.file_updates import merge_transmissions
from starload.plans.flattening import flatten_month, months_with_usage
from starload.plans.full_load import full_load, warehouse_strict_load
from starload.plans.incremental import backfill, refresh
from starload.plans.loading import describe_tables, get_high_watermark
from starload.plans.model import FACTS, STAR
from starload.plans.publication import DEFAULT_NAMESPACE, Publication
from starload.plans.recovery import recover_source_ids
from starload.plans.repairs import rekey_facts, repair_usage_keys, store_edited_history
from starload.plans.retention import archive_usage, read_live_and_archived
from starload.plans.rollback import roll_back
from starload.plans.runs import LoadError, read_run_log
from starload.plans.splicing import (
    LATE_OPERATORS,
    LATE_RATES,
    LATE_TARIFFS,
    register_applied_extracts,
    backfill_extract,
)
from starload.plans.star import StarSource, StoredStar
from starload.quality import charge_audits, checks, identities, load_audits, profiles
from starload.quality.reconciliation import reconcile_usage
from starload.reports import (
    activity,
    billing,
    matching,
    prices,
    rates,
    revenue,
    traffic,
)
from starload.reports.revaluation import convert_usage_intraday, revalue_usage_intraday
from starload.scratch import temp_folder
from starload.session import get_session
from starload.sources.database import Database
from starload.sources.operational import SourceError, Sources
from starload.sources.schemas import (
    ARCHIVES,
    COUNTRIES,
    EXTRACT_DAY,
    FEEDS,
    RATES,
    TRANSMISSIONS,
)
from starload.sources.warehouse import Warehouse, WriteConflict
from starload.streaming import loads, monitors
from starload.streaming.awaiting import AwaitingTariffs
from starload.streaming.jobs import LandingFolder

log = logging.getLogger(__name__)

# Environment variables with this prefix become JDBC options: STARLOAD_JDBC_USER sets ``user``.
JDBC_OPTION_PREFIX = "STARLOAD_JDBC_"

REPORTS = {
    report.__name__: report
    for report in (
        activity.approx_active_members,
        billing.tap_daily_backlog,
        billing.tap_delivery_scorecard,
        billing.tap_failure_streaks,
        billing.tap_send_lag,
        billing.usage_billing_delay,
        billing.usage_tap_reconciliation,
        charge_audits.mispriced_usage,
        charge_audits.tariff_use_audit,
        charge_audits.usage_audit_sample,
        charge_audits.usd_conversion_audit,
        charges.estimate_usage_charges,
        checks.check_column_rules,
        checks.check_foreign_keys,
        checks.check_primary_keys,
        convert_usage_intraday,
        failures.tap_failure_model,
        forecast.operator_traffic_forecast,
        identities.operator_identity_groups,
        load_audits.backfill_recovery_curve,
        load_audits.overcount_by_natural_keys,
        load_audits.rate_rule_comparison,
        load_audits.tariff_history_audit,
        load_audits.unknown_operator_causes,
        load_audits.usage_lost_by_mark,
        matching.match_usage_to_tap_files,
        migration.compare_models_tap_totals,
        operator_history.operator_extract_changes,
        prices.charge_percentiles,
        prices.charges_in_tariff_currency,
        prices.price_change_impact,
        prices.tariffs_at_month_ends,
        profiles.approx_arrival_delay,
        profiles.approx_heavy_operator_tariffs,
        profiles.profile_fact_sources,
        profiles.repeated_usage_records,
        rates.cross_rates_to_usd,
        rates.daily_rate_table,
        rates.latest_rate_per_pair,
        rates.rate_validity_timeline,
        revalue_usage_intraday,
        revenue.country_daily_trend,
        revenue.monthly_usage_by_country_service,
        revenue.operator_monthly_growth,
        revenue.revenue_subtotals,
        revenue.tariff_revenue_concentration,
        revenue.top_operators_by_country,
        revenue.usage_by_status_then_and_now,
        segments.operator_segments,
        traffic.operator_busy_hour,
        traffic.operator_service_mix,
        traffic.operator_silent_periods,
        traffic.operator_traffic_spikes,
        traffic.peak_concurrent_calls,
        traffic.usage_by_kind_of_day,
        traffic.usage_calendar,
    )
}
STREAMS = {
    job.name: job
    for job in (
        loads.USAGE_FACTS,
        loads.TRANSMISSION_FACTS,
        loads.TARIFF_HISTORY,
        monitors.HOURLY_USAGE_JOB,
        monitors.DROP_REDELIVERED_JOB,
        monitors.UNBILLED_BALANCE_JOB,
        monitors.build_high_usage_alerts_job(),
    )
}
TABLES = {table.name: table for table in STAR}
VERSIONED_DIMENSIONS = {
    dimension.table.name: dimension for dimension in (OPERATOR, TARIFF)
}


def _create_database(url: str) -> Database:
    options = {
        name.removeprefix(JDBC_OPTION_PREFIX).lower(): value
        for name, value in os.environ.items()
        if name.startswith(JDBC_OPTION_PREFIX)
    }
    return Database(url, options)


def _sources(spark: SparkSession, location: str) -> Sources:
    if location.startswith("jdbc:"):
        return Sources(spark, _create_database(location))
    return Sources.open(spark, location)


@contextmanager
def _snapshot_sources(
    spark: SparkSession, location: str, watermark: int = -1
) -> Iterator[Sources]:
    """Yield sources that stay stable for the duration of a load.

    For a database, the days after the watermark are staged in a temporary folder.
    """
    sources = _sources(spark, location)
    if not isinstance(sources.origin, Database):
        yield sources
        return
    if watermark > 0:
        sources = sources.timed_from(date_from_key(watermark) + ONE_DAY)
    with temp_folder(spark) as folder:
        yield sources.land(folder.path, [COUNTRIES, *ARCHIVES, *FEEDS])


def _show(df: DataFrame) -> None:
    df.show(100, truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _full_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the entire star schema from the sources."""
    warehouse = Warehouse(spark, args.warehouse)
    calendar = args.calendar and Calendar(*args.calendar)
    with _snapshot_sources(spark, args.source) as sources:
        if args.strict:
            outcomes_df = warehouse_strict_load(spark, sources, warehouse, calendar)
            _show(outcomes_df.orderBy("table_name", "outcome"))
            if not outcomes_df.filter("NOT written").isEmpty():
                raise LoadError("some source rows break a rule, so nothing was loaded")
        else:
            full_load(sources, warehouse, calendar=calendar)
    _show(describe_tables(warehouse, STAR))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an incremental load: version the dimensions and append new days to the fact tables."""
    warehouse = Warehouse(spark, args.warehouse)
    watermark = min(get_high_watermark(warehouse, fact) for fact in FACTS)
    with _snapshot_sources(spark, args.source, watermark) as sources:
        for feed in sources.unpartitioned_feeds():
            log.warning(
                "%s has no folders by day, so every refresh scans all of it", feed
            )
        refresh(sources, warehouse, args.run_date)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the days after a watermark to pick up late-arriving rows."""
    with _snapshot_sources(spark, args.source, args.mark) as sources:
        backfill(sources, Warehouse(spark, args.warehouse), args.mark)


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload only the days whose facts differ from the sources."""
    with _snapshot_sources(spark, args.source) as sources:
        reload_changed_days(sources, Warehouse(spark, args.warehouse))


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the refreshes run on or after a given day."""
    for day in roll_back(Warehouse(spark, args.warehouse), args.day):
        log.info("the run of %s is undone", day)


def _extend_calendar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extend the calendar and load the facts previously rejected as outside its range."""
    widen_calendar(Warehouse(spark, args.warehouse), args.first_day, args.last_day)


def _splice(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill one day's archived extract into the dimension history, however late it arrives."""
    sources = _sources(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    if args.tariffs and args.exchange_rates:
        raise LoadError(
            "one extract is spliced at a time: of tariffs or of exchange rates"
        )
    target = LATE_TARIFFS if args.tariffs else LATE_OPERATORS
    target = LATE_RATES if args.exchange_rates else target
    dimension = target.dimension
    if args.day not in sources.extract_days(dimension.source):
        raise SourceError(f"the archive has no {dimension.source} of {args.day}")
    if args.others_applied:
        archive = dimension.archive(sources)
        register_applied_extracts(
            warehouse, archive.filter(archive[EXTRACT_DAY] != args.day), target
        )
    extract = dimension.extract(sources.from_extracts({dimension.source: args.day}))
    backfill_extract(warehouse, extract, args.day, target)


def _rekey(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rekey facts to the dimension version valid on their date after a history edit or backfill."""
    dimension = VERSIONED_DIMENSIONS[args.dimension]
    with Warehouse(spark, args.warehouse).all_or_nothing() as transaction:
        if args.edited:
            origin = _sources(spark, args.edited).origin
            table = dimension.table
            store_edited_history(
                transaction, dimension, origin.read(spark, table.name, table.schema)
            )
        for fact in (
            fact for fact in FACTS if dimension.table.key in fact.foreign_keys
        ):
            rekey_facts(transaction, dimension, fact)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a delivery to the landed usage, skipping records ingested by earlier deliveries."""
    usage_df = _sources(spark, args.source).usage()
    ingest_delivery(Warehouse(spark, args.warehouse), usage_df, args.run_date)


def _merge_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert billing files from the transmission log: insert new ones, update those since sent."""
    transmissions_df = _sources(spark, args.source).table(TRANSMISSIONS)
    merge_transmissions(Warehouse(spark, args.warehouse), transmissions_df, args.number)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive usage older than a given month."""
    archive_usage(Warehouse(spark, args.warehouse), args.month)


def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite months of the denormalized reporting table."""
    warehouse = Warehouse(spark, args.warehouse)
    for month in args.months or months_with_usage(warehouse):
        flatten_month(warehouse, month)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the star schema as catalog tables, or incrementally update the published tables."""
    warehouse = Warehouse(spark, args.warehouse)
    star = STAR
    if args.legacy:
        warehouse = open_legacy_warehouse(spark, warehouse)
        star = legacy_model.STAR
    publication = Publication(warehouse, args.namespace, star)
    if args.changes:
        log.info("%s", publication.catch_up())
    else:
        publication.publish()


def _await_tariffs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream available usage and tariff extracts, buffering records until their version arrives."""
    job = AwaitingTariffs(Warehouse(spark, args.warehouse))
    (job.finish if args.finish else job.catch_up)(
        Sources(spark, LandingFolder(args.source))
    )


def _legacy_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the legacy star schema from the sources."""
    with _snapshot_sources(spark, args.source) as sources:
        legacy_load(
            sources,
            open_legacy_warehouse(spark, args.warehouse),
            run_date=args.run_date,
        )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a star schema written by another system, preserving its keys and history."""
    warehouse = Warehouse(spark, args.warehouse)
    star = STAR
    if args.legacy:
        warehouse = open_legacy_warehouse(spark, warehouse)
        star = legacy_model.STAR
    import_star(_sources(spark, args.source).origin, warehouse, star)
    _show(describe_tables(warehouse, star))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the foreign keys of stored usage using late-arriving operators and tariffs."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.ids_from:
        recover_source_ids(_sources(spark, args.ids_from), warehouse)
    repaired_df = repair_usage_keys(warehouse)
    _show(repaired_df.groupBy("operator_repaired", "tariff_repaired").count())


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List usage records that are missing or duplicated in the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    stored = read_live_and_archived(warehouse), get_stored_calendar(warehouse)
    _write_or_show(reconcile_usage(_sources(spark, args.source), *stored), args.output)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate the stored legacy star schema to the current model."""
    legacy = open_legacy_warehouse(spark, args.warehouse)
    warehouse = Warehouse(spark, args.warehouse)
    rates_df = _sources(spark, args.rates).table(RATES) if args.rates else None
    migration.migrate(legacy, warehouse, rates_df, args.cut_over)
    _show(migration.reconcile_migration(legacy, warehouse))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in the source folder."""
    streams = Sources(spark, LandingFolder(args.source))
    warehouse = Warehouse(spark, args.warehouse)
    jobs = loads.TAKING_OVER if args.take_over else STREAMS
    if args.job not in jobs:
        raise LoadError(f"{args.job} loads no fact table that it could take over")
    jobs[args.job].start(streams, warehouse, args.every).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, check or model."""
    report = REPORTS[args.report]
    if args.source.startswith("jdbc:") or not Warehouse.exists(spark, args.source):
        source = _sources(spark, args.source).timed_from(args.since)
    elif report.__annotations__["source"] is StarSource:
        source = StoredStar(Warehouse(spark, args.source), args.since)
    else:
        raise SourceError(f"{args.report} reads the source tables, not a warehouse")
    _write_or_show(report(spark, source), args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the star schema to a relational database."""
    export_star(
        Warehouse(spark, args.warehouse), STAR, _create_database(args.url), args.create
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally sync expired versions, new versions and new facts to a relational database."""
    if args.create:
        declare_star(spark, STAR, _create_database(args.url))
    changes = sync_star(
        Warehouse(spark, args.warehouse), _create_database(args.url), args.keys_only
    )
    for table, row_counts in changes.items():
        log.info("%s: %d rows inserted, %d closed", table, *row_counts)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left by loads and list unreferenced folders."""
    warehouse = Warehouse(spark, args.warehouse)
    sinks = (
        monitors.FIRST_DELIVERIES_TABLE,
        monitors.UNTIMELY_USAGE_TABLE,
        monitors.ALERTS_TABLE,
    )
    tables = [*STAR, *(table.rejects for table in STAR), *sinks, LANDED_USAGE]
    for table in tables:
        compact(warehouse, table)
    print(*upkeep.find_unreferenced_folders(warehouse, tables), sep="\n")


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show control totals, rejected rows and recent run log entries, and check key integrity."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.holds(STAR[0]):
        raise LoadError(f"{args.warehouse} holds no warehouse")
    _show(describe_tables(warehouse, STAR))
    _show(
        upkeep.summarise_rejects(warehouse).orderBy(
            "table_name", "reason", "column_name"
        )
    )
    _show(
        read_run_log(warehouse)
        .drop("changes")
        .orderBy("run_id", "table_name", ascending=False)
    )
    if violations := upkeep.find_integrity_violations(warehouse).collect():
        raise ConstraintError(f"the stored keys are unsound: {violations}")


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a table."""
    _show(upkeep.preview(Warehouse(spark, args.warehouse), TABLES[args.table]))


_ARGUMENTS = {
    "source": {"help": "a folder of Parquet tables, or a JDBC URL"},
    "warehouse": {"help": "the warehouse's folder"},
    "mark": {"type": int, "help": "the last day to leave as it is, as yyyyMMdd"},
    "day": {"type": date.fromisoformat},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "month": {"type": int, "help": "the first month to keep, as yyyyMM"},
    "months": {
        "type": int,
        "nargs": "*",
        "help": "as yyyyMM; default: all that have usage",
    },
    "number": {
        "type": int,
        "help": "the number under which this run's changes are recorded",
    },
    "dimension": {"choices": VERSIONED_DIMENSIONS},
    "job": {"choices": STREAMS},
    "report": {
        "choices": REPORTS,
        "metavar": "report",
        "help": ", ".join(sorted(REPORTS)),
    },
    "table": {"choices": TABLES},
    "url": {"help": "the target's JDBC URL"},
    "--strict": {
        "action": "store_true",
        "help": "load nothing if any row breaks a rule",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--rates": {"help": "a source that still has the exchange rates"},
    "--cut-over": {
        "type": int,
        "help": "the last day that the older star holds, as yyyyMMdd",
    },
    "--legacy": {"action": "store_true", "help": "the tables follow the older model"},
    "--every": {
        "help": "an interval such as '1 minute'; default: stop when nothing is left"
    },
    "--take-over": {
        "action": "store_true",
        "help": "continue a fact table loaded in batch",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "leave out usage and files before this day",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; default: show its first rows"
    },
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    },
    "--tariffs": {
        "action": "store_true",
        "help": "the extract is of tariffs, not operators",
    },
    "--exchange-rates": {
        "action": "store_true",
        "help": "the extract is of exchange rates",
    },
    "--others-applied": {
        "action": "store_true",
        "help": "loads have applied the other extracts",
    },
    "--ids-from": {"help": "a source in which to find the ids that adopted facts lack"},
    "--edited": {"help": "a folder or JDBC URL with an edited copy of the dimension"},
    "--namespace": {"default": DEFAULT_NAMESPACE},
    "--changes": {
        "action": "store_true",
        "help": "write only what the published tables lack",
    },
    "--finish": {"action": "store_true", "help": "no further extract will come"},
    "--keys-only": {
        "action": "store_true",
        "help": "do not read the copy to compare its values",
    },
    "--create": {"action": "store_true", "help": "declare the tables first"},
}
_COMMANDS = {
    "full-load": (_full_load, ["source", "warehouse", "--strict", "--calendar"]),
    "refresh": (_refresh, ["source", "warehouse", "--run-date"]),
    "backfill": (_backfill, ["source", "warehouse", "mark"]),
    "reload": (_reload, ["source", "warehouse"]),
    "roll-back": (_roll_back, ["warehouse", "day"]),
    "extend-calendar": (_extend_calendar, ["warehouse", "first_day", "last_day"]),
    "splice": (
        _splice,
        [
            "source",
            "warehouse",
            "day",
            "--tariffs",
            "--exchange-rates",
            "--others-applied",
        ],
    ),
    "rekey": (_rekey, ["warehouse", "dimension", "--edited"]),
    "land": (_land, ["source", "warehouse", "--run-date"]),
    "merge-files": (_merge_files, ["source", "warehouse", "number"]),
    "await-tariffs": (_await_tariffs, ["source", "warehouse", "--finish"]),
    "stream": (_stream, ["job", "source", "warehouse", "--every", "--take-over"]),
    "report": (_report, ["report", "source", "--since", "--output"]),
    "status": (_status, ["warehouse"]),
    "preview": (_preview, ["warehouse", "table"]),
    "compact": (_compact, ["warehouse"]),
    "export": (_export, ["warehouse", "url", "--create"]),
    "sync": (_sync, ["warehouse", "url", "--create", "--keys-only"]),
    "publish": (_publish, ["warehouse", "--namespace", "--legacy", "--changes"]),
    "flatten": (_flatten, ["warehouse", "months"]),
    "archive": (_archive, ["warehouse", "month"]),
    "adopt": (_adopt, ["source", "warehouse", "--legacy"]),
    "repair": (_repair, ["warehouse", "--ids-from"]),
    "reconcile": (_reconcile, ["source", "warehouse", "--output"]),
    "legacy-load": (_legacy_load, ["source", "warehouse", "--run-date"]),
    "migrate": (_migrate, ["warehouse", "--rates", "--cut-over"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 on failure so that schedulers can detect it."""
    parser = argparse.ArgumentParser(prog="starload")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    try:
        args.run(get_session(f"starload {args.command}"), args)
    except (LoadError, SourceError, ConstraintError, WriteConflict) as error:
        log.error("%s", error)
        return 1
    return 0
