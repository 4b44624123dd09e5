"""Match usage records to the billing files that contained them.

The sources have no key linking the two, so the match is inferred. A file contains its operator's
deduplicated records that arrived since the previous file, and is created within hours of the last
one. A failed file may be regenerated with the same contents. Each match is validated against the
record count and amount in the transmission log.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.numbers import zero_if_null
from starload.functions.text import fill_null
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.ordered import running_in_time
from starload.operators.relational import alias_columns, union_by_name
from starload.operators.skew import find_hot_keys
from starload.plans.usage import clean_operator_id
from starload.reports.billing import (
    read_dated_files,
    has_failed,
    was_sent,
    with_next_file,
)
from starload.scratch import materialize, materialize_with_count
from starload.session import get_shuffle_partitions
from starload.sources.operational import Source, Sources
from starload.sources.schemas import REGISTERED_AT

# Maximum time between the arrival of a file's last record and the file's creation.
_FILE_CLOSE_WINDOW = "INTERVAL 12 HOURS"

_FILE_KEY = ["id_operador", "next_file"]

# Number of records, with their file columns, that one task can sort without spilling.
_RECORDS_PER_TASK = 1_000_000


def get_original_files(sources: Sources) -> DataFrame:
    """Return one row per original file, marked ``delivered`` if it or a retry of it was sent."""
    content_cols = ["id_operador", "cantidad_cdrs_incluidos", "monto_total_sdr"]
    created = F.col("fecha_creacion")
    files = (
        read_dated_files(sources, missing_operator=None)
        .filter(F.col("id_operador") != "")
        .groupBy(*content_cols, created)
        .agg(
            *alias_columns(
                delivered=F.count_if(was_sent()) > 0, failed=F.bool_or(has_failed())
            )
        )
    )
    failures = (
        files.filter("failed")
        .groupBy(*content_cols)
        .agg(F.min(created).alias("first_failure"))
    )
    return (
        files.join(failures, content_cols, "left")
        .groupBy(
            *content_cols, F.least(created, "first_failure").alias("fecha_creacion")
        )
        .agg(F.bool_or("delivered").alias("delivered"))
    )


def _infer_file_cutoffs(records: DataFrame, files: DataFrame) -> DataFrame:
    """Infer each ``file``'s cutoff, the arrival time of its last record, where the log allows it.

    The strongest evidence is a range of records that ends shortly before the file was created and
    matches its count and amount. Next is the start of such a range for the following file, and
    last is a match on record count alone.
    """
    measures = alias_columns(count=F.lit(1), sdr=zero_if_null("monto_sdr"))
    charges = records.filter("id_operador <> ''").select(
        "id_operador", REGISTERED_AT, *measures
    )
    file_events = files.select(
        "id_operador", *alias_columns(fecha_registro="fecha_creacion"), "file"
    )
    # One pass in descending time order finds each timestamp's next file and the totals from then on.
    aggs = {
        "rest": (F.sum, "count"),
        "rest_sdr": (F.sum, "sdr"),
        "next_file": (F.min, "file"),
    }
    running_totals = running_in_time(
        union_by_name([charges, file_events]),
        ["id_operador"],
        REGISTERED_AT,
        aggs,
        descending=True,
        per_instant=True,
    )
    later_totals = alias_columns(
        later=zero_if_null("rest_before"), later_sdr=zero_if_null("rest_sdr_before")
    )
    arrivals = materialize(
        running_totals.select(*_FILE_KEY, REGISTERED_AT, "rest", *later_totals).filter(
            "rest > later"
        )
    )

    in_close_window = F.col(REGISTERED_AT) >= F.col("next_file.created") - F.expr(
        _FILE_CLOSE_WINDOW
    )
    cutoff = F.when(
        in_close_window,
        F.struct(*alias_columns(file="next_file", closed=REGISTERED_AT)),
    )
    candidate_ranges = arrivals.filter(in_close_window).select(
        "id_operador",
        *alias_columns(later=F.expr("later + next_file.records"), end=cutoff),
        F.expr("later_sdr + next_file.sdr AS wanted_sdr"),
    )
    count_offset = F.max("rest") - F.col("next_file.records")
    count_candidates = arrivals.groupBy(*_FILE_KEY).agg(count_offset.alias("later"))
    operator_totals = charges.groupBy("id_operador").agg(
        *alias_columns(later=F.sum("count"), later_sdr=F.sum("sdr"))
    )
    bounds = arrivals.select("id_operador", "later", "later_sdr", cutoff.alias("bound"))
    matches = union_by_name([candidate_ranges, count_candidates]).join(
        union_by_name([bounds, operator_totals]), ["id_operador", "later"]
    )

    is_exact = F.col("wanted_sdr") == F.col("later_sdr")
    evidence = F.array(
        F.when(F.col("next_file") == F.col("bound.file"), F.col("bound")),
        F.when(is_exact, F.col("bound")),
        F.when(is_exact, F.col("end")),
    )
    ranked = matches.select(
        "id_operador", F.posexplode(evidence).alias("strength", "closing")
    )
    best_cutoff = F.max(F.struct("strength", "closing.closed"))["closed"].alias(
        "closed"
    )
    group_keys = "id_operador", F.col("closing.file").alias("file")
    return ranked.filter("closing IS NOT NULL").groupBy(*group_keys).agg(best_cutoff)


def _fits_in_file(rank_from_end: Column) -> Column:
    return fill_null(rank_from_end <= F.col("next_file.records"), True)


def _shortfall_columns(matched_count: Column, matched_sdr: Column) -> dict[str, Column]:
    """Return columns for a file's logged count and amount minus those of its matched records."""
    return {
        "short_records": F.col("next_file.records") - matched_count,
        "short_sdr": F.col("next_file.sdr")
        - zero_if_null(matched_sdr).cast("decimal(37,4)"),
    }


def _assign_files_by_operator(
    records: DataFrame, closed_files: DataFrame, num_partitions: int
) -> DataFrame:
    """Add each record's ``next_file``, whether it ``fits`` in that file, and the file's shortfall.

    Every window's partition key includes the operator, so all of them share a single shuffle.
    """
    cutoffs = closed_files.select(
        "id_operador", *alias_columns(fecha_registro="fecha_creacion"), "file"
    )
    latest_first = F.desc_nulls_first(REGISTERED_AT)
    file_window = Window.partitionBy(*_FILE_KEY)
    next_file = F.min("file").over(
        Window.partitionBy("id_operador").orderBy(latest_first)
    )
    fits = F.col("fits")
    rank_from_end = F.count("*").over(file_window.orderBy(latest_first))
    matched_totals = F.count_if(fits), F.sum(F.when(fits, F.col("monto_sdr")))
    shortfall_cols = _shortfall_columns(
        *(agg.over(file_window) for agg in matched_totals)
    )
    return (
        union_by_name([records, cutoffs])
        .repartition(num_partitions, "id_operador")
        .withColumn("next_file", next_file)
        .filter("file IS NULL")
        .withColumn(
            "fits", F.when(F.isnotnull("next_file"), _fits_in_file(rank_from_end))
        )
        .withColumns(
            {name: F.when(fits, value) for name, value in shortfall_cols.items()}
        )
    )


def _assign_files_in_slices(records: DataFrame, closed_files: DataFrame) -> DataFrame:
    """Variant of :func:`_assign_files_by_operator` for operators and files too large for one task."""
    candidates = materialize(with_next_file(records, closed_files, F.col("file")))
    has_file = F.col("next_file").isNotNull()
    rank_agg = {"from_end": (F.sum, F.lit(1))}
    ranked = running_in_time(
        candidates.filter(has_file), _FILE_KEY, REGISTERED_AT, rank_agg, descending=True
    )
    assigned = materialize(
        ranked.withColumn("fits", _fits_in_file(F.col("from_end"))).drop("from_end")
    )
    shortfall_cols = _shortfall_columns(F.count("*"), F.sum("monto_sdr"))
    shortfalls = (
        assigned.filter("fits")
        .groupBy(*_FILE_KEY)
        .agg(*alias_columns(file=F.struct(*_FILE_KEY), **shortfall_cols))
    )
    shortfall_lookup = lookup_by_key(
        F.struct(*_FILE_KEY), shortfalls, "file", dict.fromkeys(shortfall_cols)
    )
    matched = attach(assigned.filter("fits"), shortfall_lookup)
    return union_by_name(
        [matched, assigned.filter("NOT fits"), candidates.filter(~has_file)]
    )


def match_usage_to_tap_files(spark: SparkSession, source: Source) -> DataFrame:
    """Match each deduplicated usage record to its billing file, identified by ``file_created``.

    A file is assigned the latest records up to its cutoff, never exceeding its logged record count.
    ``short_records`` and ``short_sdr`` give the remaining shortfall. ``match`` is one of:

    * ``exact``: the file's records match the logged count and amount.
    * ``approximate``: they do not; some lost their operator id or arrived as the file was closing.
    * ``missing_file``: later records fill the next file, so this record's file is not in the log.
      An operator's records are grouped by ``missing_before``, the creation time of that next file.
    * ``not_billed_yet``: the operator has closed no file since the record arrived.
    * ``no_operator``: the record has no operator id.
    """
    sources = Sources.open(spark, source)
    usage = sources.usage()
    records, record_count = materialize_with_count(
        usage.groupBy(*(name for name in usage.columns if name != REGISTERED_AT))
        .agg(*alias_columns(fecha_registro=F.min(REGISTERED_AT), copies=F.count("*")))
        .withColumn("id_operador", clean_operator_id(default=None))
    )
    log_cols = alias_columns(
        created="fecha_creacion",
        records="cantidad_cdrs_incluidos",
        sdr="monto_total_sdr",
    )
    files = materialize(
        get_original_files(sources).withColumn("file", F.struct(*log_cols, "delivered"))
    )
    closed_files = files.join(
        _infer_file_cutoffs(records, files), ["id_operador", "file"], "left"
    )
    closed_files = closed_files.withColumn(
        "fecha_creacion", F.coalesce("closed", "fecha_creacion")
    )
    closed_files = materialize(
        closed_files.select("id_operador", "fecha_creacion", "file")
    )

    has_operator = fill_null("id_operador", "") != ""
    operator_hash = F.xxhash64("id_operador")
    matchable = records.filter(has_operator)
    (hot_keys,) = find_hot_keys(matchable, operator_hash)
    is_hot = operator_hash.isin([*hot_keys])
    num_partitions = max(
        get_shuffle_partitions(spark), record_count // _RECORDS_PER_TASK
    )
    parts = [
        _assign_files_by_operator(
            matchable.filter(~is_hot), closed_files.filter(~is_hot), num_partitions
        )
    ]
    if hot_keys:
        parts.append(
            _assign_files_in_slices(
                matchable.filter(is_hot), closed_files.filter(is_hot)
            )
        )
    combined = union_by_name([*parts, records.filter(~has_operator)])

    match_status = (
        F.when(~has_operator, "no_operator")
        .when(F.isnull("next_file"), "not_billed_yet")
        .when(~F.col("fits"), "missing_file")
        .when(F.expr("short_records = 0 AND short_sdr = 0"), "exact")
        .otherwise("approximate")
    )
    matched_file = F.when(F.col("fits"), F.col("next_file"))
    file_cols = (
        matched_file[name].alias(f"file_{name}")
        for name in ("created", "records", "sdr", "delivered")
    )
    missing_before = F.when(~F.col("fits"), F.col("next_file.created"))
    shortfall_cols = "short_records", "short_sdr"
    return combined.select(
        *records.columns,
        *file_cols,
        *shortfall_cols,
        *alias_columns(missing_before=missing_before, match=match_status),
    )
