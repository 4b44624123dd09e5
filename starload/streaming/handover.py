"""Batch-to-streaming cutover for a fact table, without losing or duplicating records.

Records have no unique ID, and a watermark does not identify the late rows it skipped. However, a
batch load includes all of a day's records that have arrived so far. Among records with the same
date and measures, the stored ones are therefore the earliest arrivals, and skipping that many in
arrival order leaves the missing ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.files import Folder
from starload.operators.membership import bloom_prefilter
from starload.operators.ordered import running_in_time
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.facts import FactRules
from starload.plans.loading import (
    EMPTY_CONTENTS,
    Portion,
    add_facts,
    validate_source_rows,
)
from starload.plans.model import FACT_ENVIO_TAP, FACT_ROAMING, USAGE_MEASURES
from starload.plans.runs import LoadError, StepReport
from starload.plans.screening import SOURCE_ROW, is_accepted
from starload.scratch import materialize, materialize_with_count, temp_folder
from starload.sources.schemas import REGISTERED_AT
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse

# Columns used to match records to facts. Their stored values are the same under all load rules.
_MATCH_COLUMNS = {
    FACT_ROAMING: ("sk_fecha", *USAGE_MEASURES),
    FACT_ENVIO_TAP: ("sk_fecha_creacion", "cantidad_cdrs_incluidos", "monto_total_sdr"),
}


def add_missing_facts(
    warehouse: Warehouse, rules: FactRules, backlog_df: DataFrame
) -> StepReport:
    """Append backlog records missing from the table. Existing facts keep their IDs, keys and files.

    The backlog must contain every record the table was loaded from; otherwise ``LoadError`` is
    raised and nothing is stored. Its rejected rows replace the existing rejects.
    """
    table = rules.table
    validated_df = validate_source_rows(warehouse, rules, backlog_df)
    existing = warehouse.contents(table)
    valid_df = validated_df.filter(is_accepted())
    with temp_folder(warehouse.spark) as folder:
        missing_df = _find_missing_records(warehouse, table, valid_df, folder)
        pending_df = union_by_name([missing_df, validated_df.filter(~is_accepted())])
        increment = Portion.of(
            warehouse, rules, materialize(pending_df.select(f"{SOURCE_ROW}.*"), folder)
        )
        if (
            unmatched_count := existing.rows
            + increment.task_sizes.total()
            - valid_df.count()
        ):
            raise LoadError(
                f"{unmatched_count} facts of {table.name} match no record of the first batch"
            )
        return add_facts(warehouse, [increment], existing, EMPTY_CONTENTS)


def _find_missing_records(
    warehouse: Warehouse, table: Table, valid_df: DataFrame, folder: Folder
) -> DataFrame:
    """Return the source records that have no matching stored fact.

    Within each match key, facts count as -1 and sort first, and records count as +1 in arrival
    order. A record is missing if the running sum is positive at its row. Order only matters where
    records outnumber facts, so those keys are found first and a Bloom filter drops most other
    rows before the sort.
    """
    keys = _MATCH_COLUMNS[table]
    is_positive = F.col("step") > 0
    key_columns = [
        F.col(name).cast(table.schema[name].dataType).alias(name) for name in keys
    ]
    min_timestamp = F.expr("TIMESTAMP_NTZ '0001-01-01'")
    arrival = F.col(SOURCE_ROW)[REGISTERED_AT]
    facts_df = warehouse.read(table).select(
        *key_columns, *alias_columns(arrival=min_timestamp, step=F.lit(-1))
    )
    records_df = valid_df.select(
        SOURCE_ROW, *key_columns, *alias_columns(arrival=arrival, step=F.lit(1))
    )
    combined_df = union_by_name([facts_df, records_df])
    surplus_df = (
        combined_df.groupBy(*keys).agg(F.sum("step").alias("step")).filter(is_positive)
    )
    surplus_df, key_count = materialize_with_count(surplus_df, folder)
    # Sort by a hash first: the leading column is fastest to compare, and a hash rarely collides.
    combined_df = bloom_prefilter(combined_df, surplus_df, keys, key_count).withColumn(
        "group", F.xxhash64(*keys)
    )
    running_sum_df = running_in_time(
        combined_df, ["group", *keys], "arrival", {"surplus": (F.sum, "step")}
    )
    return running_sum_df.filter(is_positive).filter("surplus > 0").select(SOURCE_ROW)
