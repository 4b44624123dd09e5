"""Full SCD Type 2 operator history, rebuilt from the archived extracts.

The warehouse dimension tracks only status changes and never closes a deleted operator. These
jobs track all attributes as well as deletions. Operators are identified by their raw id.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_END
from starload.functions.text import clean_text, fill_null
from starload.operators.relational import literal_table, alias_columns
from starload.sources.operational import Source, Sources
from starload.sources.schemas import DATE, EXTRACT_DAY, INT, OPERATORS, TEXT, schema_of
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

ATTRIBUTES = ("nombre_operador", "status", "id_pais")

OPERATOR_HISTORY = Table(
    "operator_history",
    {
        "id_operador": TEXT,
        "version_no": INT,
        **dict.fromkeys(ATTRIBUTES, TEXT),
        "valid_from": DATE,
        "valid_to": DATE,
    },
)


def detect_state_changes(extracts: DataFrame, extract_dates: list[date]) -> DataFrame:
    """Return a row for each change of an operator's cleaned attributes from ``old`` to ``new``.

    A null state means the operator is absent. ``extract_dates`` lists all extract dates in order.
    An operator has at most one row per extract, so the single shuffle by id is not skewed.
    """
    next_extract_dates = literal_table(
        extracts.sparkSession,
        pairwise(extract_dates),
        schema_of(fecha_corte=DATE, next_extract=DATE),
    )
    operator_window = Window.partitionBy("id_operador").orderBy(EXTRACT_DAY)
    snapshots = extracts.join(
        F.broadcast(next_extract_dates), EXTRACT_DAY, "left"
    ).withColumns(
        {
            "state": F.struct(*(clean_text(name).alias(name) for name in ATTRIBUTES)),
            "vanishes": ~F.lead(EXTRACT_DAY)
            .over(operator_window)
            .eqNullSafe(F.col("next_extract")),
        }
    )
    state_event = F.struct(*alias_columns(fecha_corte=EXTRACT_DAY, new="state"))
    delete_event = F.struct(*alias_columns(fecha_corte="next_extract", new=F.lit(None)))
    events = F.when(F.col("vanishes"), F.array(state_event, delete_event)).otherwise(
        F.array(state_event)
    )
    return (
        snapshots.select("id_operador", F.inline(events))
        .withColumn("old", F.lag("new").over(operator_window))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
    )


def operator_extract_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return a change feed between consecutive extracts: new, removed, status or other."""
    sources = Sources.open(spark, source)
    extract_dates = sources.extract_days(OPERATORS)
    changes = detect_state_changes(sources.archive(OPERATORS), extract_dates)
    old, new = F.col("old"), F.col("new")
    is_changed = {
        name: old.isNotNull() & new.isNotNull() & ~old[name].eqNullSafe(new[name])
        for name in ATTRIBUTES
    }
    change_type = F.when(old.isNull(), "new").when(new.isNull(), "removed")
    return changes.filter(
        F.col(EXTRACT_DAY) > F.lit(min(extract_dates, default=OPEN_END))
    ).select(
        EXTRACT_DAY,
        "id_operador",
        *alias_columns(
            change=change_type.when(is_changed["status"], "status").otherwise("other"),
            old_status=old["status"],
            new_status=new["status"],
            name_changed=is_changed["nombre_operador"],
            country_changed=is_changed["id_pais"],
        ),
    )


def rebuild_operator_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write one version per sequence of consecutive extracts in which an operator is unchanged."""
    sources = Sources.open(spark, source)
    changes = detect_state_changes(
        sources.archive(OPERATORS), sources.extract_days(OPERATORS)
    )
    operator_window = Window.partitionBy("id_operador").orderBy(EXTRACT_DAY)
    versions = (
        changes.withColumn(
            "valid_to",
            fill_null(F.lead(EXTRACT_DAY).over(operator_window) - 1, OPEN_END),
        )
        .filter(F.col("new").isNotNull())
        .withColumns(
            {
                "valid_from": F.col(EXTRACT_DAY),
                "version_no": F.rank().over(operator_window),
            }
        )
        .select("*", "new.*")
    )
    return Warehouse.open(spark, target).replace(OPERATOR_HISTORY, versions)
