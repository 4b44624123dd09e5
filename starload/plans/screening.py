"""Row validation: transform source rows for a target table and flag those that cannot be stored.

A validated DataFrame has the transformed columns, the raw source row, and the label of the first
rule that the row violates. It is the input to loads, strict loads and data quality checks.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.constraints import Rule, first_violation
from starload.operators.relational import alias_columns

VIOLATED_RULE = "broken_rule"
SOURCE_ROW = "source_row"
RECORD = "record"

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def screen(
    source_df: DataFrame,
    column_exprs: Mapping[str, Column | str],
    rules: Iterable[Rule],
) -> DataFrame:
    """Compute ``column_exprs`` from the source rows, then validate the result against the rules."""
    transformed_df = source_df.select(
        F.struct("*").alias(SOURCE_ROW), *alias_columns(**column_exprs)
    )
    return transformed_df.withColumn(VIOLATED_RULE, first_violation(rules))


def is_accepted() -> Column:
    return F.isnull(VIOLATED_RULE)


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the transformed columns of the rows that pass every rule."""
    return validated_df.filter(is_accepted()).drop(SOURCE_ROW, RECORD, VIOLATED_RULE)


def validation_outcome() -> Column:
    """Return the type of rule that a validated row violates, or ``accepted``."""
    return F.coalesce(F.substring_index(VIOLATED_RULE, ":", 1), F.lit("accepted"))


def compact_source_row(validated_df: DataFrame) -> DataFrame:
    """Drop the source row struct, keeping it as a JSON ``record`` for rejected rows only."""
    record = F.when(~is_accepted(), F.to_json(SOURCE_ROW, _JSON_OPTIONS))
    return validated_df.withColumn(RECORD, record).drop(SOURCE_ROW)


def rejects(compacted_df: DataFrame, date_key: Column) -> DataFrame:
    """Return the rejected rows from :func:`compact_source_row` in the rejects table schema."""
    return compacted_df.filter(~is_accepted()).select(
        *alias_columns(
            reason=validation_outcome(),
            column_name=F.substring_index(VIOLATED_RULE, ":", -1),
            date_key=date_key,
            record=RECORD,
        )
    )


def source_rows(rejected_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse stored rejects back into source rows. A malformed record fails the job."""
    source_row = F.from_json(RECORD, schema, {**_JSON_OPTIONS, "mode": "FAILFAST"})
    return rejected_df.select(F.inline(F.array(source_row)))
