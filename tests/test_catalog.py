"""Tests for publishing star schemas to the catalog and for bucketed dimension lookups."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from starload.operators.constraints import ConstraintError
from starload.operators.lookups import BROADCAST_ROWS_CONF, attach
from starload.operators.skew import SAMPLE_FRACTION_CONF
from starload.plans.bucketing import bucketed, bucketed_lookup, sorted_buckets
from starload.plans.drills import stopping
from starload.plans.flattening import (
    FLAT_USAGE,
    flatten_month,
    flatten_star_for_reporting,
)
from starload.plans.full_load import full_load
from starload.plans.incremental import refresh
from starload.plans.model import DIM_OPERADOR, DIM_TARIFA, FACT_ROAMING, STAR
from starload.plans.publication import Publication, publish_stars_to_catalog
from starload.sources.operational import Sources
from starload.sources.schemas import LONG
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse
from tests.support import assert_same_table, run_crosscheck, sorted_rows

MEMBERS = Table(
    "members", {"sk": LONG, "next": LONG}, "sk", unknown_member={"next": -7}
)


def unique_name() -> str:
    return f"test_{uuid.uuid4().hex}"


def assert_published(warehouse: Warehouse, namespace: str) -> None:
    for table in STAR:
        catalog_df = warehouse.spark.table(f"{namespace}.{table.name}")
        assert sorted(catalog_df.columns) == sorted(table.columns)
        assert_same_table(
            catalog_df.select(*table.columns), warehouse.read(table).toArrow()
        )


@pytest.fixture(scope="module")
def published(spark, odd_folder) -> tuple:
    warehouse = Warehouse.open(spark)
    name = unique_name()
    return warehouse, name, publish_stars_to_catalog(spark, odd_folder, warehouse, name)


def test_publishes_both_star_schemas_with_declared_types(spark, odd_folder, published):
    warehouse, name, summary_df = published
    assert_same_table(
        summary_df, run_crosscheck(odd_folder, "publish_stars_to_catalog")
    )
    assert_published(warehouse, name)
    assert [
        len(spark.catalog.listTables(namespace)) for namespace in (name, f"{name}_v1")
    ] == [6, 7]
    schema_df = spark.sql(f"DESCRIBE {name}_v1.dim_tarifa")
    assert ("moneda", "varchar(30)") in sorted_rows(schema_df, "col_name", "data_type")


def test_date_filter_prunes_partitions(spark, published, plan_of):
    _, name, _ = published
    plan = plan_of(
        spark.sql(f"SELECT * FROM {name}.fact_roaming WHERE sk_fecha = 20240116")
    )
    assert "(1 paths)" in plan and "/sk_fecha=20240116]" in plan


@pytest.mark.parametrize(
    "change, fault",
    [
        ({}, "id_hecho has repeated"),
        (
            {"id_hecho": "id_hecho + 9999", "sk_tarifa": "9999"},
            "sk_tarifa has .* orphaned",
        ),
        ({"id_hecho": "id_hecho + 9999", "monto_sdr": "NULL"}, "missing:monto_sdr"),
        ({"surplus": "1"}, "has the columns"),
    ],
)
def test_append_violating_constraints_adds_no_rows(published, change, fault):
    warehouse, name, _ = published
    namespace = Publication(warehouse, name).namespace
    facts_df = warehouse.read(FACT_ROAMING)
    with pytest.raises(ConstraintError, match=fault):
        namespace.append(
            FACT_ROAMING,
            facts_df.withColumns({n: F.expr(e) for n, e in change.items()}),
        )
    assert namespace.read(FACT_ROAMING).count() == facts_df.count()


def test_failed_replace_leaves_all_tables_unchanged(spark, published):
    warehouse, name, _ = published
    invalid_df = warehouse.read(DIM_TARIFA).withColumn("moneda", F.lit("EURO"))
    tables = {
        DIM_OPERADOR: warehouse.read(DIM_OPERADOR).limit(1),
        DIM_TARIFA: invalid_df,
    }
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        Publication(warehouse, name).namespace.replace(tables)
    assert (
        spark.table(f"{name}.dim_operador").count()
        == warehouse.contents(DIM_OPERADOR).rows
    )
    assert len(spark.catalog.listTables(name)) == 6


def test_managed_table_is_never_replaced(spark, warehouse):
    publication = Publication(warehouse, name := unique_name())
    spark.range(3).write.saveAsTable(f"{name}.dim_tarifa")
    with pytest.raises(ConstraintError, match="not an external table"):
        publication.publish()
    assert spark.table(f"{name}.dim_tarifa").count() == 3


def test_new_catalog_recovers_tables_and_appends_only_new_facts(
    spark, odd_folder, warehouse
):
    sources = Sources.open(spark, odd_folder)
    name = unique_name()
    full_load(sources.as_of(date(2024, 1, 15)), warehouse)
    Publication(warehouse, name).publish()
    initial_files = set(spark.table(f"{name}.fact_roaming").inputFiles())
    for table in STAR:
        spark.sql(f"DROP TABLE {name}.{table.name}")

    refresh(sources, warehouse, date(2024, 4, 1))
    status_by_table = Publication(warehouse, name).catch_up()
    statuses = [
        status_by_table[table]
        for table in ("dim_tiempo", "dim_operador", "fact_roaming")
    ]
    assert statuses == ["unchanged", "replaced", "appended"]
    assert initial_files < set(spark.table(f"{name}.fact_roaming").inputFiles())
    assert_published(warehouse, name)


def test_bucketed_join_avoids_dimension_shuffle_and_splits_hot_keys(
    spark, warehouse, settings, plan_of
):
    settings(BROADCAST_ROWS_CONF, 10)
    settings("spark.sql.adaptive.enabled", "false")
    warehouse.replace(
        MEMBERS, spark.range(900).selectExpr("id AS sk", "id + 1 AS next")
    )
    skewed_key_expr = (
        "CASE id % 4 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id % 1000 END AS sk"
    )
    facts_df = spark.range(80_000, numPartitions=16).selectExpr("id", skewed_key_expr)
    with sorted_buckets(spark):
        joined_df = attach(
            facts_df,
            bucketed_lookup(warehouse, MEMBERS, ["next"]),
            spread_by=F.col("id"),
        )
        plan = plan_of(joined_df)
        is_correct = F.expr("next = if(sk < 900, sk + 1, -7) AS right")
        partition_counts = sorted_rows(
            joined_df.groupBy(F.spark_partition_id(), is_correct).count(),
            "count",
            "right",
        )

    dimension_plan = plan.partition("SortMergeJoin")[2].rpartition("\n   +- ")[2]
    assert "Bucketed: true" in dimension_plan
    assert "Exchange" not in dimension_plan and "Sort" not in dimension_plan
    assert (
        sum(count for count, correct in partition_counts if correct) == 80_000
        and max(partition_counts)[0] < 14_000
    )


def test_bucketed_dimension_below_threshold_is_not_broadcast(spark, warehouse, plan_of):
    warehouse.replace(
        MEMBERS, spark.range(30_000).selectExpr("id AS sk", "id + 1 AS next")
    )
    facts_df = spark.range(30_000).selectExpr("id AS sk")
    joined_df = attach(facts_df, bucketed_lookup(warehouse, MEMBERS, ["next"]))
    plan = plan_of(joined_df)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert joined_df.filter("next = sk + 1").count() == 30_000


def test_buckets_are_written_once_per_dimension_version(spark, warehouse):
    warehouse.replace(MEMBERS, spark.range(50).selectExpr("id AS sk", "id AS next"))
    files = sorted(bucketed(warehouse, MEMBERS, buckets=4).inputFiles())
    assert len(files) == 4
    assert (
        sorted(bucketed(Warehouse(spark, warehouse.root.path), MEMBERS).inputFiles())
        == files
    )
    warehouse.append(MEMBERS, spark.range(50, 60).selectExpr("id AS sk", "id AS next"))
    assert bucketed(warehouse, MEMBERS).count() == 60


def test_flat_table_builds_without_broadcast_and_rebuilds_by_month(
    spark, odd_folder, published, settings
):
    settings(BROADCAST_ROWS_CONF, 0)
    settings(SAMPLE_FRACTION_CONF, 1)
    warehouse = published[0]
    flat_df = flatten_star_for_reporting(spark, odd_folder, warehouse)
    assert_same_table(
        flat_df.drop("id_hecho"), run_crosscheck(odd_folder, "flat_usage_facts")
    )

    before = warehouse.contents(FLAT_USAGE)
    with stopping(
        warehouse, {FLAT_USAGE: F.col("id_hecho") % 2 == 0}
    ) as failing_warehouse:
        flatten_month(failing_warehouse, 202401)
    assert warehouse.reopen().contents(FLAT_USAGE) == before
    flatten_month(warehouse, 202401)
    after = warehouse.contents(FLAT_USAGE)
    assert {part.shard for part in set(after.parts) ^ set(before.parts)} == {202401}
    assert after.rows == before.rows and sorted_rows(
        warehouse.read(FLAT_USAGE)
    ) == sorted_rows(flat_df)
