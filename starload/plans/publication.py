"""Publish a star schema to the catalog so that SQL consumers can query its tables by name."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.legacy import model as legacy_model
from starload.legacy.loads import legacy_load
from starload.operators.digests import digests
from starload.operators.relational import alias_columns, union_by_name
from starload.plans.full_load import full_load
from starload.plans.model import DIM_TIEMPO, STAR, has_unknown_key, sdr_amount_column
from starload.plans.runs import LoadError
from starload.session import run_in_parallel
from starload.sources.catalog import Namespace, Storage
from starload.sources.operational import Source, Sources
from starload.sources.tables import Table
from starload.sources.warehouse import Target, Warehouse

DEFAULT_NAMESPACE = "roaming"


class Publication:
    """A copy of a star schema in one namespace. The warehouse tracks its storage locations."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = DEFAULT_NAMESPACE,
        tables: Sequence[Table] = STAR,
    ):
        self.namespace = Namespace(
            warehouse.spark, name, warehouse.root.uri(f"catalog/{name}")
        )
        self._warehouse = warehouse
        self._note = f"catalog.{name}"
        self.dimensions = [table for table in tables if not table.foreign_keys]
        self.facts = [table for table in tables if table.foreign_keys]

    def publish(self, max_date_key: int | None = None) -> None:
        """Overwrite every table, dimensions first, excluding facts after ``max_date_key`` if set."""
        table_dfs = {
            table: self._warehouse.read(table)
            for table in (*self.dimensions, *self.facts)
        }
        if max_date_key is not None:
            table_dfs |= {
                fact: table_dfs[fact].filter(fact.day_key() <= max_date_key)
                for fact in self.facts
            }
        self._replace(table_dfs)

    def declare(self) -> None:
        """Register the published tables in this session's catalog."""
        storage_by_table = self._warehouse.progress(self._note)
        if not storage_by_table:
            raise LoadError(f"nothing has been published as {self.namespace.name}")
        for table in (*self.dimensions, *self.facts):
            self.namespace.declare(table, Storage(*storage_by_table[table.name]))

    def catch_up(self) -> dict[str, str]:
        """Sync the published copy with minimal writes and return the action taken per table.

        Keys increase monotonically, so the copy should match the warehouse up to its own max key.
        If the checksums match, newer rows are ``appended``, or the table is ``unchanged``.
        Otherwise (e.g. after a closed version, a backfill or a repair) the table is ``replaced``.
        """
        self.declare()
        tables = [*self.dimensions, *self.facts]
        spark = self._warehouse.spark
        missing_rows = dict(
            zip(
                tables,
                run_in_parallel(spark, (partial(self._lacks, t) for t in tables)),
            )
        )
        actions = {}
        for table, df in missing_rows.items():
            if df is None:
                self._replace({table: self._warehouse.read(table)})
                actions[table.name] = "replaced"
            else:
                actions[table.name] = (
                    "appended" if self.namespace.append(table, df) else "unchanged"
                )
        return actions

    def describe(self) -> DataFrame:
        """Return control totals per table and date key from the catalog. Dimensions use key 0."""

        def summarise_dimension(table: Table) -> DataFrame:
            return (
                self.namespace.read(table).groupBy(F.lit(0).alias("date_key")).count()
            )

        def summarise_fact(table: Table) -> DataFrame:
            operator_aggs = alias_columns(
                count=F.count("*"),
                unknown=F.count_if(has_unknown_key(table)),
                sdr=F.sum(sdr_amount_column(table)),
            )
            daily_aggs = alias_columns(
                count=F.sum("count"),
                operators=F.count_distinct("nk_id_operador"),
                unknown_key_rows=F.sum("unknown"),
                total_sdr=total("sdr"),
            )
            return (
                self.namespace.read(table)
                .groupBy("sk_operador", table.day_key().alias("date_key"))
                .agg(*operator_aggs)
                .join(
                    self.namespace.read(table.foreign_keys["sk_operador"]),
                    "sk_operador",
                )
                .groupBy("date_key")
                .agg(*daily_aggs)
            )

        summaries = {t: summarise_fact(t) for t in self.facts} | {
            t: summarise_dimension(t) for t in self.dimensions
        }
        return union_by_name(
            df.select(F.lit(table.name).alias("table_name"), "*")
            for table, df in summaries.items()
        ).withColumnRenamed("count", "stored_rows")

    def _replace(self, table_dfs: dict[Table, DataFrame]) -> None:
        storage_by_table = {
            name: [*storage]
            for name, storage in self.namespace.replace(table_dfs).items()
        }
        self._warehouse.publish(
            {},
            {self._note: self._warehouse.progress(self._note, {}) | storage_by_table},
        )

    def _lacks(self, table: Table) -> DataFrame | None:
        """Return the rows above the published max key, or None if the rows up to it differ."""
        warehouse_df = self._warehouse.read(table)
        published_df = self.namespace.read(table)
        ((max_key,),) = published_df.agg(F.max(table.key)).collect()
        is_published = F.lit(False) if max_key is None else F.col(table.key) <= max_key
        in_sync = digests(warehouse_df.filter(is_published), table.columns) == digests(
            published_df, table.columns
        )
        return warehouse_df.filter(~is_published) if in_sync else None


def publish_stars_to_catalog(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    namespace: str = DEFAULT_NAMESPACE,
    cutoff_date_key: int = 20240115,
) -> DataFrame:
    """Publish the current and legacy star schemas and return control totals from the catalog.

    The legacy schema goes to ``<namespace>_v1``. A schema missing from the target is loaded first.
    Facts after ``cutoff_date_key`` are appended separately with their column order reversed, to
    verify that the catalog tables resolve columns by name.
    """
    sources = Sources.open(spark, source)
    current_warehouse = Warehouse.open(spark, target)
    legacy_warehouse = legacy_model.open_legacy_warehouse(spark, current_warehouse)

    def publish_model(
        model: str, warehouse: Warehouse, load_fn, *publication_args
    ) -> DataFrame:
        if not warehouse.contents(DIM_TIEMPO).rows:
            load_fn(sources, warehouse)
        publication = Publication(warehouse, *publication_args)
        publication.publish(cutoff_date_key)

        def append_remaining_facts(table: Table) -> None:
            remaining_df = warehouse.read(table).filter(
                table.day_key() > cutoff_date_key
            )
            publication.namespace.append(
                table, remaining_df.select(remaining_df.columns[::-1])
            )

        run_in_parallel(
            spark,
            (partial(append_remaining_facts, table) for table in publication.facts),
        )
        return publication.describe().select(F.lit(model).alias("model"), "*")

    tasks = [
        partial(publish_model, "v2", current_warehouse, full_load, namespace, STAR),
        partial(
            publish_model,
            "v1",
            legacy_warehouse,
            legacy_load,
            f"{namespace}_v1",
            legacy_model.STAR,
        ),
    ]
    return union_by_name(run_in_parallel(spark, tasks))
