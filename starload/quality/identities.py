"""Entity resolution for operator ids that refer to the same partner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import clean_text
from starload.operators.graphs import connected_components
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns
from starload.scratch import materialize_with_count
from starload.sources.operational import Source, Sources
from starload.sources.schemas import OPERATORS


def operator_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group raw ids that match after cleaning, or that ever shared a name within a country.

    Ids that share a match key are linked to the smallest of them rather than pairwise, so the
    number of edges grows linearly with the number of ids instead of quadratically.
    """
    extracts = Sources.open(spark, source).archive(OPERATORS)
    name = clean_text("nombre_operador")
    country = clean_text("id_pais")
    id_key = F.array(clean_text("id_operador"))
    name_key = F.when((name != "") & (country != ""), F.array(name, country))
    # Hash the match key to a fixed size, since names can be very long.
    digest = F.unhex(F.sha2(F.to_json("trait"), 256))
    match_keys, count = materialize_with_count(
        extracts.select(
            "id_operador", F.explode(F.array(id_key, name_key)).alias("trait")
        )
        .filter(F.col("trait").isNotNull())
        .distinct()
        .withColumn("trait", digest)
    )
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(*alias_columns(smallest=F.min("id_operador"), holders=F.count("*")))
        .filter("holders > 1")
    )
    edges = attach(
        match_keys,
        lookup_by_key(
            F.col("trait"), shared_keys, "trait", {"smallest": None}, count // 2
        ),
    )
    components = connected_components(
        edges.dropna().select(*alias_columns(a="id_operador", b="smallest"))
    )

    group_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    groups = (
        match_keys.select("id_operador")
        .distinct()
        .join(components, F.col("id_operador") == F.col("node"), "left")
        .select("id_operador", F.coalesce("root", "id_operador").alias("group_id"))
    )
    return attach(
        groups,
        lookup_by_key(
            F.col("group_id"), group_sizes, "root", {"group_size": 1}, count // 2
        ),
    )
