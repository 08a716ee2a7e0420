"""Group rows by the connected components of their distinct contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.sql import named_columns
from tieout.llm.scratch import materialize
from tieout.operators.joins import broadcast_if_small, lookup_join


def digest(column: str) -> Column:
    """Return a 128-bit hash of a column, wide enough to make collisions negligible in any corpus."""
    return F.struct(
        F.xxhash64(column).alias("low"), F.xxhash64(F.lit(1), column).alias("high")
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. Nodes missing from the stored ``components`` are singletons."""
    joined_df = df.join(broadcast_if_small(components), "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def with_component_id(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the minimum ``id_column`` value among the rows in each component."""
    df = materialize(with_component(df, components))
    min_ids_df = df.groupBy("component").agg(
        *named_columns(component_id=f"min({id_column})")
    )
    return lookup_join(df, min_ids_df, "component")
