"""Materialize intermediate results as bucketed tables, for inputs that several plans join on the same key."""

from uuid import uuid4

from pyspark.sql import DataFrame

from tieout.sources.scratch import new_scratch_path


def bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`~tieout.sources.scratch.materialize`, but write one sorted file per bucket of a non-skewed ``key``.

    The bucket count matches the shuffle partition count, so joins on ``key`` to another table or an aggregate do not
    shuffle this table. Spark stores bucket metadata only in its catalog, so the table is registered until it is opened.
    """
    spark = rows.sparkSession
    table_name = f"tieout_bucketed_{uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
