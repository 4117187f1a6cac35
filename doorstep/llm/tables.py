"""Read the corpus tables and join them, with size-aware broadcasts and salting for skewed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.sources.datasets import table_path
from doorstep.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 16 * 2**20

ROWS_PER_SALT = 500
MAX_SALTS = 4096
HOT_KEYS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize_with_size(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and measure its uncompressed size in bytes in the same pass."""
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    materialized, metrics = materialize_with_metrics(df, label, {"bytes": size_bytes})
    return materialized, metrics["bytes"] or 0


def materialize_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for a join, adding a broadcast hint if it is small enough."""
    materialized, size_bytes = materialize_with_size(df, label)
    return F.broadcast(materialized) if size_bytes <= BROADCAST_BYTES else materialized


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``left`` to spread them across tasks.

    Hot-key rows are salted by a hash of ``spread_by``, and matching ``right`` rows are replicated
    for each salt. Only the :data:`HOT_KEYS` most frequent keys are salted, which bounds the
    broadcast; any other key has too small a share of the rows to matter. ``left`` is read twice.
    """
    counts = left.groupBy(join_key).agg(F.count("*").alias("_rows"))
    hot_keys = (
        counts.filter(F.col("_rows") > rows_per_salt)
        .orderBy(F.desc("_rows"), join_key)
        .limit(HOT_KEYS)
    )
    required_salts = F.ceil(F.coalesce("_rows", F.lit(1)) / rows_per_salt)
    num_salts = F.least(required_salts, F.lit(MAX_SALTS))

    def add_salt(df: DataFrame, salt) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), join_key, "left")
            .withColumn("_salt", salt)
            .drop("_rows")
        )

    salted_left = add_salt(left, F.pmod(F.xxhash64(spread_by), num_salts))
    salted_right = add_salt(
        right, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_left.join(salted_right, [join_key, "_salt"], how).drop("_salt")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is in ``rejected``. Rows with a null id are kept."""
    rejected_ids = materialize_for_join(rejected.select("doc_id"), "rejected")
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
