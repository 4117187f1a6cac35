"""Read and write SQL tables over JDBC. The JDBC driver jar must be on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    url: str
    # JDBC connection properties, such as ``user`` and ``password``.
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Maximum number of concurrent JDBC connections.
    connections: int = 16

    def read(
        self, spark: SparkSession, table: str, schema: StructType, partition_col: str
    ) -> DataFrame:
        """Read a table as ``schema`` in parallel, partitioned on the integer ``partition_col``."""
        bounds_query = f"SELECT min({partition_col}) AS low, max({partition_col}) AS high FROM {table}"
        lower, upper = spark.read.load(
            format="jdbc", query=bounds_query, **self._options()
        ).first()
        df = spark.read.load(
            format="jdbc",
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=lower or 0,
            upperBound=upper or 0,
            fetchsize=_JDBC_BATCH_SIZE,
            **self._options(),
        )
        return df.select(
            [F.col(column.name).cast(column.dataType) for column in schema]
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop the table if it exists, recreate it and load ``df`` with batched inserts."""
        df.write.mode("overwrite").save(
            format="jdbc", dbtable=table, batchsize=_JDBC_BATCH_SIZE, **self._options()
        )

    def _options(self) -> dict[str, str | int]:
        return {**self.properties, "url": self.url, "numPartitions": self.connections}
