"""Apply vectorised kernels to whole texts in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.llm.arrays import lengths_to_offsets

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Kernel = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless it was set explicitly.

    By default a batch of texts can reach 64 MB, and each task holds several copies off-heap.
    The setting is not restored afterwards, because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with up to ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_in_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_in_limit, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def map_texts(
    docs: DataFrame,
    kernel_factory: Callable[[], Kernel],
    kernel_schema: str,
    carry: Iterable[str | Column] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to the texts in ``docs``, returning one row per input row.

    The output has the passthrough columns in ``carry``, then the columns in ``kernel_schema``.
    Each task creates its kernel once and calls it on each slice. No shuffle is needed.
    """
    configure_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(*carry, sanitized_text())
    passthrough_schema = input_df.schema[:-1]
    schema = StructType([*passthrough_schema, *StructType.fromDDL(kernel_schema)])
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in slice_batches(batches, slice_bytes):
            kernel = kernel or kernel_factory()
            columns = {name: batch[name] for name in passthrough_cols} | dict(
                kernel(batch["text"])
            )
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return input_df.mapInArrow(apply_kernel, schema)
