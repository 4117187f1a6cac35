"""Readers for CSV files whose headers may differ between files.

Spark's CSV reader maps columns by position and applies one header to all files, so a file with
reordered columns would be silently misread. Both readers here allow columns to be resolved from
each file's own header.
"""

import csv
from collections import defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.operators.joins import union_all
from doorstep.sources.files import Folder, escape_glob
from doorstep.sources.parquet import empty_dataframe
from doorstep.sources.scratch import materialize

_BLOCK_KEYS = ["file_name", "block_start"]
_HEADER_READ_CONCURRENCY = 16


class MissingColumnsError(ValueError):
    """Raised when a CSV file is missing required columns."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, numbering lines from 1 per file.

    Large files stay split into blocks, and cumulative line counts give each block's first line
    number. The lines are materialized first, because Spark may split the files differently on a
    second scan if executors have been added or removed.
    """
    lines = materialize(_read_lines_with_block_metadata(spark, path), "lines")
    blocks = lines.groupBy(_BLOCK_KEYS).agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offset = cumulative_lines - F.col("lines") - F.col("first_id") + 1
    offsets = materialize(
        blocks.select(*_BLOCK_KEYS, offset.alias("shift")), "line-numbers"
    )
    numbered = lines.join(offsets, _BLOCK_KEYS).withColumn(
        "line_no", F.col("id") + F.col("shift")
    )
    return numbered.select(schemas.EXPORT_LINE.names)


def read_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    optional: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read ``columns`` as strings from CSV files with a header. Empty fields become null.

    Files with the same header are read in one scan. A file may omit the ``optional`` columns.
    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    dfs = [
        empty_dataframe(spark, schemas.schema(**dict.fromkeys(columns, schemas.TEXT)))
    ]
    for header, files in _group_files_by_header(spark, path).items():
        missing = [
            name for name in columns if name not in header and name not in optional
        ]
        if missing:
            raise MissingColumnsError(
                f"{files[0]} lacks the columns {', '.join(missing)}"
            )
        raw_df = spark.read.csv(
            [escape_glob(file) for file in files],
            schema=", ".join(
                f"cell_{position} string" for position in range(len(header))
            ),
            header=True,
            escape='"',
            multiLine=multi_line,
        )
        column_mapping = {
            name: f"cell_{header.index(name)}" for name in columns if name in header
        }
        dfs.append(raw_df.select(*column_mapping.values()).toDF(*column_mapping))
    return union_all(dfs)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the input files that Spark lists by header, reading only the first line of each."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READ_CONCURRENCY) as pool:
        for file, header in zip(files, pool.map(Folder(spark, path).first_line, files)):
            if header is not None:
                files_by_header[tuple(next(csv.reader([header])))].append(file)
    return files_by_header


def _read_lines_with_block_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line_text"),
    )
