"""Write and read WARC archives as a table of chunks, one row per record id and chunk number.

Pages are split into chunks right after the scan, so no later stage holds a full payload in memory.
The writer streams a record's chunk rows into its gzip member, and the reader streams a member into
chunk rows with a running digest. These rows can be filtered and written back, so records of any
size are supported. Each task handles whole files, using PyArrow file systems.
"""

import hashlib
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.llm import warc_format
from doorstep.llm.tables import HOT_KEYS, salted_join
from doorstep.sources.files import Folder
from doorstep.sources.scratch import materialize, materialize_with_metrics

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 16 * 2**20
RESPONSE, REVISIT = "response", "revisit"

_CHUNK_SCHEMA = (
    "archive string, record_id string, record_no long, chunk_no long, data binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean, fields map<string, string>, "
    "http_head binary"
)
_RECORD_OVERHEAD_BYTES = 512
_BATCH_BYTES = 2 * 2**20
_ROWS_PER_SLICE = 64
_HEADER_ROW = -1

# (header fields, block size in bytes, block chunks)
_Record = tuple[dict[str, str], int, Iterable[bytes]]


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` in a new directory and return ``(archive, records)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits. Null ids sort last, and ties are broken by
    record id. A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``.
    Duplicate rows produce one record, and empty input produces an empty directory.
    ``archive_bytes`` is the target average file size before compression.

    Task retries are idempotent: each file is renamed into place when complete, and its name and
    content are determined by the input rows.
    """
    uri = _create_output_dir(pages.sparkSession, path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    natural_key = F.to_json(F.struct("page_id", "url", "content"))
    records = payloads.withColumn("record", F.unhex(F.md5(natural_key)))

    metadata, metrics = _extract_record_metadata(records)
    duplicates = materialize(
        _find_duplicate_payloads(metadata, min_revisit_bytes), "repeated-payloads"
    )
    payload_chunks = F.transform(
        F.sequence(
            F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
        ),
        lambda start: F.substring("payload", start, chunk_bytes),
    )
    filtered = _drop_large_revisit_chunks(records, duplicates)
    chunks = filtered.select(
        "record", F.posexplode(payload_chunks).alias("chunk_no", "data")
    )
    if metrics["repeats"]:
        # Deduplicate to avoid skew: all copies of a row would go to the same writer task.
        chunks = chunks.distinct()
    headers = _build_record_headers(metadata, duplicates).withColumn(
        "chunk_no", F.lit(_HEADER_ROW)
    )
    rows = chunks.unionByName(headers, allowMissingColumns=True)
    num_archives = math.ceil((metrics["bytes"] or 1) / archive_bytes)
    return _pack(rows, partial(_build_page_record, date=date), uri, num_archives)


def write_chunks(
    chunks: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write records from :func:`read_chunks` to a new directory and return ``(archive, records)``.

    Use this to filter or repack archives whose records are too large for a single Spark value. The
    writer verifies the running digest, so a missing or altered chunk fails the job. Field names are
    written in lowercase, and a repeated field keeps only its last value. Records without an id are
    not merged, duplicate rows are written once, and empty input produces an empty directory.
    ``chunks`` is scanned twice, first to compute its size.
    """
    uri = _create_output_dir(chunks.sparkSession, path)
    [size] = chunks.agg(
        F.sum(F.length("data").cast("long") + _RECORD_OVERHEAD_BYTES)
    ).first()
    record_key = F.unhex(F.md5(F.to_json(F.struct("archive", "record_no")))).alias(
        "record"
    )
    rows = chunks.select(
        record_key, "chunk_no", "data", "digest_so_far", "fields", "http_head"
    )
    return _pack(rows, _reassemble_record, uri, math.ceil((size or 1) / archive_bytes))


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path`` into a chunk table.

    The columns are ``archive`` and the fields of :class:`~doorstep.llm.warc_format.Chunk`. A
    corrupt file fails the job with an error naming it. A directory without archives yields no rows.
    """
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file_row in _iter_rows(batches):
            for chunk in _read_archive(file_row["path"], chunk_bytes):
                buffer.append((file_row["path"], *chunk))
                buffered_bytes += len(chunk.data) + _RECORD_OVERHEAD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(path).select("path").mapInArrow(read_partition, schema)


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, taken from its last chunk, with revisits resolved.

    ``payload_bytes`` and ``payload_digest`` are computed while reading. A revisit takes both from
    the original record, whose page id is ``refers_to``; they are null if the original is missing.
    ``intact`` is whether the digest matches the record's declared SHA-1, if it has one.
    """

    def warc_field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(f"warc-{name}"))

    declared_digest = F.regexp_extract(
        warc_field("payload-digest"), "^sha1:([A-Z2-7]{32})$", 1
    )
    records = materialize(
        chunks.where("is_last").select(
            "archive",
            "record_id",
            F.try_url_decode(warc_field("page-id")).alias("page_id"),
            warc_field("target-uri").alias("url"),
            warc_field("type").alias("record_type"),
            F.nullif(declared_digest, F.lit("")).alias("declared"),
            warc_field("refers-to").alias("original"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        ),
        "records",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type") == REVISIT
    non_revisits = records.where(~F.coalesce(is_revisit, F.lit(False)))
    originals = non_revisits.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = records.where(is_revisit).drop(*payload_cols)
    resolved = salted_join(
        revisits, originals.distinct(), "original", "record_id", "left"
    )
    return (
        non_revisits.unionByName(resolved, allowMissingColumns=True)
        .withColumn("intact", F.col("payload_digest") == F.col("declared"))
        .drop("declared", "original")
    )


def _extract_record_metadata(records: DataFrame) -> tuple[DataFrame, dict]:
    """Return the distinct records without payloads, plus the ``bytes`` and ``repeats`` metrics."""
    return materialize_with_metrics(
        records.groupBy(
            "record",
            "page_id",
            "url",
            "content",
            F.length("payload").alias("bytes"),
            F.unhex(F.sha1("payload")).alias("sha1"),
        ).count(),
        "record-headers",
        {
            "bytes": F.sum(F.col("bytes").cast("long") + _RECORD_OVERHEAD_BYTES),
            "repeats": F.count_if(F.col("count") > 1),
        },
    )


def _find_duplicate_payloads(metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each duplicated ``content`` hash with its ``first`` record and total ``bytes``."""
    return (
        metadata.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "record", "url")).alias(
                "first"
            ),
            F.count("*").alias("copies"),
            F.sum("bytes").alias("bytes"),
        )
        .where(F.col("copies") > 1)
    )


def _drop_large_revisit_chunks(records: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop most revisit payloads before the shuffle. The writer skips the remaining ones.

    Only the top ``HOT_KEYS`` payloads by total size have their keys broadcast, at 48 bytes each.
    """
    hot_payloads = duplicates.orderBy(F.desc("bytes"), "content").limit(HOT_KEYS)
    responses = hot_payloads.select("content", "first.record").toDF(
        "stored_content", "response"
    )
    is_revisit = F.expr("content = stored_content AND record != response")
    return records.join(F.broadcast(responses), is_revisit, "left_anti")


def _build_record_headers(metadata: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``(record, header)`` rows, where a revisit's header references its ``original``."""
    original = F.when(
        F.col("first.record") != F.col("record"), F.struct("first.record", "first.url")
    )
    header = F.struct(
        F.col("page_id").cast("string").alias("page_id"),
        "url",
        "bytes",
        "sha1",
        original.alias("original"),
    )
    originals = duplicates.select("content", "first")
    joined = salted_join(metadata, originals, "content", spread_by="record", how="left")
    return joined.select("record", header.alias("header"))


def _create_output_dir(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


def _pack(
    rows: DataFrame,
    as_record: Callable[[Iterator[dict]], _Record],
    uri: str,
    archives: int,
) -> DataFrame:
    """Hash-partition ``rows(record, chunk_no, ...)`` by record and write them to archive files.

    ``as_record`` receives each record's rows in chunk order.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_no, archive_rows in groupby(
            _iter_rows(batches), itemgetter("archive")
        ):
            archive_uri = f"{uri}/part-{archive_no:06d}.warc.gz"
            records = (
                as_record(group)
                for _, group in groupby(archive_rows, itemgetter("record"))
            )
            record_count = _write_archive(archive_uri, records)
            yield pa.record_batch({"archive": [archive_uri], "records": [record_count]})

    sorted_rows = (
        rows.withColumn("archive", F.pmod(F.hash("record"), archives))
        .repartitionById(archives, "archive")
        .sortWithinPartitions("record", "chunk_no")
    )
    return materialize(
        sorted_rows.mapInArrow(write_partition, "archive string, records long"),
        "archives",
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, whose path is unescaped, to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )


def _write_archive(uri: str, records: Iterable[_Record]) -> int:
    """Write one archive file and return its record count."""
    filesystem, path = _resolve_filesystem(uri)
    tmp_path = f"{path}.{uuid4().hex}.open"
    record_count = 0
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as out:
        for record_count, record in enumerate(records, start=1):
            warc_format.write_record(out, *record)
    filesystem.move(tmp_path, path)
    return record_count


def _build_page_record(rows: Iterator[dict], date: str) -> _Record:
    """Build a page's record from its header row and the chunk rows that follow."""
    record, header = itemgetter("record", "header")(next(rows))
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {header['bytes']}\r\n\r\n"
    ).encode()
    block, block_bytes = [http_head], len(http_head)
    if not header["original"]:
        block = chain(block, map(itemgetter("data"), rows))
        block_bytes += header["bytes"]
    return _build_header_fields(record, header, date), block_bytes, block


def _reassemble_record(rows: Iterator[dict]) -> _Record:
    """Rebuild a record from its chunk rows, verifying the running digest after each chunk."""
    first_row = next(rows)
    fields = dict(first_row["fields"])

    def iter_block() -> Iterator[bytes]:
        yield first_row["http_head"] or b""
        digest = hashlib.sha1()
        for chunk_no, chunk_rows in groupby(
            chain([first_row], rows), itemgetter("chunk_no")
        ):
            data, expected_digest = itemgetter("data", "digest_so_far")(
                next(chunk_rows)
            )
            digest.update(data)
            if warc_format.base32(digest.digest()) != expected_digest:
                record_id = fields.get("warc-record-id")
                raise ValueError(
                    f"chunk {chunk_no} doesn't continue the digest of {record_id}"
                )
            yield data

    block_bytes = int(fields.pop("content-length"))
    return fields, block_bytes, iter_block()


def _build_header_fields(record: bytes, header: dict, date: str) -> dict[str, str]:
    def format_urn(key: bytes) -> str:
        return f"<{UUID(bytes=key, version=3).urn}>"

    def encode_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=punctuation)

    original = header["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": format_urn(record),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(header["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.base32(header['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if header["page_id"] is not None:
        fields["WARC-Page-ID"] = quote(header["page_id"])
    if original:
        fields["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = format_urn(original["record"])
        fields["WARC-Refers-To-Target-URI"] = encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return fields


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[warc_format.Chunk]:
    filesystem, path = _resolve_filesystem(uri)
    try:
        with filesystem.open_input_stream(path, compression="detect") as stream:
            yield from warc_format.read_chunks(
                io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes
            )
    except (warc_format.MalformedArchiveError, OSError) as error:
        error.add_note(f"while reading {uri}")
        raise
