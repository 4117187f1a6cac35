import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from doorstep.llm import warc
from doorstep.llm.queries import archived_pages
from doorstep.llm.tables import read_table
from doorstep.llm.warc import (
    read_chunks,
    summarise_records,
    write_archives,
    write_chunks,
)
from tests.llm.corpora import collect_by_id, with_clashing_columns

LONG_HTML = "é\U0001f600<p>" * 40_000
# The second page's URL and HTML are crafted to look like WARC record headers.
PAGES = [
    (10, "http://a.example/", "<p>same</p>"),
    (
        2,
        "http://a.example/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
    (9, None, "<p>same</p>"),
    (4, "http://a.example/4", None),
    (5, "", ""),
    (6, "http://a.example/6", LONG_HTML),
    (6, "http://a.example/6", LONG_HTML),
    (7, "http://a.example/7", LONG_HTML),
    (None, "http://a.example/", "<p>same</p>"),
]


def digest(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def make_pages(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(pages)


def write(pages, folder):
    timestamp = datetime(2025, 3, 1, tzinfo=UTC)
    return write_archives(
        pages, str(folder), timestamp, chunk_bytes=1001, archive_bytes=300_000
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "with space and %20"
    assert (
        sum(row.records for row in write(make_pages(spark, PAGES), folder).collect())
        == 8
    )
    return folder


def test_records_round_trip_with_revisits_resolved(spark, archives):
    rows_by_id = collect_by_id(
        summarise_records(read_chunks(spark, str(archives))), "page_id"
    )
    refers_to = {10: "9", 5: "4", 7: "6", None: "9"}
    for page_id, _, html in PAGES:
        row = rows_by_id[page_id and str(page_id)]
        payload = (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            digest(payload),
        )
        assert row.intact and row.refers_to == refers_to.get(page_id)
        assert row.record_type == ("revisit" if page_id in refers_to else "response")
    assert rows_by_id["9"].url == "about:blank"


def test_chunks_respect_size_limit_and_include_running_digests(spark, archives):
    chunks = read_chunks(spark, str(archives), 50_000).filter(
        "fields['warc-page-id'] = '6'"
    )
    rows = chunks.orderBy("chunk_no").collect()
    payload = b""
    for chunk_no, row in enumerate(rows):
        payload += row.data
        assert len(row.data) <= 50_000 and row.is_last == (row is rows[-1])
        assert (row.chunk_no, row.bytes_so_far) == (chunk_no, len(payload))
        assert row.digest_so_far == digest(payload)
    assert payload == LONG_HTML.encode()


def test_archives_are_deterministic_gzip_with_deduplicated_payloads(
    spark, archives, tmp_path
):
    def read_files(folder):
        return {file.name: file.read_bytes() for file in folder.iterdir()}

    write(make_pages(spark, PAGES[::-1]).repartition(3), tmp_path)
    assert (
        read_files(tmp_path) == read_files(archives) and len(read_files(archives)) > 1
    )
    decompressed = b"".join(map(gzip.decompress, read_files(archives).values()))
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(LONG_HTML.encode()) == 1
    )
    with pytest.raises(FileExistsError):
        write(make_pages(spark, PAGES), tmp_path)


def test_deduplicates_hot_payload_but_not_payloads_below_min_revisit_bytes(
    spark, tmp_path
):
    pages = make_pages(spark, [(n, None, "hot" if n > 4 else "a") for n in range(2000)])
    write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    records = summarise_records(read_chunks(spark, str(tmp_path)))
    assert dict(records.groupBy("refers_to").count().collect()) == {None: 6, "5": 1994}


def test_hot_key_revisit_payloads_are_not_shuffled(spark, tmp_path, monkeypatch):
    pack_spy = Mock(wraps=warc._pack)
    monkeypatch.setattr(warc, "_pack", pack_spy)
    monkeypatch.setattr(warc, "HOT_KEYS", 1)
    write(
        make_pages(spark, [(n, None, "hot" if n > 2 else "rare") for n in range(100)]),
        tmp_path,
    )
    payload_counts = (
        pack_spy.call_args.args[0].groupBy(F.col("data").cast("string")).count()
    )
    assert dict(payload_counts.collect()) == {None: 100, "hot": 1, "rare": 3}
    records = summarise_records(read_chunks(spark, str(tmp_path))).filter("intact")
    assert dict(records.groupBy("refers_to").count().collect()) == {
        None: 2,
        "0": 2,
        "3": 96,
    }


def test_reads_external_archives_and_reports_truncated_file_name(spark, tmp_path):
    # Synthetic record with an incorrect digest; it is intentionally truncated below.
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:{digest(b'')}\r\n"
    record = f"{header}Content-Length: 5\r\n\r\nhello\r\n\r\n".encode()
    (tmp_path / "a.warc").write_bytes(record)
    row = summarise_records(read_chunks(spark, str(tmp_path))).first()
    assert (row.record_type, row.payload_digest) == ("resource", digest(b"hello"))
    assert row.intact is False
    (tmp_path / "b.warc").write_bytes(record[:-7])
    with pytest.raises(PythonException, match=r"(?s)cut short.*b\.warc"):
        read_chunks(spark, str(tmp_path)).collect()


def test_filtered_records_are_repacked_from_chunks(spark, archives, tmp_path):
    def collect_chunks(chunks):
        sorted_chunks = chunks.drop("archive", "record_no").orderBy(
            "record_id", "chunk_no"
        )
        return sorted_chunks.collect()

    predicate = "fields['warc-target-uri'] != 'http://a.example/'"
    chunks = with_clashing_columns(
        read_chunks(spark, str(archives), 999).filter(predicate)
    )
    manifest = write_chunks(
        chunks.union(chunks), str(tmp_path), archive_bytes=200_000
    ).collect()
    assert sum(row.records for row in manifest) == 6 and len(manifest) > 1
    copied = read_chunks(spark, str(tmp_path))
    assert collect_chunks(copied) == collect_chunks(
        read_chunks(spark, str(archives)).filter(predicate)
    )


@pytest.mark.parametrize("fault", ["first lost", "inner lost", "last lost", "altered"])
def test_missing_or_corrupt_chunk_fails_without_writing_archive(
    spark, archives, tmp_path, fault
):
    chunks = read_chunks(spark, str(archives)).filter("fields['warc-page-id'] = '6'")
    # Intentionally drop or corrupt chunks.
    corrupted = {
        "first lost": chunks.filter("chunk_no != 0"),
        "inner lost": chunks.filter("chunk_no != 2"),
        "last lost": chunks.filter("NOT is_last"),
        "altered": chunks.withColumn("data", F.overlay("data", F.lit(b"?"), 1)),
    }[fault]
    with pytest.raises(
        PythonException, match="doesn't continue the digest|a block announced as"
    ):
        write_chunks(corrupted, str(tmp_path))
    assert list(tmp_path.glob("*.warc.gz")) == []


def test_records_without_id_are_repacked_separately(spark, tmp_path):
    # Synthetic records that omit the record ID required by the WARC standard.
    records = [
        f"WARC/1.0\r\nContent-Length: 3\r\n\r\n{word}\r\n\r\n"
        for word in ("one", "two")
    ]
    (tmp_path / "a.warc").write_bytes("".join(records).encode())
    write_chunks(
        read_chunks(spark, str(tmp_path / "a.warc"), 2), str(tmp_path / "copy")
    )
    copied = read_chunks(spark, str(tmp_path / "copy")).collect()
    assert sorted(row.data for row in copied) == [b"one", b"two"]


def test_handles_empty_input(spark, tmp_path):
    assert write(make_pages(spark, []), tmp_path / "none").collect() == []
    chunks = read_chunks(spark, str(tmp_path / "none"))
    assert summarise_records(chunks).collect() == []
    assert write_chunks(chunks, str(tmp_path / "copy")).collect() == []


def test_archived_pages_query_returns_all_pages(spark, medium_data):
    rows_by_id = collect_by_id(archived_pages(spark, medium_data), "page_id")
    for page in read_table(spark, medium_data, "pages").collect():
        assert rows_by_id[page.page_id][1:3] == (
            len(page.html.encode()),
            digest(page.html.encode()),
        )
