import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    add_edge_case_columns,
    make_documents_df,
)
from trusswork.llm.queries import archived_pages
from trusswork.llm.warc import (
    INDEX_SUFFIX,
    normalise_archives,
    read_archives,
    read_index,
    write_archives,
)

SCHEMA = "page_id long, url string, html string"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic records that mimic other WARC writers: an older version, a folded header, nonstandard casing.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\n"
    b"Content-Length: 12\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: a:b\r\n"
    b"Content-Length: 3\r\n\r\n\xff\x00\xfe\r\n\r\n",
]


def brute_force(rows, least=0):
    rows = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in rows:
        first_id = min(
            (
                other_id
                for other_id, other_payload in rows
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None)
            if first_id == page_id or len(payload) < least
            else ("revisit", first_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def round_trip(pages, base_dir, **options):
    write_archives(pages, f"{base_dir}/streams", **options)
    normalise_archives(pages.sparkSession, f"{base_dir}/streams", f"{base_dir}/members")
    return read_archives(pages.sparkSession, f"{base_dir}/members")


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, either_size):
    long_html = "<p>é\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [
        (n, f"http://a.test/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS + ["<p>hot"] * 40)
    ]
    rows += [
        (-5, None, long_html),
        (-5, None, long_html),
        (99, "http://é.test/a b\r\nWARC-Type: x", long_html),
    ]
    rows += [
        (None, "", long_html),
        (None, None, "only unnamed"),
        (None, None, "only unnamed"),
    ]
    records = round_trip(
        add_edge_case_columns(make_documents_df(spark, rows, SCHEMA), "payload"),
        tmp_path / "a b%20",
    )
    assert row_counts(records, *RESULT_COLUMNS) == Counter(brute_force(rows))
    assert row_counts(records.where("page_id = -5"), "url", "payload") == {
        ("about:blank", long_html.encode()): 2
    }
    assert row_counts(records.where("page_id = 99"), "url") == {
        ("http://%C3%A9.test/a%20b%0D%0AWARC-Type:%20x",): 1
    }


def test_normalise_writes_one_gzip_member_per_record_with_index(spark, tmp_path):
    rows = [(n, "http://a.test/", "ab"[n % 2] * (n % 2 + 1)) for n in range(10)]
    records = round_trip(
        make_documents_df(spark, rows, SCHEMA), tmp_path, revisit_from_bytes=2
    )
    assert row_counts(records, *RESULT_COLUMNS) == Counter(brute_force(rows, least=2))
    for source in (tmp_path / "streams").glob("*.warc.gz"):
        (stream,) = members(source.read_bytes())
        target = tmp_path / "members" / source.name
        index = [
            json.loads(line)
            for line in target.with_name(target.name + INDEX_SUFFIX).open()
        ]
        indexed_records = [
            gzip.decompress(target.read_bytes()[entry["offset"] :][: entry["length"]])
            for entry in index
        ]
        assert indexed_records == list(members(target.read_bytes()))
        assert b"".join(indexed_records) == stream and len(
            indexed_records
        ) == stream.count(b"WARC/1.1")

    archive_dir = str(tmp_path / "members")
    revisits = read_archives(
        spark,
        archive_dir,
        read_index(spark, archive_dir).where("record_type = 'revisit'"),
    )
    assert row_counts(revisits, "refers_to") == {(1,): 4}


def test_normalise_preserves_third_party_record_bytes(spark, tmp_path):
    content = b"".join(THIRD_PARTY_RECORDS)
    source = tmp_path / "in"
    source.mkdir()
    (source / "cut anywhere.warc.gz").write_bytes(
        gzip.compress(content[:70]) + gzip.compress(content[70:])
    )
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))
    report = normalise_archives(spark, str(source), str(tmp_path / "out"))
    assert row_counts(report, "records", "damage") == Counter([(3, None), (0, None)])
    assert (
        list(members((tmp_path / "out" / "cut anywhere.warc.gz").read_bytes()))
        == THIRD_PARTY_RECORDS
    )
    payloads = row_counts(read_archives(spark, str(tmp_path / "out")), "payload")
    assert payloads == Counter([(b"",), (b"WARC/1.0\r\n\r\n",), (b"\xff\x00\xfe",)])


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    # Deliberately truncate the archive inside its last record.
    (source / "short.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)[:-6])
    )
    with pytest.raises(Exception, match="damaged after 2 records"):
        normalise_archives(spark, str(source), str(tmp_path / "strict"))
    assert not list((tmp_path / "strict").glob("short*"))
    report = normalise_archives(
        spark, str(source), str(tmp_path / "lenient"), salvage=True
    )
    assert row_counts(report, "records", "damage") == {
        (2, "the last record is cut short"): 1
    }


def test_empty_input_round_trips_and_existing_directory_raises(spark, tmp_path):
    assert round_trip(make_documents_df(spark, [], SCHEMA), tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_documents_df(spark, [], SCHEMA), str(tmp_path))


def test_query_reports_every_page(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/pages.parquet")
        .select("page_id", "url", "html")
        .collect()
    )
    assert row_counts(archived_pages(spark, data_dir), "*") == Counter(
        brute_force(rows)
    )
