"""Tests for WARC files and their derived metadata and text records. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import uuid
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from crewlens.llm.warc import responses
from crewlens.llm.warc.derivatives import build_derived_records
from crewlens.llm.warc.records import read_records, record_id, write_records
from crewlens.llm.warc.responses import parse_html, read_response
from tests.helpers import create_df, get_physical_plan, settings
from tests.llm.corpus import generate_text, with_conflicting_columns

RECORDS_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
HTML_PAGE = (
    "<!DOCTYPE html><html><head><title>Tea &amp; cake</title><META name=\"author\" content='A > B'>"
    '<script>var end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden</p> --><h1>Men<b>u</b></h1>'
    '<p>1 < 2,\n   see <a class=x HREF="/a?x=1&amp;y=2">the <i>list</i></a><br>Café <img src=cake.png></body></html>'
)
CONTENT_ENCODINGS = [
    ("gzip", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda content: zlib.compress(content, wbits=-zlib.MAX_WBITS)),
    ("br", lambda content: pa.compress(content, "brotli", asbytes=True)),
    ("zstd", lambda content: pa.compress(content, "zstd", asbytes=True)),
    (
        "gzip, br",
        lambda content: pa.compress(gzip.compress(content), "brotli", asbytes=True),
    ),
]


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def make_response_record(name, block, *headers):
    default_headers = [
        ("WARC-Type", "response"),
        ("warc-record-id", name),
        ("WARC-Target-URI", f"http://{name}/"),
    ]
    return [*default_headers, *headers], block


def serialise_record(headers, block):
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def collect_derived_records(spark, records):
    rows = build_derived_records(
        with_conflicting_columns(create_df(spark, RECORDS_SCHEMA, records))
    ).collect()
    return [(dict(row.headers), bytes(row.block)) for row in rows]


def make_edge_case_records():
    rng = random.Random(0)
    fragments = [
        b"\r\n",
        b"\r",
        b"\n",
        b"\r\n\r\n",
        b"\xff\x00",
        b"WARC/1.1\r\nContent-Length: 1",
        b" ",
        b"x",
    ]
    blocks = [
        b"".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(500)
    ] + [rng.randbytes(3 << 20), b""]
    return [([("N", str(i)), ("N", "é")], block) for i, block in enumerate(blocks)]


def test_response_produces_linked_metadata_and_text_records(spark):
    block = make_http_response(
        HTML_PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    warc_headers = [
        ("WARC-Date", "2026-01-02T03:04:05Z"),
        ("WARC-Block-Digest", digest(block)),
    ]
    source = make_response_record(
        "one", block, *warc_headers, ("WARC-Payload-Digest", digest(b"something else"))
    )
    (metadata, envelope_json), (conversion, text) = collect_derived_records(
        spark, [source]
    )

    assert text.decode() == "Tea & cake\nMenu\n1 < 2, see the list\nCafé"
    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    for headers, content in ((metadata, envelope_json), (conversion, text)):
        assert (headers["WARC-Refers-To"], headers["WARC-Target-URI"]) == (
            "one",
            "http://one/",
        )
        assert headers["WARC-Date"] == "2026-01-02T03:04:05Z"
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            digest(content),
            str(len(content)),
        )

    envelope = json.loads(envelope_json)["Envelope"]
    assert [
        tuple(field.values()) for field in envelope["WARC-Header-Metadata"]
    ] == source[0]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert [field["value"] for field in http_metadata["Headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert envelope["Payload-Metadata"]["Block-Digest-Matches"] is True
    assert (http_metadata["Entity-Digest"], http_metadata["Entity-Digest-Matches"]) == (
        digest(HTML_PAGE.encode()),
        False,
    )
    assert http_metadata["HTML-Metadata"] == {
        "Title": "Tea & cake",
        "Metas": [{"name": "author", "value": "A > B"}],
        "Links": [
            {"path": "A@/href", "url": "/a?x=1&y=2", "text": "the list"},
            {"path": "IMG@/src", "url": "cake.png"},
        ],
    }


def test_verifies_digests_using_declared_algorithm_and_encoding(spark):
    def generate_digests(content):
        for algorithm in ("md5", "sha1", "SHA-1", "sha256", "sha-512"):
            raw = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
            base32 = base64.b32encode(raw).decode()
            yield from (
                f"{algorithm}:{encoded}"
                for encoded in (raw.hex(), base32, base32.lower().rstrip("="))
            )

    def collect_digest_matches(payload, make_digest_pairs):
        block = make_http_response(payload, "Content-Type: image/png")
        header_names = "WARC-Block-Digest", "WARC-Payload-Digest"
        records = [
            make_response_record("image", block, *zip(header_names, values))
            for values in make_digest_pairs(block)
        ]
        payload_metadata = (
            json.loads(envelope_json)["Envelope"]["Payload-Metadata"]
            for _, envelope_json in collect_derived_records(spark, records)
        )
        return {
            (
                metadata.get("Block-Digest-Matches"),
                metadata["HTTP-Response-Metadata"].get("Entity-Digest-Matches"),
            )
            for metadata in payload_metadata
        }

    image = b"\x89PNG\xc3\xa9\xff"
    assert collect_digest_matches(
        image, lambda block: zip(generate_digests(block), generate_digests(image))
    ) == {(True, True)}
    assert collect_digest_matches(
        image, lambda block: zip(generate_digests(image), generate_digests(block))
    ) == {(False, False)}
    assert collect_digest_matches(
        b"", lambda block: zip(generate_digests(block), generate_digests(b""))
    ) == {(True, True)}
    assert collect_digest_matches(
        image, lambda block: [("crc32:0a1b2c3d", "sha1:"), ("", None)]
    ) == {(None, None)}


def test_handles_edge_case_records(spark):
    long_text = generate_text(1, 300_000)
    records = [
        make_response_record("null", None),
        make_response_record(
            "image", make_http_response(b"\x89PNG", "Content-Type: image/png")
        ),
        make_response_record(
            "empty", make_http_response(b"", "Content-Type: text/html"), (None, None)
        ),
        *[make_response_record("long", make_http_response(f"<p>{long_text}".encode()))]
        * 2,
        ([("WARC-Type", "request")], b"GET / HTTP/1.1"),
        (None, b"x"),
    ]
    rows = collect_derived_records(spark, records)
    metadata_refs = [
        headers["WARC-Refers-To"]
        for headers, _ in rows
        if headers["WARC-Type"] == "metadata"
    ]
    texts = [
        (headers["WARC-Refers-To"], block.decode())
        for headers, block in rows
        if headers["WARC-Type"] == "conversion"
    ]
    assert metadata_refs == ["null", "image", "empty", "long", "long"]
    assert texts == [("empty", ""), ("long", long_text), ("long", long_text)]
    assert b"not an HTTP response" in rows[0][1] and rows[-2:] == rows[-4:-2]
    assert collect_derived_records(spark, []) == []


@pytest.mark.parametrize(
    "payload, headers",
    [
        (b"<p>caf\xe9 \x80", ["Content-Type: text/html;\r\n charset=ISO-8859-1"]),
        (
            b'<meta charset="windows-1252">caf\xe9 \x80',
            ["Content-Type: text/html; charset=nonsense"],
        ),
        ("café €".encode("utf-16"), ["content-type: TEXT/PLAIN; charset=utf-8"]),
        ("café €".encode(), ["Content-Type: text/plain; charset=hex"]),
        (gzip.compress("<p>café €".encode()), ["Content-Encoding: gzip"]),
        (
            b"4\r\n<p>c\r\n8;x=y\r\n" + "afé €".encode() + b"\r\n0\r\n\r\n",
            ["Transfer-Encoding: chunked"],
        ),
    ],
    ids=["latin", "meta", "byte-order mark", "no text codec", "gzip", "chunked"],
)
def test_payloads_are_decoded(payload, headers):
    assert read_response(make_http_response(payload, *headers))["text"] == "café €"


@pytest.mark.parametrize("coding, compress", CONTENT_ENCODINGS)
def test_decompresses_supported_content_encodings(coding, compress):
    headers = "Content-Type: text/html", f"Content-Encoding: {coding}"
    assert (
        read_response(make_http_response(compress("<p>café €".encode()), *headers))[
            "text"
        ]
        == "café €"
    )
    assert read_response(make_http_response(b"", *headers))["text"] == ""


def test_reports_decompression_errors(monkeypatch):
    monkeypatch.setattr(responses, "MAX_INFLATED_BYTES", 1000)
    corrupt_payloads = [
        (b"junk", coding) for coding in ("gzip", "br", "zstd", "compress")
    ]
    for payload, coding in (
        *corrupt_payloads,
        *((compress(b"<" * 10**6), coding) for coding, compress in CONTENT_ENCODINGS),
    ):
        result = read_response(
            make_http_response(payload, f"Content-Encoding: {coding}")
        )
        assert result["error"] and result["status"] == 200 and "text" not in result


@pytest.mark.parametrize("unclosed", ["<!--", "<script>", "<a b='", "<p ", "<?"])
def test_unclosed_markup_is_parsed_in_one_pass(unclosed):
    assert parse_html("seen" + unclosed * 100_000)["text"] == "seen"


@pytest.mark.parametrize("packing", ["plain", "gzip", "gzip by record"])
def test_reader_splits_records_by_content_length(spark, tmp_path, packing):
    records = make_edge_case_records()
    parts = [serialise_record(*record) for record in records]
    content = b"".join(
        map(gzip.compress, parts) if packing == "gzip by record" else parts
    )
    (tmp_path / ("a.warc" if packing == "plain" else "a.warc.gz")).write_bytes(
        gzip.compress(content) if packing == "gzip" else content
    )
    rows = read_records(spark, str(tmp_path)).collect()
    assert [
        (list(map(tuple, row.headers[:-1])), row.block, row.error) for row in rows
    ] == [(*r, None) for r in records]


def test_uncompressed_files_over_split_size_are_streamed_by_one_task_each(
    spark, tmp_path
):
    records = make_edge_case_records()
    for name in ("a.warc", "b.warc"):
        (tmp_path / name).write_bytes(
            b"".join(serialise_record(*record) for record in records)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        result = read_records(spark, str(tmp_path))
        assert [(row.block, row.error) for row in result.collect()] == [
            (block, None) for _, block in records
        ] * 2
        assert (
            result.rdd.getNumPartitions() == 2
            and "binaryFile" not in get_physical_plan(result)
        )
        assert result.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") == "64"
        assert (
            SparkSession.active().conf.get("spark.sql.files.maxPartitionBytes") == "64"
        )


def test_writes_standard_gzipped_warc(spark, tmp_path):
    records = make_edge_case_records()
    write_records(
        create_df(spark, RECORDS_SCHEMA, records).coalesce(1), str(tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert gzip.decompress(part_file.read_bytes()) == b"".join(
        serialise_record(*record) for record in records
    )


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = serialise_record([], b"sound")
    wrong_length_record = valid_record.replace(b"Length: 5", b"Length: 2")
    parts = [
        b"junk\r\n\r\n",
        valid_record,
        wrong_length_record,
        b"WARC/1.0\r\nA: b\r\n\r\n",
        valid_record,
        valid_record[:-6],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(parts))
    assert [
        (row.block, row.error) for row in read_records(spark, str(tmp_path)).collect()
    ] == [
        (b"junk", "not a WARC record"),
        (b"sound", None),
        (b"so", "wrong Content-Length"),
        (b"", "no Content-Length"),
        (b"sound", None),
        (b"sou", "truncated record"),
    ]


def test_record_ids_are_name_based_uuids(spark):
    names = [f"name {i}" for i in range(50)]
    ids = (
        create_df(spark, "name string", [(name,) for name in names])
        .select(record_id(F.col("name")))
        .collect()
    )
    assert [actual for (actual,) in ids] == [
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>" for name in names
    ]


def test_each_page_is_parsed_once_and_never_shuffled(spark):
    plan = get_physical_plan(
        build_derived_records(
            create_df(
                spark,
                RECORDS_SCHEMA,
                [make_response_record("one", make_http_response(b"<p>x"))],
            )
        )
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
