"""Derive ``metadata`` (WAT) and plain-text ``conversion`` (WET) records from WARC response records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.llm.warc.records import (
    digest_matches,
    get_header,
    labelled_digest,
    build_headers,
    record_id,
)
from crewlens.llm.warc.responses import RESPONSE_TYPE, read_response
from crewlens.llm.workers import map_texts


def build_derived_records(records_df: DataFrame) -> DataFrame:
    """Build WAT and WET records with columns ``warc_type``, ``headers``, ``block`` and ``source_headers``.

    Every response produces a metadata record. Its JSON contains all WARC and HTTP headers in order, the computed
    digests and whether the declared ones match, and the page's title, meta tags and links. HTML and plain-text
    responses also produce a conversion record with the full visible text, which may be empty. Both reference the
    response in ``WARC-Refers-To`` and keep its target URI and date. The metadata record references the conversion
    record in ``WARC-Concurrent-To``.

    A null, empty or unparseable block produces only a metadata record, with an ``Error``. Records of other types or
    without headers are skipped, and missing headers are omitted. Record ids are deterministic, so reruns and duplicate
    rows produce the same ids. Other columns are ignored. No shuffle is required.
    """
    source_headers = F.col("source_headers")
    responses_df = records_df.filter(
        get_header(F.col("headers"), "WARC-Type") == "response"
    ).select(
        F.col("headers").alias("source_headers"),
        F.coalesce("block", F.lit(b"")).alias("source_block"),
        map_texts(read_response, F.col("block"), RESPONSE_TYPE).alias("response"),
    )
    responses_df = responses_df.withColumns(
        {
            "block_digest": labelled_digest(F.sha1("source_block")),
            "payload_digest": labelled_digest(F.col("response.payload_sha1")),
            "source_id": get_header(source_headers, "WARC-Record-ID"),
            "uri": get_header(source_headers, "WARC-Target-URI"),
            "date": get_header(source_headers, "WARC-Date"),
            "has_text": F.col("response.text").isNotNull(),
        }
    )
    derived = F.array(
        _build_derived_record(
            "metadata", "application/json", F.to_json(_metadata_envelope())
        ),
        _build_derived_record(
            "conversion", "text/plain; charset=utf-8", F.col("response.text")
        ),
    )
    derived_df = responses_df.select(
        "*", F.inline(F.filter(derived, lambda record: record["block"].isNotNull()))
    )

    is_metadata = F.col("warc_type") == "metadata"
    fields = {
        "WARC-Type": F.col("warc_type"),
        "WARC-Record-ID": _derived_record_id(F.col("warc_type")),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Refers-To": F.col("source_id"),
        "WARC-Concurrent-To": F.when(
            is_metadata & F.col("has_text"), _derived_record_id(F.lit("conversion"))
        ),
        "WARC-Truncated": F.when(
            ~is_metadata, get_header(source_headers, "WARC-Truncated")
        ),
        "Content-Type": F.col("content_type"),
    }
    return derived_df.select(
        "warc_type",
        build_headers(fields, F.col("block")).alias("headers"),
        "block",
        "source_headers",
    )


def _build_derived_record(warc_type: str, content_type: str, content: Column) -> Column:
    return _named_struct(
        {
            "warc_type": F.lit(warc_type),
            "content_type": F.lit(content_type),
            "block": content.cast("binary"),
        }
    )


def _derived_record_id(warc_type: Column) -> Column:
    return record_id(
        F.concat_ws(" ", warc_type, "source_id", "uri", "date", "block_digest")
    )


def _metadata_envelope() -> Column:
    source_headers = F.col("source_headers")
    block = F.col("source_block")
    response = F.col("response")
    entity_body = F.substr(
        block, F.octet_length(block) - response["payload_length"] + 1
    )
    html_fields = {
        "Title": response["title"],
        "Metas": response["metas"],
        "Links": response["links"],
    }
    http_fields = {
        "Status": response["status"],
        "Headers": response["headers"],
        "Entity-Length": response["payload_length"],
        "Entity-Digest": F.col("payload_digest"),
        "Entity-Digest-Matches": _header_digest_matches(
            "WARC-Payload-Digest", F.col("payload_digest"), entity_body
        ),
        "HTML-Metadata": F.when(
            response["links"].isNotNull(), _named_struct(html_fields)
        ),
    }
    payload_fields = {
        "Block-Digest": F.col("block_digest"),
        "Block-Digest-Matches": _header_digest_matches(
            "WARC-Block-Digest", F.col("block_digest"), block
        ),
        "HTTP-Response-Metadata": F.when(
            response["status"].isNotNull(), _named_struct(http_fields)
        ),
        "Error": response["error"],
    }
    return _named_struct(
        {
            "Envelope": _named_struct(
                {
                    "WARC-Header-Metadata": source_headers,
                    "Payload-Metadata": _named_struct(payload_fields),
                }
            )
        }
    )


def _header_digest_matches(
    header_name: str, computed: Column, content: Column
) -> Column:
    """Validate the digest in ``header_name``, rehashing ``content`` only if it differs from the ``computed`` SHA-1."""
    declared = get_header(F.col("source_headers"), header_name)
    return F.when(declared == computed, True).otherwise(
        digest_matches(declared, content)
    )


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
