"""Resolve not-modified WARC revisit records to the content of their original responses.

A crawler stores no payload when it receives "304 Not Modified". If the cache validators match, the content is
recovered from the latest earlier full response for the same URL, with headers updated from the revisit (RFC 9111,
sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import evaluate_once
from starmart.llm.as_of import as_of_join
from starmart.llm.urls import canonical_url
from starmart.llm.warc import get_header, parse_records
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

# Revisit resolution outcomes. Only the first two include a payload.
RESOLVED = "resolved"
UNVERIFIED = "unverified"
VALIDATOR_MISMATCH = "validator_mismatch"
NO_EARLIER_RESPONSE = "no_earlier_response"
UNUSABLE = "unusable"

# Headers that apply only to a single connection.
HOP_BY_HOP_HEADERS = """
    connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection
    te trailer transfer-encoding upgrade
""".split()

# Headers that describe the stored payload, which a revisit does not replace.
PAYLOAD_HEADERS = "content-digest content-encoding content-length content-md5 content-range content-type".split()

_FULL_RESPONSE_STATUSES = (200, 203)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit among the WARC records in the binary column ``record``.

    A not-modified revisit has the ``server-not-modified`` profile or status 304. A full response is a complete record
    with status 200 or 203. The matched response must be strictly earlier than the revisit, and timestamp ties between
    responses are broken by the highest record ID.

    Returns ``record_id``, the canonical ``url``, ``captured_at``, ``outcome``, ``response_id`` and
    ``response_captured_at``. The response's ``status``, merged ``headers`` and ``payload`` are populated only for
    revisits that are resolved or unverified (no validator in common). Revisits without a valid URL or timestamp are
    marked unusable. Duplicate revisits are preserved; null records, malformed records and other columns are ignored.
    """
    has_profile = get_header("fields", "warc-profile").endswith("/server-not-modified")
    is_revisit = F.col("record_type").isin("revisit", "response") & (
        has_profile | (F.col("status") == 304)
    )
    is_full = (
        (F.col("record_type") == "response")
        & F.col("status").isin(*_FULL_RESPONSE_STATUSES)
        & F.col("is_complete")
    )
    captures = parse_records(records).select(
        F.monotonically_increasing_id().alias("row"),
        F.when(is_full, "response").when(is_revisit, "revisit").alias("role"),
        "record_id",
        canonical_url(F.col("target_uri")).alias("url"),
        "captured_at",
        _cache_validators().alias("validators"),
        "status",
        F.coalesce("headers", F.array()).alias("headers"),
        F.when(is_full, F.col("payload")).alias("payload"),
    )
    captures = materialize(captures, "captures")
    revisits = captures.filter("role = 'revisit'").select(
        "record_id", "url", "captured_at", "validators", "headers"
    )
    responses = captures.filter("role = 'response'")

    matched = materialize(
        as_of_join(revisits, responses, "url", "captured_at", "row", "record_id"),
        "revisits",
    )
    response = F.struct(
        "record_id", "captured_at", "validators", "status", "headers", "payload"
    ).alias("response")
    joined = lookup_join(
        matched, responses.select("row", response), ["row"]
    ).withColumn("outcome", _resolution_status())

    is_reusable = F.col("outcome").isin(RESOLVED, UNVERIFIED)
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        F.col("response.record_id").alias("response_id"),
        F.col("response.captured_at").alias("response_captured_at"),
        F.when(is_reusable, F.col("response.status")).alias("status"),
        F.when(
            is_reusable, merge_headers(F.col("response.headers"), F.col("headers"))
        ).alias("headers"),
        F.when(is_reusable, F.col("response.payload")).alias("payload"),
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert eligible revisit headers: drop all stored values with the same name, then append the incoming ones."""
    connection = F.array_join(
        F.filter(incoming, lambda header: header["name"] == "connection")["value"], ","
    )
    excluded_names = F.concat(
        F.lit(HOP_BY_HOP_HEADERS + PAYLOAD_HEADERS),
        F.split(F.lower(connection), r"[\s,]+"),
    )
    updated_names = F.array_except(incoming["name"], excluded_names)

    def merge(names: Column) -> Column:
        unchanged = F.filter(
            stored, lambda header: ~F.array_contains(names, header["name"])
        )
        return F.concat(
            unchanged,
            F.filter(incoming, lambda header: F.array_contains(names, header["name"])),
        )

    return evaluate_once(updated_names, merge)


def _cache_validators() -> Column:
    return F.struct(
        get_header("fields", "warc-payload-digest").alias("digest"),
        F.coalesce(
            get_header("headers", "etag"), get_header("fields", "warc-etag")
        ).alias("etag"),
        get_header("headers", "last-modified").alias("modified"),
    )


def _resolution_status() -> Column:
    revisit = F.col("validators")
    stored = F.col("response.validators")

    def strip_weak_prefix(etag: Column) -> Column:
        return F.regexp_replace(etag, r"\AW/", "")

    def get_algorithm(digest: Column) -> Column:
        return F.lower(F.substring_index(digest, ":", 1))

    # A weak revisit ETag matches the equivalent strong ETag, but not vice versa.
    # Last-Modified is ignored when both records have an ETag.
    same_etag = F.when(
        revisit["etag"].startswith("W/"),
        strip_weak_prefix(revisit["etag"]) == strip_weak_prefix(stored["etag"]),
    )
    same_etag = same_etag.otherwise(revisit["etag"] == stored["etag"])
    same_version = F.coalesce(same_etag, revisit["modified"] == stored["modified"])
    same_digest = F.when(
        get_algorithm(revisit["digest"]) == get_algorithm(stored["digest"]),
        F.lower(revisit["digest"]) == F.lower(stored["digest"]),
    )
    return (
        F.when(F.isnull("url") | F.isnull("captured_at"), UNUSABLE)
        .when(F.isnull("response"), NO_EARLIER_RESPONSE)
        .when(~same_version | ~same_digest, VALIDATOR_MISMATCH)
        .when(same_version | same_digest, RESOLVED)
        .otherwise(UNVERIFIED)
    )
