"""Detect licenses by hashing normalized text, loosely following the SPDX matching guidelines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.license_catalog import known_licenses
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

# Maps spelling variants to their canonical form. Entries are lowercase, without spaces or punctuation.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Matches leading indentation, comment markers and bullets.
_LINE_PREFIX = r"^[^\p{L}\p{N}\n\r©(]*+"
# The word "copyright" alone is not treated as a notice, since a wrapped line may start with it.
_COPYRIGHT_NOTICE = (
    r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) *+\d{4}).{0,200}+$"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{1,4})[.)][ \t]"
# Strip the article "a" along with spaces and punctuation; otherwise "a GPL" would match "AGPL".
_IGNORED = r"[^\p{L}\p{N}\n]++|a(?!\p{L})(?<!\p{L}a)"
_ALL_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def canonical_lines(text: Column) -> Column:
    """Normalize each line to lowercase letters and digits with canonical spelling.

    Copyright lines of up to about 200 characters are blanked, and numbered list markers are removed.
    """
    lowercased = F.lower(F.coalesce(F.make_valid_utf8(text), F.lit("")))
    stripped = F.regexp_replace(
        lowercased, f"(?m){_LINE_PREFIX}(?:{_COPYRIGHT_NOTICE}|{_LIST_MARKER})", ""
    )
    canonical = F.regexp_replace(
        F.replace(stripped, F.lit("&"), F.lit("and")), _IGNORED, ""
    )
    for variant, standard in SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(standard))
    return canonical


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 digest of normalized lines, ignoring line breaks.

    "All rights reserved" is removed as part of the copyright notice, unless it is the entire text.
    """
    joined = F.replace(lines, F.lit("\n"), F.lit(""))
    return F.sha2(
        F.regexp_replace(
            joined,
            rf"{_ALL_RIGHTS_RESERVED_TEXT}(?:(?!\z)|(?<!\A{_ALL_RIGHTS_RESERVED_TEXT}))",
            "",
        ),
        256,
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a license catalog.

    ``catalog`` has a ``license_id`` and ``text`` per variant and defaults to ``known_licenses``. Matching is exact
    after normalization, so a license with a changed or added word is not detected.

    Returns ``doc_id``, the full-text ``digest``, ``license_id`` for a full-text match (the smallest ID if several
    match), the sorted ``license_ids`` of all full-text, paragraph and line matches, and ``copies``. Rows are
    deduplicated by ID (including null) and digest, with the row count in ``copies``. Text that is null or has no
    words never matches. Other columns are ignored, and empty input produces empty output.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    catalog_digests = catalog.select(
        "license_id", canonical_digest(canonical_lines(F.col("text"))).alias("part")
    )
    lookup = catalog_digests.filter(F.col("part") != F.sha2(F.lit(""), 256)).groupBy(
        F.unhex("part").alias("part")
    )
    lookup = materialize(
        lookup.agg(F.collect_set("license_id").alias("found")).coalesce(1), "licenses"
    )

    lines = F.col("lines")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, "\n\n+")).otherwise(
        F.array()
    )
    part_digests = F.transform(
        F.array_remove(F.array_union(F.split(lines, "\n"), paragraphs), ""),
        canonical_digest,
    )
    digests = (
        docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
        .select(
            "doc_id",
            canonical_digest(lines).alias("digest"),
            part_digests.alias("parts"),
        )
        .select(
            "doc_id",
            "digest",
            F.transform(F.array_prepend("parts", F.col("digest")), F.unhex).alias(
                "parts"
            ),
        )
    )
    digests = materialize(digests, "digests").select(
        "doc_id", "digest", F.posexplode("parts").alias("place", "part")
    )

    is_full_text = F.col("place") == 0
    return (
        lookup_join(digests, lookup, ["part"])
        .filter(is_full_text | F.isnotnull("found"))
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, F.array_min("found"))).alias("license_id"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("found")))).alias(
                "license_ids"
            ),
            F.count_if(is_full_text).alias("copies"),
        )
    )
