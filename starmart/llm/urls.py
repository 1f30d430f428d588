"""Normalize equivalent URLs to a canonical form (RFC 3986, section 6.2)."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import evaluate_once

# Query parameters that identify the traffic source rather than the resource.
TRACKING_PARAMETERS = r"(?i)\A(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|\z)"

_URL_PATTERN = r"(?s)\A\s*<?([A-Za-z][A-Za-z0-9+.-]*+://)([^/?#]*@)?([^/?#>\s]++)([^?#>]*+)\??([^#>]*+)"
_UNRESERVED = [
    f"{ord(character):02X}"
    for character in string.ascii_letters + string.digits + "-._~"
]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host, and strips the default port and the host's trailing dot. Decodes unreserved
    characters, uppercases other percent-encodings and resolves dot segments. Drops the fragment and tracking
    parameters, and sorts the remaining parameters by name. URLs that differ in scheme, host or path case stay distinct.
    """

    def normalize_components(text: Column) -> Column:
        scheme, user, host, path, query = (
            F.regexp_extract(text, _URL_PATTERN, group) for group in range(1, 6)
        )
        default_port = F.when(
            F.lower(scheme) == "https://", r"\.?(?::443|:)?\z"
        ).otherwise(r"\.?(?::80|:)?\z")
        origin = F.concat(
            F.lower(scheme),
            user,
            F.regexp_replace(F.lower(host), default_port, F.lit("")),
        )
        return F.when(
            host != "",
            F.concat(
                origin,
                evaluate_once(path, _remove_dot_segments),
                _sort_query_parameters(query),
            ),
        )

    return evaluate_once(
        evaluate_once(F.trim(url), _normalize_escapes), normalize_components
    )


def _normalize_escapes(text: Column) -> Column:
    def normalize_part(part: Column, index: Column) -> Column:
        code = F.upper(F.left(part, F.lit(2)))
        rest = F.substr(part, F.lit(3))
        character = F.when(
            code.isin(_UNRESERVED), F.unhex(code).cast("string")
        ).otherwise(F.concat(F.lit("%"), code))
        return F.when(index == 0, part).otherwise(F.concat(character, rest))

    return F.array_join(
        F.transform(F.split(text, r"%(?=\p{XDigit}{2})"), normalize_part), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    return F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        ),
    )


def _sort_query_parameters(query: Column) -> Column:
    pairs = F.filter(
        F.split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETERS),
    )
    # Keep the sort stable, since the order of a repeated parameter's values may matter.
    keyed = F.transform(
        pairs,
        lambda pair, index: F.struct(
            F.substring_index(pair, "=", 1), index, pair.alias("pair")
        ),
    )
    return F.regexp_replace(
        F.array_join(F.sort_array(keyed)["pair"], "&"), r"\A(?!\z)", "?"
    )
