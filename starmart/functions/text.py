"""Expressions for case conversion, trimming and text cleaning.

"Space" means U+0020 only, as in SQL's ``trim``; "whitespace" means any Unicode whitespace character.
"""

import re
import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# The only letter that lowercases to two code points, the second being this combining dot.
_DOTTED_I = "İ"
_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"

# Digraphs whose titlecase and uppercase forms differ.
_DIGRAPHS = {"ǅ": "Ǆ", "ǈ": "Ǉ", "ǋ": "Ǌ", "ǲ": "Ǳ"}

# All case forms of the letters above, plus uppercase Roman numerals and circled letters (cased non-word characters).
_IRREGULAR_CASE_CHARACTERS = f"{_DOTTED_I}Ǆ-ǌǱ-ǳⅠ-ⅯⒶ-Ⓩ"

# Text that ``initcap`` alone handles correctly. Enumerating the character class lets the JVM use a lookup table.
_ASCII_RUN_PATTERN = f"(?>[{string.ascii_letters}{string.digits} ]*)"
_SPACE_SEPARATED_PATTERN = rf"\A{_ASCII_RUN_PATTERN}(?:[^{_IRREGULAR_CASE_CHARACTERS}] {_ASCII_RUN_PATTERN})*+[^{_IRREGULAR_CASE_CHARACTERS}]?\z"

_WORD_BREAK = "_ "


def replace_sequentially(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every occurrence of each key with its value, applying the replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def title_case(text: ColumnOrName) -> Column:
    """Uppercase the first character of each alphanumeric run and lowercase the rest: ``D'Amico-Neri 2b``.

    Spark's ``initcap`` treats only spaces as word boundaries, which is enough for most names. For the rest, each
    non-space separator is temporarily wrapped in markers that end in a space. Unlike splitting into words, this
    stays within whole-stage codegen.
    """
    marked = F.regexp_replace(text, r"[^\p{L}\p{Nd} ]", f"{_WORD_BREAK}$0{_WORD_BREAK}")
    replacements = {
        f"I{_DOT_ABOVE}": _DOTTED_I,
        f"i{_DOT_ABOVE}": "i",
        _WORD_BREAK: "",
        **_DIGRAPHS,
    }
    is_initcap_safe = as_column(text).rlike(_SPACE_SEPARATED_PATTERN)
    return F.when(is_initcap_safe, F.initcap(text)).otherwise(
        replace_sequentially(F.initcap(marked), replacements)
    )


def is_missing(text: ColumnOrName) -> Column:
    """True if the text is null or empty. A string of spaces is not considered missing."""
    return F.isnull(text) | (as_column(text) == "")


def has_text(text: ColumnOrName) -> Column:
    """True if the text contains at least one non-space character; null for null input."""
    return F.trim(text) != ""


def strip_white_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def regex_alternation(literals: Iterable[str]) -> str:
    """Return a regex that matches any of the literal strings, tried in order."""
    return "(?:" + "|".join(re.escape(literal) for literal in literals) + ")"


def strip_prefix(
    text: ColumnOrName, prefixes: Sequence[str], ignore_case: bool = True
) -> Column:
    """Remove the first matching prefix once, then trim."""
    return F.trim(
        F.regexp_replace(
            text, rf"{_regex_flags(ignore_case)}\A{regex_alternation(prefixes)}", ""
        )
    )


def strip_suffix(
    text: ColumnOrName, suffixes: Sequence[str], ignore_case: bool = True
) -> Column:
    """Remove the longest matching suffix once, then trim."""
    return F.trim(
        F.regexp_replace(
            text, rf"{_regex_flags(ignore_case)}{regex_alternation(suffixes)}\z", ""
        )
    )


def strip_tokens(text: ColumnOrName, tokens: Sequence[str]) -> Column:
    """Remove all occurrences of ``tokens``, ignoring case, then trim.

    Longer tokens are tried first; otherwise ``dott.`` would match within ``dott.ssa`` and leave ``ssa`` behind.
    """
    longest_first = sorted(tokens, key=len, reverse=True)
    return F.trim(
        F.regexp_replace(
            text, _regex_flags(ignore_case=True) + regex_alternation(longest_first), ""
        )
    )


def remap(value: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key of ``replacements``. Replacements do not chain."""
    original = result = as_column(value)
    for old, new in replacements.items():
        result = F.when(original == old, new).otherwise(result)
    return result


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase runs of letters; null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )


def normalize_for_matching(text: ColumnOrName) -> Column:
    """Return a match key that ignores differences in case, accents and word separators."""
    return F.collate(
        F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{Nd}]+", " ")), "UNICODE_CI_AI"
    )


def normalize_newlines(text: ColumnOrName) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace_sequentially(as_column(text), {"\r\n": "\n", "\r": "\n"})


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes and keeping every validly encoded character.

    Spark can only replace invalid bytes with U+FFFD. Any U+FFFD already in the input is therefore escaped first and
    restored after the ones inserted by Spark have been removed.
    """
    raw_text = as_column(content).cast("string")
    escaped = replace_sequentially(raw_text, {"~": "~0", REPLACEMENT_CHARACTER: "~1"})
    unescape_map = {REPLACEMENT_CHARACTER: "", "~1": REPLACEMENT_CHARACTER, "~0": "~"}
    return F.coalesce(
        F.try_validate_utf8(raw_text),
        replace_sequentially(F.make_valid_utf8(escaped), unescape_map),
    )


def _regex_flags(ignore_case: bool) -> str:
    return "(?iu)" if ignore_case else ""
