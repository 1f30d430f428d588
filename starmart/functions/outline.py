"""Split text into sections by heading.

A heading is a line that starts with one of the given prefixes, ignoring case and leading whitespace.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName
from starmart.functions.text import (
    regex_alternation,
    strip_white_space,
    normalize_newlines,
)

_BULLET_CHARACTERS = "-* "


def split_sections(text: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Return the text before the first heading, then each heading with its body. A trailing newline is ignored."""
    lines = F.concat(
        F.lit("\n"), F.regexp_replace(normalize_newlines(text), r"\n\z", "")
    )
    return F.split(lines, rf"\n(?={_heading_pattern(prefixes)})")


def extract_introduction(sections: ColumnOrName) -> Column:
    """Return the stripped text before the first heading."""
    return strip_white_space(F.get(sections, 0))


def extract_section_items(sections: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Return the non-blank lines, without bullets, of the last matching section that has a body (even a blank one)."""
    matching_sections = F.filter(
        sections,
        lambda section: section.rlike(rf"\A{_heading_pattern(prefixes)}[^\n]*+\n"),
    )
    lines = F.split(
        F.coalesce(F.try_element_at(matching_sections, F.lit(-1)), F.lit("")), "\n"
    )
    items = F.filter(
        lines, lambda line, index: (index > 0) & (strip_white_space(line) != "")
    )
    return F.transform(
        items, lambda item: strip_white_space(F.btrim(item, F.lit(_BULLET_CHARACTERS)))
    )


def _heading_pattern(prefixes: Sequence[str]) -> str:
    return rf"[\p{{IsWhite_Space}}&&[^\n]]*+(?i:{regex_alternation(prefixes)})"
