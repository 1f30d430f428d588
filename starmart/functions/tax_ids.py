"""Format and checksum validation for Italian VAT numbers (*partita IVA*) and tax codes (*codice fiscale*)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, as_column, literal_array

NUMERIC_LENGTH = 11
PERSONAL_LENGTH = 16

# Tax code checksum contributions at odd positions, indexed by character value (0 to 25).
ODD_POSITION_VALUES = (
    1,
    0,
    5,
    7,
    9,
    13,
    15,
    17,
    19,
    21,
    2,
    4,
    18,
    20,
    11,
    3,
    6,
    8,
    12,
    14,
    16,
    10,
    22,
    25,
    24,
    23,
)

# Luhn checksum contributions at doubled positions, indexed by digit.
DOUBLED_DIGIT_VALUES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def normalize_identifier(identifier: ColumnOrName) -> Column:
    """Return the identifier trimmed and uppercased if it matches one of the two formats, else null.

    The numeric format, for VAT numbers and company tax codes, is eleven ASCII digits that are not all zeros. The
    personal format is sixteen ASCII letters or digits. Placeholders such as ``n.d.`` match neither.
    """
    trimmed = F.trim(identifier)
    return F.when(
        trimmed.rlike(r"\A(?:(?!0{11})[0-9]{11}|[0-9A-Za-z]{16})\z"), F.upper(trimmed)
    )


def has_valid_check_digit(identifier: ColumnOrName) -> Column:
    """True if a numeric identifier passes the Luhn check."""
    return (
        _checksum(as_column(identifier), odd=range(10), even=DOUBLED_DIGIT_VALUES) % 10
        == 0
    )


def has_valid_check_letter(identifier: ColumnOrName) -> Column:
    """True if a personal tax code ends with the check letter computed from its first 15 characters."""
    checksum = _checksum(
        F.substring(identifier, 1, 15), odd=ODD_POSITION_VALUES, even=range(26)
    )
    return F.ascii(F.substring(identifier, 16, 1)) == checksum % 26 + ord("A")


def _checksum(text: Column, odd: Sequence[int], even: Sequence[int]) -> Column:
    """Sum each character's entry in the ``odd`` or ``even`` lookup table, chosen by its 1-based position."""

    def get_contribution(character: Column, index: Column) -> Column:
        value = F.ascii(character) - F.when(character <= "9", ord("0")).otherwise(
            ord("A")
        )
        return F.get(
            F.when(index % 2 == 0, literal_array(odd, "int")).otherwise(
                literal_array(even, "int")
            ),
            value,
        )

    return F.aggregate(
        F.transform(F.split(text, ""), get_contribution),
        F.lit(0),
        lambda acc, value: acc + value,
    )
