"""Text helpers. Whitespace includes all Unicode whitespace, such as the ideographic space."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)
_WHITE_SPACE = _SEPARATORS + "\t\n\v\f\r\x85"


def trim_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return F.regexp_like(text, F.lit(r"(?U)\S"))


def pieces(text: Column | str, separator: str) -> Column:
    """Split the text on the `separator` regex and return the trimmed, non-empty parts."""
    # The lookbehind prevents a long run of internal whitespace from being rescanned at each position.
    return F.array_remove(
        F.split(trim_whitespace(text), rf"(?U)(?:\s(?<!\s\s)\s*+)?{separator}\s*+"), ""
    )


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any column is null."""
    return F.concat(*(F.lit(part) for part in parts))


def masked_phone(phone: Column) -> Column:
    """Mask a phone number with "****", keeping the first three and last four characters; null if null or empty."""
    return F.when(
        phone != "",
        concat_text(F.left(phone, F.lit(3)), "****", F.right(phone, F.lit(4))),
    )
