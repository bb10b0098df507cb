"""String cleaning and name building.

The raw bulk files carry missing values as text tokens and pad fields with all
kinds of Unicode whitespace. Cleaning turns a token into NULL first, then strips
the whitespace, so a field of blanks becomes ``''`` (not NULL).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing (the pandas default NA token list); matched
# exactly, case and spacing as written, before any trimming.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Every character for which Python's str.isspace() holds (29 code points).
UNICODE_WHITESPACE: str = "".join(
    chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
)

# Unicode case folding: characters that fold to one other character, and those
# that fold to several, such as the sharp s.
_FOLDED = {chr(code): chr(code).casefold() for code in range(sys.maxunicode + 1) if chr(code).casefold() != chr(code)}
FOLDS_TO_ONE = {c: to for c, to in _FOLDED.items() if len(to) == 1}
FOLDS_TO_SEVERAL = {c: to for c, to in _FOLDED.items() if len(to) > 1}


def null_tokens(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL where the value equals one of ``tokens`` exactly, else the value."""
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; inner whitespace stays."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def clean_string(c: Column, tokens: Iterable[str] = MISSING_TOKENS, trim: bool = True) -> Column:
    """Token to NULL, then (optionally) trim: the cleaning rule of every raw field."""
    out = null_tokens(c, tokens)
    return trim_unicode(out) if trim else out


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, a NULL part counting as '', trimmed."""
    return trim_unicode(F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))))


def assignee_name(organization: Column, first: Column, last: Column) -> Column:
    """The organisation when it is neither NULL nor '', else the person's full name."""
    return F.when(organization.isNotNull() & (organization != ""), organization).otherwise(
        full_name(first, last)
    )


def fold_case(c: Column) -> Column:
    """The text with Unicode case folding applied, as by ``str.casefold``."""
    one = F.translate(c, "".join(FOLDS_TO_ONE), "".join(FOLDS_TO_ONE.values()))
    pairs = F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in FOLDS_TO_SEVERAL.items()])
    several = F.aggregate(pairs, one, lambda text, pair: F.replace(text, pair[0], pair[1]))
    return F.when(one.rlike(f"[{''.join(FOLDS_TO_SEVERAL)}]"), several).otherwise(one)


def normalize_name(c: Column) -> Column:
    """Case-folded name with each whitespace run collapsed to one space and trimmed.

    Used to find names that differ only in case and spacing; punctuation stays.
    """
    ws_class = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in UNICODE_WHITESPACE) + "]+"
    return trim_unicode(F.regexp_replace(fold_case(c), ws_class, " "))
