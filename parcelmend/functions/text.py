"""Text helpers. The register treats '' as missing, so every test of presence goes through
`blank` / `not_blank`, and normalised text is stored with '' turned into null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters, or runs of anything else; title case capitalises each letter run.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_blank(c: Column | str) -> Column:
    """'' becomes null; any other value, spaces included, is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def blank(c: Column | str) -> Column:
    """True for null or ''. A value of spaces only is not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: Column | str) -> Column:
    return ~blank(c)


def integer_text(c: Column | str) -> Column:
    """Integer value as decimal text ('12' for 12 or 12.0); null stays null."""
    return _col(c).cast("long").cast("string")


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    O'BRIEN -> O'Brien, ST JOHN'S -> St John'S, SMITH-JONES -> Smith-Jones, 3RD -> 3Rd.
    The text is split into letter and non-letter runs and each run is capitalised with
    initcap, so the whole expression stays inside whole-stage code generation.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    return F.when(c.isNotNull(), F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))
