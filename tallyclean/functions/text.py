"""Text repairs: trimming, case normalisation and null-marker tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyclean.schema import NULL_MARKERS

# Runs of letters/digits and runs of everything else; used to title-case word by word.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs, line breaks and no-break spaces stay."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Lowercase, then uppercase every letter or digit that starts the value or follows a
    character that is neither ('same-day' -> 'Same-Day', "o'neil" -> "O'Neil").

    Spark's ``initcap`` only starts words after a space, so values made of ASCII letters,
    digits, spaces and hyphens take a fast path: a space is put after each hyphen for
    ``initcap`` and taken out again. Anything else is split into runs of word and non-word
    characters and the first character of each run is uppercased.
    """
    lowered = F.lower(_col(c))
    simple = F.replace(F.initcap(F.replace(lowered, F.lit("-"), F.lit("- "))), F.lit("- "), F.lit("-"))
    runs = F.regexp_extract_all(lowered, F.lit(_WORD_OR_GAP), 0)
    capped = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return (
        F.when(lowered.isNull(), F.lit(None).cast("string"))
        .when(lowered.rlike(r"^[a-z0-9 -]*\z"), simple)
        .otherwise(F.array_join(capped, ""))
    )


def normalize_label(c: Column | str) -> Column:
    """Trim and title-case a category-like label."""
    return title_case(strip_spaces(c))


def normalize_id(c: Column | str) -> Column:
    """Trim and uppercase an identifier; ids of the wrong shape are kept."""
    return F.upper(strip_spaces(c))


def normalize_postal(c: Column | str) -> Column:
    """Trim and drop one trailing '.0' left by a float export; stays text."""
    return F.regexp_replace(strip_spaces(c), r"\.0\z", "")


def is_null_marker(c: Column | str, markers: list[str] = NULL_MARKERS) -> Column:
    """True when the value is null or, trimmed and lowercased, one of the null markers."""
    return F.lower(strip_spaces(F.coalesce(_col(c), F.lit("")))).isin(markers)
