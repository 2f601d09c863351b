"""Lenient parsing of text into numbers, timestamps and booleans, as column expressions.

All of these are built-in expressions, so they stay inside whole-stage code
generation; a value that does not parse becomes null instead of failing the
job, whatever the ANSI setting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Layouts tried, in order, when no format is given.
GENERIC_DATETIME_LAYOUTS = (
    "yyyy-M-d H:m:s",
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "M-d-yyyy",
    "d MMM yyyy",
    "MMM d, yyyy",
)

# Explicit layouts tried before the generic parse by type inference, written
# as the strftime forms %d-%m-%Y %H:%M:%S, %Y-%m-%d %H:%M:%S, %d-%m-%Y and
# %Y-%m-%d; strftime accepts unpadded day and month, so these do too.
INFERENCE_LAYOUTS = (
    ("%d-%m-%Y %H:%M:%S", "d-M-yyyy H:m:s"),
    ("%Y-%m-%d %H:%M:%S", "yyyy-M-d H:m:s"),
    ("%d-%m-%Y", "d-M-yyyy"),
    ("%Y-%m-%d", "yyyy-M-d"),
)

# Substrings that make a text column a datetime candidate.
DATE_VALUE_PATTERN = r"\d{1,2}-\d{1,2}-\d{4}|\d{4}-\d{1,2}-\d{1,2}"
DATE_NAME_WORDS = ("date", "day", "time", "year", "month", "period")

# Text that boolean inference accepts as the two values of a flag.
BOOLEAN_WORDS = ("True", "False", "Yes", "No", "Y", "N", "1", "0")
TRUE_WORDS = ("True", "Yes", "Y", "1")

# A value shaped like an identifier: letters and digits only, at least one of each.
IDENTIFIER_PATTERN = r"^(?=.*[A-Za-z])(?=.*[0-9])[A-Za-z0-9]+$"


def strip_text(c: Column) -> Column:
    """Remove white space, Unicode spaces included, from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """Text to double: trimmed, then accepted only if it is a plain decimal number."""
    t = strip_text(c.cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def layout_shape(layout: str) -> str:
    """A pattern found in every text that fits ``layout``; empty if the layout has more than numbers, names of months and signs."""
    runs = [(r[1], r[0]) for r in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", layout)]
    if re.search(r"['\[\]]", layout) or any(letter and letter not in "yuMdHmsS" for letter, _ in runs):
        return ""
    return "".join(re.escape(run) if not letter else "[A-Za-z]+" if run.startswith("MMM") else "[0-9]+" for letter, run in runs)


def parse_timestamp(c: Column, layout: str) -> Column:
    """Whole-value parse with one layout into a zone-less timestamp, else null.

    Text that does not have the layout's shape is not parsed: a failed parse costs far more than a pattern.
    """
    text = c.cast("string")
    return F.when(text.rlike(layout_shape(layout)), F.try_to_timestamp(strip_text(text), F.lit(layout)).cast("timestamp_ntz"))


def parse_timestamp_any(c: Column, layouts=GENERIC_DATETIME_LAYOUTS) -> Column:
    """The first of ``layouts`` that fits the whole value, else null."""
    return F.coalesce(*[parse_timestamp(c, fmt) for fmt in layouts])
