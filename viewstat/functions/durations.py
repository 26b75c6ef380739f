"""Parsing of the ``TotalDuration`` text into a double.

The log delivers durations as text.  A value parses when, after removing
surrounding white space, it is an optional sign, digits with an optional
decimal point and an optional exponent (``120``, ``-5``, ``123.4``, ``45e2``),
or exactly ``NaN``.  Everything else (``abc``, ``N/A``, ``""``, ``12,5``,
``1.2.3``) becomes null.  The check runs as a JVM regular expression, so the
cast never raises, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# White space of any script, line separators included.
BLANK = r"[\s\p{Z}\x{85}]"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_as_column(c), rf"^{BLANK}+|{BLANK}+\z", "")


def parse_duration(c: Column | str = "TotalDuration", strict: bool = False) -> Column:
    """Duration text -> double; null for text that is not a number.

    With ``strict=True`` a plain ``cast`` is used instead, which raises on
    invalid text under ANSI mode, for callers that prefer to fail loudly.
    """
    raw = _as_column(c)
    if strict:
        return raw.cast("double")
    # text is stripped only if it is not a number as it stands
    bare = strip_blanks(raw)
    return (
        F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))
        .when(bare.rlike(NUMBER_PATTERN), bare.try_cast("double"))
        .when(bare == F.lit("NaN"), F.lit(float("nan")))
    )


def usable_duration(c: Column) -> Column:
    """The parsed duration when it is neither null nor NaN, else null.

    Sums over this column skip both kinds of unusable value.
    """
    return F.when(~F.isnan(c), c)
