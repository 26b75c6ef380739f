"""Profile labels computed across the five category columns of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstat.functions.taxonomy import (
    CATEGORIES,
    ERROR_LABEL,
    MOST_WATCHED_ORDER,
    TASTE_ORDER,
)


def _cols(names: Sequence[str], source: dict[str, Column] | None) -> list[Column]:
    if source is None:
        return [F.col(f"`{n}`") for n in names]
    return [source[n] for n in names]


def most_watched(values: dict[str, Column] | None = None) -> Column:
    """Category with the largest value; ties go to the earliest category.

    ``values`` maps category names to columns (default: the columns named
    after the categories).  Nulls are skipped; when every value is null the
    label is ``Error``.
    """
    vals = F.array(*_cols(MOST_WATCHED_ORDER, values))
    labels = F.array(*[F.lit(c) for c in MOST_WATCHED_ORDER])
    # array_position finds the first element equal to the maximum, which is
    # the tie-break by category order; a null maximum gives a null position.
    pos = F.array_position(vals, F.array_max(vals))
    return F.coalesce(F.element_at(labels, pos.cast("int")), F.lit(ERROR_LABEL))


def customer_taste(values: dict[str, Column] | None = None) -> Column:
    """First category, in taste priority order, whose value is above 0, else ``Error``."""
    cols = dict(zip(TASTE_ORDER, _cols(TASTE_ORDER, values)))
    return F.coalesce(
        *[F.when(cols[c] > 0, F.lit(c)) for c in TASTE_ORDER], F.lit(ERROR_LABEL)
    )


def with_labels(df: DataFrame, values: dict[str, Column] | None = None) -> DataFrame:
    """Append ``Most_Watched`` and ``Customer_Taste`` to a frame with the category columns."""
    return df.withColumns(
        {"Most_Watched": most_watched(values), "Customer_Taste": customer_taste(values)}
    )


def category_columns() -> list[Column]:
    return [F.col(f"`{c}`") for c in CATEGORIES]
