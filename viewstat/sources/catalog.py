"""Classification of app codes into content categories.

The mapping comes from the ``app_catalog`` table (``app_code`` ->
``category``), matched exactly: case, blanks and length matter.  A code that
is absent, has a null category, or a null ``AppName`` maps to ``Error``.  No
row is ever dropped by the mapping.

The catalog is a small dimension table.  By default the join is left to
Spark's planner, which broadcasts it when its size estimate is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise (AQE re-checks
with the real size at run time).
Without a catalog, the fixed taxonomy is used as a literal expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstat.functions.taxonomy import CATEGORY_CODES, ERROR_LABEL


def fixed_taxonomy_category(app: Column | str = "AppName") -> Column:
    """Category of an app code by the built-in taxonomy, ``Error`` otherwise."""
    col = F.col(app) if isinstance(app, str) else app
    expr = None
    for category, codes in CATEGORY_CODES.items():
        cond = col.isin(*codes)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(ERROR_LABEL))


def with_category(
    df: DataFrame,
    catalog: DataFrame | None = None,
    app_col: str = "AppName",
    out: str = "category",
) -> DataFrame:
    """Append column ``out`` with the content category of ``app_col``."""
    if catalog is None:
        return df.withColumn(out, fixed_taxonomy_category(app_col))
    codes = catalog.select(
        F.col("app_code").alias("__app_code"), F.col("category").alias("__category")
    ).where(F.col("__app_code").isNotNull())
    joined = df.join(codes, F.col(app_col) == F.col("__app_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__category"), F.lit(ERROR_LABEL))).drop(
        "__app_code", "__category"
    )
