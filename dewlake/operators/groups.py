"""Row selection within groups. Rows are reduced map-side first, so a large group is never shuffled whole to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the row that sorts first for each key; null keys are treated as equal.

    `aggs` are aggregates over the whole group, added to the selected row or replacing its columns of the same name.
    """
    return _select_one_per_key(F.min_by, df, keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Like `first_per_key`, but return the row that sorts last."""
    return _select_one_per_key(F.max_by, df, keys, order_by, aggs)


def _select_one_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    selected_row = selector(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    grouped = df.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in aggs.items())
    )
    return grouped.select(*keys, "_chosen.*", *aggs)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank as `place`. `order_by` must break all ties.

    A filter placed directly on `row_number` is planned as a limit per group on both sides of the shuffle (for `k` up
    to `spark.sql.optimizer.windowGroupLimitThreshold`), so each task shuffles at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
