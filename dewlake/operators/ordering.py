"""Order-dependent operators that never sort a whole table, or a whole group, in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate as running_totals

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewlake.operators.joins import union_by_name
from dewlake.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    taking: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. `order_by` must have no ties.

    If `taking` is given, each row reserves that many numbers (at least one) and is assigned the first.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the preceding
    partitions. The partitions are materialized first because their bounds are sampled and could change if recomputed
    after an executor loss. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id() % (1 << 33),
    }
    if taking is None:
        indexed = materialize(sorted_df.withColumns(position_cols))
    else:
        exploded = sorted_df.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), taking))
        )
        indexed = materialize(
            exploded.withColumns(position_cols)
            .filter(F.col("_copy") == 1)
            .drop("_copy")
        )
    if len(indexed.inputFiles()) == 1:
        return indexed.withColumn(output_col, F.col("_slot") + start).drop(
            *position_cols
        )
    sizes = dict(
        indexed.groupBy("_range")
        .agg(F.count("*") if taking is None else F.sum(taking))
        .collect()
    )
    offsets = running_totals(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=start,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return indexed.withColumn(
        output_col, F.expr(f"_slot + array({offsets_sql})[_range]")
    ).drop(*position_cols)


def assign_surrogate_ids(
    df: DataFrame, order_by: Sequence[str], start: int = 1, where: Column | None = None
) -> DataFrame:
    """Add a sequential `id` from `start`, ordered by `order_by`. Rows not matching `where` are kept with a null id."""
    if where is None:
        return add_row_numbers(df, order_by, "id", start)
    numbered = add_row_numbers(df, [where.desc_nulls_last(), *order_by], "id", start)
    return numbered.withColumn("id", F.when(where, F.col("id")))


def get_max_id(df: DataFrame) -> int:
    """Return the maximum `id`, or 0 for an empty table."""
    return df.agg(F.max("id")).collect()[0][0] or 0


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_bits: int = 12
) -> DataFrame:
    """Add `previous`: the preceding row with the same key as a struct, or null for the key's first row.

    The sorted table is split into blocks of `2 ** block_bits` rows regardless of key, and each block's last row is
    copied into the next block, so even a heavily skewed key is distributed across many tasks.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    current_block = F.shiftright("_row", block_bits)
    next_row_block = F.shiftright(F.col("_row") + 1, block_bits)
    return (
        add_row_numbers(df, [*keys, *order_by], "_row")
        .withColumn("_block", F.explode(F.sequence(current_block, next_row_block)))
        .withColumn(
            "previous",
            F.lag(values).over(Window.partitionBy("_block", *keys).orderBy("_row")),
        )
        .filter(F.col("_block") == current_block)
        .drop("_block", "_row")
    )


def add_cumulative_totals(
    df: DataFrame,
    key_col: str,
    level_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    block_bits: int = 14,
) -> DataFrame:
    """Add per-key aggregates of `value_col`: `below` over strictly lower levels, and `total` over all levels.

    `df` must have one row per key and non-null integer level, such as a price. `agg_func` must be an associative
    aggregate such as `F.sum` or `F.min`. Levels are scanned in blocks of `2 ** block_bits`, each starting with a seed
    row that aggregates the preceding blocks, so the only window over a whole key processes one row per block.
    """
    with_blocks = df.withColumn("_block", F.shiftright(level_col, block_bits))
    key_window = Window.partitionBy(key_col).orderBy("_block")
    seed_rows = (
        with_blocks.groupBy(key_col, "_block")
        .agg(agg_func(value_col).alias("_part"))
        .select(
            key_col,
            "_block",
            agg_func("_part")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(value_col),
            agg_func("_part")
            .over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("total"),
        )
    )
    block_window = Window.partitionBy(key_col, "_block").orderBy(
        F.asc_nulls_first(level_col)
    )
    block_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_by_name([with_blocks, seed_rows])
        .withColumns(
            {
                "below": agg_func(value_col).over(block_window),
                "total": F.first("total").over(block_window),
            }
        )
        .filter(F.col(level_col).isNotNull())
        .drop("_block")
    )
