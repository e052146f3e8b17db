"""DataFrame helpers for applying vectorized NumPy functions to text columns and materializing the results."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewlake.llm.arrays import iter_text_slices
from dewlake.llm.memory import release_memory
from dewlake.operators.joins import unique_column_name
from dewlake.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def map_text_batches(
    batch_fn: Callable[..., Sequence],
    fields: str,
    *extra_cols: Column | str,
    text: str = "text"
) -> Column:
    """Apply `batch_fn` to batches of whole texts (about 1 MB each) and return a struct column with schema `fields`.

    `batch_fn` receives the texts and `extra_cols` as Arrow arrays and returns one array or list per field. The UDF is
    marked nondeterministic only to stop Spark from evaluating it twice when its result is used in a filter.
    """
    return_type = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(*columns: pa.Array) -> pa.Array:
        outputs = (
            batch_fn(*(column[batch] for column in columns))
            for batch in iter_text_slices(columns[0])
        )
        result = pa.concat_arrays(
            [
                pa.record_batch(list(output), schema=arrow_schema).to_struct_array()
                for output in outputs
            ]
        )
        release_memory()
        return result

    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_utf8(text), *extra_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def filter_by_struct(
    df: DataFrame, struct: Column, condition: Callable[[Column], Column]
) -> DataFrame:
    """Keep the rows where `struct` satisfies `condition`, leaving the schema unchanged."""
    temp_col = unique_column_name(df, "_fields")
    return (
        df.withColumn(temp_col, struct).where(condition(F.col(temp_col))).drop(temp_col)
    )


def materialize_with_cleanup(
    df: DataFrame, write_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize `df` with `write_fn`, enabling eager shuffle file cleanup unless the session already configures it.

    Some shuffle files can be about as large as the corpus itself.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return write_fn(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_fn(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
