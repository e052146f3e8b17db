"""Input tables: `<name>.parquet` files or folders inside one data folder."""

from pyspark.sql import DataFrame, SparkSession

from dewlake import schemas
from dewlake.layer import ENTITY_TYPES, Layer
from dewlake.session import repartition_across_cores


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.INPUT_TABLES` with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        input_path(data_dir, name)
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled pages, partitioned so that parsing uses all cores."""
    return repartition_across_cores(read_input(spark, data_dir, "crawl_pages"), "seq")


def read_scraped(spark: SparkSession, data_dir: str) -> Layer:
    """Read scraped records that have not been loaded yet. A record may be delivered more than once."""
    return Layer(
        *(read_input(spark, data_dir, f"scraped_{name}") for name in Layer._fields)
    )


def read_bronze(spark: SparkSession, data_dir: str) -> Layer:
    return Layer(
        *(read_input(spark, data_dir, f"bronze_{entity}") for entity in ENTITY_TYPES)
    )
