"""The three related tables that every stage of the warehouse consists of."""

from typing import NamedTuple

from pyspark.sql import DataFrame

ENTITY_TYPES = ("category", "product", "review")


class Layer(NamedTuple):
    """The category, product and review tables of one layer: scraped, bronze or silver."""

    categories: DataFrame
    products: DataFrame
    reviews: DataFrame

    def by_kind(self) -> dict[str, DataFrame]:
        """Return the tables keyed by entity type, parent tables first."""
        return dict(zip(ENTITY_TYPES, self))
