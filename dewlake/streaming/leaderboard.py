"""Incremental top-k products per category, at a cost that scales with the number of changed products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewlake.operators.groups import last_per_key, top_per_group
from dewlake.operators.joins import union_by_name
from dewlake.sources.scratch import materialize
from dewlake.sources.tables import MergeOnReadTable
from dewlake.sources.warehouse import Warehouse


class Leaderboard:
    """Maintains the top `k` products per category in `live/top_products`, using a shortlist of `k + spare` candidates.

    A shortlist ends in a cutoff row (`is_bar`): a snapshot of the stats of the best excluded product. No excluded product
    ranks above the cutoff, so the next shortlist depends only on the current one and the changed products. A category
    is re-ranked from all of its products only when fewer than `k` remain above the cutoff.
    """

    def __init__(self, warehouse: Warehouse, k: int, spare: int = 100) -> None:
        self.k, self.length = k, k + spare
        self.leaders = warehouse.swapped_table("live/top_products")
        self.shortlists = warehouse.swapped_table("live/shortlists")
        self.standings = MergeOnReadTable(
            warehouse.swapped_table("live/product_standings"), _latest
        )

    def update(self, changed: DataFrame) -> None:
        """Upsert the `avg_rating` and `review_count` of changed products and refresh the rankings. Idempotent."""
        changed = changed.select(*self.standings.versions.schema.names)
        self.standings.add(changed)
        previous = self.shortlists.read().drop("place")
        unchanged = previous.filter("NOT is_bar").join(
            changed, "product_id", "left_anti"
        )
        shortlists = materialize(
            self._shortlists(
                union_by_name([previous.filter("is_bar"), unchanged, changed]).fillna(
                    False
                )
            )
        )
        categories_to_rerank = shortlists.filter(
            F.col("is_bar") & (F.col("place") <= self.k)
        ).select("category_id")
        if not categories_to_rerank.isEmpty():
            candidates = _latest(
                self.standings.versions.read().join(
                    categories_to_rerank, "category_id", "left_semi"
                )
            )
            reranked = self._shortlists(candidates.withColumn("is_bar", F.lit(False)))
            shortlists = union_by_name(
                [
                    shortlists.join(categories_to_rerank, "category_id", "left_anti"),
                    reranked,
                ]
            )
        self.shortlists.replace(shortlists)
        self.leaders.replace(self.shortlists.read().filter(F.col("place") <= self.k))

    def _shortlists(self, candidates: DataFrame) -> DataFrame:
        order = [
            F.desc("avg_rating"),
            F.desc("review_count"),
            "product_id",
            F.desc("is_bar"),
        ]
        ranked = top_per_group(candidates, ["category_id"], order, self.length + 1)
        ranked = ranked.withColumn(
            "is_bar", F.col("is_bar") | (F.col("place") > self.length)
        )
        cutoff_rank = F.min(F.when(F.col("is_bar"), F.col("place"))).over(
            Window.partitionBy("category_id")
        )
        return (
            ranked.withColumn("bar", cutoff_rank)
            .filter("bar IS NULL OR place <= bar")
            .drop("bar")
        )


def _latest(standings: DataFrame) -> DataFrame:
    return last_per_key(standings, ["product_id"], ["review_count"])
