"""Tests for change detection between two versions of the fact table."""

import pytest

from dewlake import schemas
from dewlake.plans.gold import detect_fact_changes
from tests.helpers import with_read_counter, values

# Each row is (product ID, review ID, category ID).
OLD_FACT_ROWS = [(1, 1, 1), (2, 2, 1), (3, 3, 1), (5, 5, None)]
NEW_FACT_ROWS = [
    (1, 1, 1),
    (2, 2, 2),
    (4, 4, 1),
    (5, 5, None),
    (1, 6, 1),
    (1, 6, 1),
    (None, 7, None),
]
EXPECTED_CHANGES = [
    (2, "moved"),
    (3, "deleted"),
    *((review_id, "inserted") for review_id in (4, 6, 6, 7)),
]


def make_fact_df(spark, rows):
    return spark.createDataFrame(
        [(*row, None, None, None) for row in rows], schemas.FACT
    )


def test_new_fact_is_scanned_once_for_checksums_and_once_for_rows(spark):
    new_df, read_counter = with_read_counter(make_fact_df(spark, NEW_FACT_ROWS))
    assert (
        values(
            detect_fact_changes(make_fact_df(spark, OLD_FACT_ROWS), new_df),
            "review_id",
            "change_kind",
        )
        == EXPECTED_CHANGES
    )
    assert read_counter.value == 2 * len(NEW_FACT_ROWS)


@pytest.mark.parametrize("last_id", [0, 2, 5])
def test_passing_last_id_skips_one_old_fact_scan_without_changing_results(
    spark, last_id
):
    old_df, read_counter = with_read_counter(make_fact_df(spark, OLD_FACT_ROWS))
    assert (
        values(
            detect_fact_changes(old_df, make_fact_df(spark, NEW_FACT_ROWS), last_id),
            "review_id",
            "change_kind",
        )
        == EXPECTED_CHANGES
    )
    assert read_counter.value == 2 * len(OLD_FACT_ROWS)


def test_all_rows_are_inserted_or_deleted_when_either_fact_is_empty(spark):
    empty_df = make_fact_df(spark, [])
    populated_df = make_fact_df(spark, OLD_FACT_ROWS)
    assert values(detect_fact_changes(empty_df, populated_df), "change_kind") == [
        "inserted"
    ] * len(OLD_FACT_ROWS)
    assert values(detect_fact_changes(populated_df, empty_df), "change_kind") == [
        "deleted"
    ] * len(OLD_FACT_ROWS)
