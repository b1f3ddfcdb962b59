"""Keyset pagination of lists sorted by `sort_value` descending, then `item_id` ascending.

Both operators fetch `page_size + 1` items and use the extra item to determine whether there is a next page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.operators.ordering import (
    SLICE_COLUMN,
    aggregate_preceding_rows,
    slice_by_sorting,
)
from linernotes.operators.relational import lookup

PAGE_PARAMETERS = ("after_value", "after_id", "page_size")


def fetch_pages(
    items: DataFrame, pages: DataFrame, list_key: Sequence[str]
) -> DataFrame:
    """Fetch multiple pages from multiple lists in one batch.

    `items` has the `list_key`, `sort_value`, `item_id` and any payload columns. `pages` has one row per distinct
    page: the `list_key`, the cursor (`after_value`, `after_id`; null for a first page) and `page_size`.
    The result has one row per page and item, with `item_no`, `has_next`, `last_value` and `last_id`.

    A non-equi join would pair every cursor with its entire list. Instead, cursors and items are unioned and
    sorted together, a running count gives each cursor its position, and each page is fetched with a small
    equi-join on position.
    """
    cursors = pages.withColumnsRenamed(
        {"after_value": "sort_value", "after_id": "item_id"}
    )
    is_item = F.col("page_size").isNull()
    # A null (first-page) cursor sorts before all items; any other sorts just after the item it refers to.
    order = [
        F.desc_nulls_first("sort_value"),
        F.asc("item_id"),
        F.asc_nulls_first("page_size"),
    ]
    combined = slice_by_sorting(
        items.unionByName(cursors, allowMissingColumns=True), [*list_key, *order]
    )
    indexed = aggregate_preceding_rows(
        combined, list_key, order, is_item.cast("bigint"), "position"
    )
    indexed = indexed.fillna({"position": 0}).drop(SLICE_COLUMN)

    page_positions = indexed.filter(~is_item).select(
        *list_key,
        F.col("sort_value").alias("after_value"),
        F.col("item_id").alias("after_id"),
        "page_size",
        "position",
        F.explode(F.sequence(F.lit(1), F.col("page_size") + 1)).alias("item_no"),
    )
    page_positions = page_positions.withColumn(
        "position", F.col("position") + F.col("item_no") - 1
    )
    fetched = lookup(
        page_positions,
        indexed.filter(is_item).drop("page_size"),
        [*list_key, "position"],
    )
    return _finalize_pages(fetched, [*list_key, *PAGE_PARAMETERS])


def fetch_page(
    items: DataFrame, after: tuple[int, int] | None, page_size: int
) -> DataFrame:
    """Fetch one page of one list using a filter and a distributed top-k. `after` is (sort_value, item_id)."""
    value = F.col("sort_value")
    item_id = F.col("item_id")
    if after is not None:
        items = items.filter(
            (value < after[0]) | ((value == after[0]) & (item_id > after[1]))
        )
    order = [value.desc(), item_id.asc()]
    fetched = (
        items.orderBy(*order)
        .limit(page_size + 1)
        .withColumn("page_size", F.lit(page_size))
    )
    return _finalize_pages(
        fetched.withColumn("item_no", F.row_number().over(Window.orderBy(*order))), []
    )


def _finalize_pages(fetched: DataFrame, page_key: Sequence[str]) -> DataFrame:
    page_window = Window.partitionBy(*page_key)
    is_last = F.col("item_no") == F.col("page_size")
    with_page_info = fetched.withColumns(
        {
            "has_next": F.max("item_no").over(page_window) > F.col("page_size"),
            "last_value": F.max(F.when(is_last, F.col("sort_value"))).over(page_window),
            "last_id": F.max(F.when(is_last, F.col("item_id"))).over(page_window),
        }
    )
    return with_page_info.filter(F.col("item_no") <= F.col("page_size"))
