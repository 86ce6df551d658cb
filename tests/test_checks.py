"""Tests that reconciling inventory with listings is exact and shuffles only listings that may match the inventory."""

import math
import re

from pyspark.sql import functions as F

from shelfmill.plans.checks import reconcile_stock_with_listings
from shelfmill.sources.tables import read_listings, read_table
from tests.support import assert_rows, frame, listing, get_physical_plan, write_tables


def make_inventory_and_listings(spark, base_dir, n_inventory_rows, n_listings):
    inventory_rows = [listing(n, price=799) for n in range(n_inventory_rows)]
    data_dir = write_tables(
        base_dir, inventory=inventory_rows, laptop_feed=map(listing, range(n_listings))
    )
    return read_table(spark, data_dir, "inventory"), read_listings(spark, data_dir)


def test_filters_out_listings_not_in_inventory_before_comparison(
    spark, tmp_path, at_any_size
):
    inventory_df, listings_df = make_inventory_and_listings(spark, tmp_path, 5, 1_000)
    product_or_error = F.when(F.col("laptop_id") < 5, F.col("product")).otherwise(
        F.raise_error("not stocked")
    )
    result_df = reconcile_stock_with_listings(
        inventory_df, listings_df.withColumn("product", product_or_error)
    )
    assert_rows(result_df, [(n, n, 1, 1, "same") for n in range(5)])


def test_shuffles_each_side_once_by_version_hash(spark, tmp_path, at_any_size):
    plan = get_physical_plan(
        reconcile_stock_with_listings(
            *make_inventory_and_listings(spark, tmp_path, 5, 20)
        )
    )
    assert len(re.findall(r"hashpartitioning\(version_hash", plan)) == 2


def test_compares_screen_sizes_numerically(spark, at_any_size):
    equal_pairs = [
        (15.6, 15.6),
        (0.0, -0.0),
        (-0.0, 0.0),
        (math.nan, -math.nan),
        (None, None),
        (math.inf, math.inf),
    ]
    unequal_pairs = [
        (15.6, math.nextafter(15.6, 16)),
        (0.0, 5e-324),
        (math.nan, None),
        (math.inf, -math.inf),
    ]
    size_pairs = list(enumerate(equal_pairs + unequal_pairs))
    inventory_df = frame(
        spark,
        "inventory",
        [
            listing(n, inches=inventory_size, price=799)
            for n, (inventory_size, _) in size_pairs
        ],
    )
    listings_df = frame(
        spark,
        "laptop_feed",
        [listing(n, inches=listing_size) for n, (_, listing_size) in size_pairs],
    )
    expected = [
        (n, n, 1, 1, "same") if n < len(equal_pairs) else (n, n, 1, 0, "altered")
        for n, _ in size_pairs
    ]
    assert_rows(reconcile_stock_with_listings(inventory_df, listings_df), expected)
