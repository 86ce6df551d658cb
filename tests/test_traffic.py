"""Tests for generated requests: distribution, reproducibility, and hit rates against a brute-force search."""

from collections import Counter

import pytest

from shelfmill import schemas
from shelfmill.plans import traffic
from shelfmill.plans.inventory import REQUEST_KINDS, Inventory
from tests.support import (
    assert_rows,
    assert_dataframes_equal,
    frame,
    read_table_rows,
    values,
)

PARAMETERS = {"id": {"laptop_id"}, "range": {"min_price", "max_price"}}


def test_requests_are_uniform_across_kinds_and_reproducible(spark, awkward_tables):
    df = traffic.random_requests(spark, awkward_tables, per_row=20)
    requests = df.collect()
    n_expected = 20 * len(read_table_rows(awkward_tables, "inventory"))
    assert (
        len({request.request_id for request in requests}) == len(requests) == n_expected
    )
    assert Counter(r.kind for r in requests) == pytest.approx(
        dict.fromkeys(REQUEST_KINDS, n_expected / 5), rel=0.15
    )
    for request in requests:
        non_null_fields = {
            name for name, value in request.asDict().items() if value is not None
        }
        assert non_null_fields == {
            "request_id",
            "kind",
            "requested_at",
            *PARAMETERS.get(request.kind, {"amount"}),
        }

    assert_dataframes_equal(
        traffic.generate_requests(
            Inventory.read(spark, awkward_tables).rows.repartition(3), 20
        ),
        df,
    )
    assert (
        traffic.random_requests(spark, awkward_tables, per_row=20, seed=1).collect()
        != requests
    )


def test_extreme_int64_values_generate_valid_requests(spark):
    inventory_rows = [
        {"row_no": n, "laptop_id": n, "price": n} for n in (-(2**63), 2**61, 2**63 - 1)
    ]
    requests_df = traffic.generate_requests(
        frame(spark, "inventory", inventory_rows), 40
    )
    assert values(requests_df) == list(range(120))
    assert (
        requests_df.schema.simpleString()
        == schemas.TABLES["lookup_requests"].simpleString()
    )


def test_empty_inventory_generates_no_requests(spark, empty_tables):
    assert traffic.random_requests(spark, empty_tables).isEmpty()


def test_hit_rates(spark):
    prices = {-3: 10, 2: 17, 40: 17, 41: 30}
    rows = [
        {"row_no": n, "laptop_id": laptop_id, "price": price}
        for n, (laptop_id, price) in enumerate(prices.items())
    ]
    inventory = Inventory(frame(spark, "inventory", rows))
    requests_df = traffic.generate_requests(inventory.rows, 100)
    hit_predicates = {
        "id": lambda r: r.laptop_id in prices,
        "price": lambda r: r.amount in prices.values(),
        "above": lambda r: r.amount < 30,
        "range": lambda r: r.min_price <= 30 or r.max_price >= 10,
        "promotion": lambda r: any(
            r.amount - price in (0, *prices.values()) for price in prices.values()
        ),
    }
    outcomes = [
        (request.kind, hit_predicates[request.kind](request))
        for request in requests_df.collect()
    ]
    expected = [
        (kind, sum(k == kind for k, _ in outcomes), outcomes.count((kind, True)))
        for kind in REQUEST_KINDS
    ]
    assert_rows(traffic.compute_hit_rates(inventory, requests_df), expected)
