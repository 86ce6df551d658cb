"""Tests that error injection follows the configured rates and ranges, is deterministic, and preserves original rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmill.operators.constraints import ConstraintViolation
from shelfmill.plans import dirtying
from shelfmill.sources.csv_files import read_export
from shelfmill.sources.tables import read_table
from shelfmill.sources.versioned import Table
from tests.support import (
    VALID_LISTING,
    as_dict,
    assert_rows,
    assert_dataframes_equal,
    frame,
    read_table_rows,
)


def stock(spark, *overrides):
    rows = [
        {**VALID_LISTING, "row_no": n, "laptop_id": n, "price": 799, **fields}
        for n, fields in enumerate(overrides)
    ]
    return frame(spark, "inventory", rows)


def classify_typo(original, misspelled):
    if len(misspelled) == len(original):
        ((old_code_point, new_code_point),) = [
            (ord(a), ord(b)) for a, b in zip(original, misspelled) if a != b
        ]
        assert new_code_point in (
            (old_code_point + 1) % 128,
            (old_code_point - 1) % 128,
        )
        return "shift"
    assert any(
        misspelled[:n] + misspelled[n + 1 :] == original and "A" <= misspelled[n] <= "z"
        for n in range(len(original))
    )
    return "insert"


def test_injects_one_shift_or_insert_typo_into_ten_percent_of_names(spark):
    # Synthetic company names covering ASCII boundaries, non-ASCII characters, and values too short to misspell.
    names = ["Obrix", "\x00\x7f", "é😀", "K", "", None]
    df = spark.range(24_000).select(
        F.col("id").alias("row_no"), F.lit(names)[F.expr("id % 6")].alias("company")
    )
    dirty_names = as_dict(dirtying.misspell_companies(df), "row_no", "company")
    changed = [
        (names[n % 6], company)
        for n, company in dirty_names.items()
        if company != names[n % 6]
    ]
    assert {original for original, _ in changed} == set(names[:3])
    typo_counts = Counter(classify_typo(*change) for change in changed)
    assert typo_counts == pytest.approx({"shift": 600, "insert": 600}, abs=90)

    assert (
        as_dict(dirtying.misspell_companies(df.repartition(3)), "row_no", "company")
        == dirty_names
    )
    assert (
        as_dict(dirtying.misspell_companies(df, seed=1), "row_no", "company")
        != dirty_names
    )


def test_inject_typos_preserves_original_company_column(spark, awkward_tables):
    typos_df = dirtying.inject_typos(spark, awkward_tables)
    assert typos_df.columns == ["row_no", "company", "dirty_company"]
    inventory_rows = read_table_rows(awkward_tables, "inventory")
    assert_rows(
        typos_df.drop("dirty_company"),
        [(row["row_no"], row["company"]) for row in inventory_rows],
    )


def test_error_copies_follow_configured_rates_and_ranges(spark, sample_tables):
    originals = {
        row["row_no"]: row for row in read_table_rows(sample_tables, "inventory")
    }
    n = len(originals)
    stride = max(row["laptop_id"] for row in originals.values()) + 1
    dirty_df = dirtying.error_copies(spark, sample_tables)
    copies = [row.asDict() for row in dirty_df.filter("copy_no = 1").collect()]
    assert len(copies) == n == dirty_df.filter("copy_no = 0").count()

    for copy in copies:
        original = originals[copy["row_no"]]
        assert copy["laptop_id"] == original["laptop_id"] + stride
        assert all(
            copy[name] == original[name]
            for name in VALID_LISTING.keys() - dirtying.ABSURD_VALUES.keys()
        )
    patterns = {
        "inches": r"(\d+\.\d\d?)",
        "price_euros": r"(\d+\.\d\d?)",
        "ram": r"(\d+)GB",
        "weight": r"(\d+\.\d\d)kg",
    }
    for name, bounds in dirtying.ABSURD_VALUES.items():
        outliers = [
            float(re.fullmatch(patterns[name], str(copy[name]))[1])
            for copy in copies
            if copy[name] is not None
        ]
        assert bounds.low <= min(outliers) and max(outliers) <= bounds.high
        assert n - len(outliers) == pytest.approx(0.03 * n, abs=2 + math.sqrt(n))
        n_below_midpoint = sum(
            value < (bounds.low + bounds.high) / 2 for value in outliers
        )
        assert n_below_midpoint == pytest.approx(0.485 * n, abs=3 * math.sqrt(n))

    assert_dataframes_equal(
        dirtying.with_error_copies(
            read_table(spark, sample_tables, "inventory").repartition(5)
        ),
        dirty_df,
    )


def test_with_error_copies_raises_if_original_rows_change(spark, monkeypatch):
    original_add_copies = dirtying.add_error_copies
    monkeypatch.setattr(
        dirtying,
        "add_error_copies",
        lambda *args: original_add_copies(*args).filter("row_no > 0"),
    )
    with pytest.raises(ConstraintViolation):
        dirtying.with_error_copies(stock(spark, {}, {}))


def test_run_dirtying_raises_if_export_is_missing_an_original_row(
    spark, tmp_path, monkeypatch
):
    export = dirtying.export_csv
    monkeypatch.setattr(
        dirtying,
        "export_csv",
        lambda df, *args, **kwargs: export(df.filter("row_no > 0"), *args, **kwargs),
    )
    with pytest.raises(ConstraintViolation):
        dirtying.run_dirtying(stock(spark, {}, {}), str(tmp_path), n_copies=1)


def test_with_error_copies_raises_on_id_overflow(spark):
    with pytest.raises(OverflowError):
        dirtying.with_error_copies(stock(spark, {"laptop_id": 2**62}), n_copies=2)


@pytest.mark.parametrize(
    ("ids", "all_unique"),
    [([1, 5], True), ([5, 5], False), ([-6, 0, 5], False), ([-2, 5], True), ([], True)],
)
def test_audit_matches_exported_data(spark, tmp_path, ids, all_unique):
    audit_df = dirtying.run_dirtying(
        stock(spark, *({"laptop_id": n} for n in ids)), str(tmp_path), n_copies=3
    )
    expected = [
        (k, len(ids), len(set(ids)), min(ids) + 6 * k, 5 + 6 * k)
        for k in range(4)
        if ids
    ]
    assert_rows(
        audit_df.select("copy_no", "n_rows", "n_ids", "min_id", "max_id"), expected
    )
    assert_rows(
        Table(spark, tmp_path / "reports" / "ids").read(), [(4 * len(ids), all_unique)]
    )
    (export_path,) = tmp_path.glob("exports/laptops_dirty_*")
    assert read_export(
        spark, export_path, dirtying.DIRTY_LISTING_SCHEMA
    ).count() == 4 * len(ids)


def test_audit_counts_distinct_non_null_ids_per_copy(spark):
    rng = random.Random(6)
    rows = [
        (k, rng.choice([None, 7, 10 * k + rng.randrange(9)]))
        for k in (0, 1, 63, 64, 130)
        for _ in range(20)
    ]
    copies = [{"copy_no": k, "laptop_id": n} for k, n in [*rows, (200, None)]]
    audit_df = dirtying.audit_copies(
        frame(spark, dirtying.DIRTY_LISTING_SCHEMA, copies), stride=10
    )
    assert as_dict(audit_df, "copy_no", "n_ids") == {
        **Counter(k for k, n in set(rows) if n is not None),
        200: 0,
    }


def test_dirtify_inventory_end_to_end(spark, tiny_tables):
    original_stats, *copy_stats = sorted(
        dirtying.dirtify_inventory(spark, tiny_tables).collect()
    )
    prices = [row["price"] for row in read_table_rows(tiny_tables, "inventory")]
    assert (
        original_stats.n_rows,
        original_stats.min_price,
        original_stats.max_price,
    ) == (len(prices), min(prices), max(prices))
    assert [stats.copy_no for stats in copy_stats] == list(range(1, 101))
    for stats in copy_stats:
        assert (
            stats[1:3] == original_stats[1:3]
            and 150_000 <= stats.min_price <= stats.max_price <= 999_999
        )
        assert stats.n_missing == pytest.approx(
            0.12 * stats.n_rows, abs=2 + 2 * math.sqrt(stats.n_rows)
        )


def test_cleaning_is_scored_against_ground_truth(spark, rules):
    ground_truth_df = stock(spark, {}, {}, {"company": "KS"}, {"company": None}, {})
    # Synthetic dirty records: (row_no, copy_no, company, inches). 'KR' is equidistant from 'KQ' and the correct 'KS'.
    dirty_rows = [
        (0, 0, "Obrix", 14),
        (1, 0, "Obrtix", 14),
        (2, 0, "KR", 14),
        (3, 0, None, 14),
        (4, 0, "Obrix", 99),
    ]
    dirty_rows += [(0, 1, "Obrix", 99), (0, 2, "Obrix", None), (1, 1, "Obrtix", 20)]
    rows = [
        VALID_LISTING | dict(zip(("row_no", "copy_no", "company", "inches"), row))
        for row in dirty_rows
    ]
    expected = [
        ("intact", "right_maker", 2),
        ("intact", "dropped", 1),
        ("misspelt", "right_maker", 1),
        ("misspelt", "wrong_maker", 1),
        ("error_copy", "dropped", 2),
        ("error_copy", "kept", 1),
    ]
    assert_rows(
        dirtying.score_cleaning(
            ground_truth_df, frame(spark, dirtying.DIRTY_LISTING_SCHEMA, rows), rules
        ),
        expected,
    )
