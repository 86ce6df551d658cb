"""Tests for unit conversion and missing-value imputation. The malformed listings are synthetic."""

from shelfmill import schemas
from shelfmill.plans import repairs
from tests.support import assert_rows, assert_dataframes_equal, frame, listing


def test_standardizes_units_and_leaves_ambiguous_values_unchanged(spark):
    cases = [
        (("8192MB", "4.4lb"), ("8GB", "2.00kg")),
        (("16gb", "1,4kg"), ("16GB", "1.40kg")),
        (("8.0GB", "1375 g"), ("8GB", "1.38kg")),
        ((" 08 GB", "1.375kg"), (" 08 GB", "1.375kg")),
        (("512MB", "1,375g"), ("512MB", "1,375g")),
        (("many", "2 stone"), ("many", "2 stone")),
        ((None, ""), (None, "")),
    ]
    rows = [
        listing(n, ram=ram, weight=weight) for n, ((ram, weight), _) in enumerate(cases)
    ]
    repaired = repairs.with_standard_units(frame(spark, schemas.NUMBERED_LISTING, rows))
    assert_rows(
        repaired.select("row_no", "ram", "weight"),
        [(n, *expected) for n, (_, expected) in enumerate(cases)],
    )
    assert_dataframes_equal(repairs.with_standard_units(repaired), repaired)


def test_imputes_missing_values_by_product_then_type_excluding_outliers(spark):
    donors = [
        listing(n, ram=ram, weight=None)
        for n, ram in enumerate(["16GB", "16GB", "8GB"])
    ]
    donors += [listing(n, ram="64GB", inches=88.0) for n in range(3, 9)] + [
        listing(9, product="Other", weight="2kg")
    ]
    incomplete = [
        listing(10, ram=None, weight=None),
        listing(11, product=None, type_name="Unseen", ram=None),
    ]
    imputed = repairs.with_usual_measures(
        frame(spark, schemas.NUMBERED_LISTING, donors + incomplete)
    )
    expected = [
        (9, "8GB", "2kg", ""),
        (10, "16GB", "2kg", "ram:product,weight:type_name"),
        (11, None, "1.5kg", ""),
    ]
    assert_rows(
        imputed.filter("row_no >= 9").select("row_no", "ram", "weight", "filled"),
        expected,
    )
