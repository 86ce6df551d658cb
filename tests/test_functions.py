"""Tests for column expressions on hand-picked values. The misspelled and corrupted strings are synthetic test data."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from shelfmill.functions import dates, similarity, text, units
from shelfmill.functions.randomness import KeyedRandom
from tests.support import frame, settings


def evaluate(spark, expression, inputs, data_type="string"):
    df = frame(spark, f"n int, value {data_type}", enumerate(inputs))
    result = expression(F.col("value"))
    if isinstance(result, tuple):
        return [tuple(row[1:]) for row in sorted(df.select("n", *result).collect())]
    return [row[1] for row in sorted(df.select("n", result).collect())]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_splits_screen_resolution_on_last_space(spark):
    cases = {
        "Full HD 1920x1080": ("Full HD", "1920x1080"),
        "1440x900": ("Unknown", "1440x900"),
        "  1440x900": ("Unknown", "1440x900"),
        "Matte 1x1 ": ("Matte 1x1", ""),
        "": ("Unknown", ""),
        None: (None, None),
    }
    assert_expression_results(spark, text.split_last_token, cases)


def test_splits_cpu_into_brand_model_and_speed(spark):
    cases = {
        "Zelqor Pulsar k5 5280Q 2.1GHz": ("Zelqor", "Pulsar k5 5280Q", "2.1GHz"),
        "Marvok Tern 2 GHZ": ("Marvok", "Tern", "2 GHZ"),
        "Marvok Tern": ("Marvok", "Tern", ""),
        "Zelqor": ("Zelqor", "Zelqor", ""),
        "": ("", "", ""),
        None: (None, None, None),
    }
    assert_expression_results(spark, text.split_brand_model_speed, cases)


def test_splits_gpu_after_first_word(spark):
    cases = {
        "Marvok Cindra R 500": ("Marvok", "Cindra R 500"),
        " Marvok": ("", " Marvok"),
        None: (None, None),
    }
    assert_expression_results(spark, text.split_first_word, cases)


def test_unparseable_quantities_return_null(spark):
    assert_expression_results(
        spark,
        units.ram_gb,
        {"16GB": 16, " 008 GB": 8, "8gb": None, "-8GB": None, "9" * 20: None, "": None},
    )
    assert_expression_results(
        spark,
        units.weight_kg,
        {"1.37kg": 1.37, "2kg": 2.0, "1,4kg": None, "4.4lb": None, "1e1kg": None},
    )


def test_weight_is_rounded_as_decimal_not_float(spark):
    assert_expression_results(
        spark,
        lambda value: units.parse_weight_kg(value).cast("double"),
        {"1.005kg": 1.01, "2.675kg": 2.68},
    )


def test_decimal_normalization_strips_redundant_zeros(spark):
    assert_expression_results(
        spark,
        units.tidy_decimal,
        {"02.50": "2.5", "2": "2.0", "0.00": "0.0", "10.01": "10.01", "100": "100.0"},
    )


def test_splits_and_parses_storage_drives(spark):
    assert_expression_results(
        spark,
        units.drive_texts,
        {"240GB NVMe +  3TB Disk": ["240GB NVMe", "3TB Disk"], "": [""], None: None},
    )
    assert_expression_results(
        spark,
        units.read_drive,
        {
            "1.9TB NVMe": (1900.0, "NVMe"),
            "8 GB SD card": (8.0, "SD card"),
            "?": (None,) * 2,
        },
    )


@pytest.mark.parametrize(
    ("spelling", "score"),
    [
        ("FENN-ROTH", 100),
        ("Roth Fenn", 95),
        ("Fenn Roth Computers, Ltd", 95),
        ("myfenn rothltd", 90),
        ("Fenn Rot", 100 * 8 / 9),
        ("nn", 95 / 4),
        ("?!", 0),
    ],
)
def test_blended_similarity_tolerates_extra_and_reordered_tokens(
    spark, spelling, score
):
    def score_similarity(value):
        return similarity.blended_similarity(
            similarity.plain_words(value), F.lit("fenn roth")
        )

    assert evaluate(spark, score_similarity, [spelling]) == [pytest.approx(score)]


def test_dates_are_utc_in_any_session_time_zone(spark):
    timestamp = datetime(2024, 4, 1, 0, 30, tzinfo=timezone.utc)

    def extract_date_parts(value):
        return (
            dates.utc_date(value),
            dates.utc_period_start(value, "quarter"),
            dates.utc_year_month(value),
        )

    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert evaluate(spark, extract_date_parts, [timestamp], "timestamp") == [
            (date(2024, 4, 1), date(2024, 4, 1), "2024-04")
        ]


def test_keyed_random_is_uniform_and_independent_across_streams_and_seeds(spark):
    random_df = spark.range(50_000).select(
        KeyedRandom(1, ["id"]).uniform("a").alias("a"),
        KeyedRandom(1, ["id"]).uniform("b").alias("b"),
        KeyedRandom(2, ["id"]).uniform("a").alias("c"),
        KeyedRandom(1, ["id"]).integer("d", 3, 5).alias("d"),
    )
    stats = random_df.agg(
        F.avg("a"), F.corr("a", "b"), F.corr("a", "c"), F.sort_array(F.collect_set("d"))
    ).first()
    assert stats[:3] == pytest.approx((0.5, 0, 0), abs=0.015)
    assert stats[3] == [3, 4, 5]
