"""Tests for physical plans: predicate pushdown, column pruning and shuffles."""

import re
from types import SimpleNamespace

import pytest

from shelfmill import runtime
from shelfmill.plans import cleaning, inventory, prices, profiling, topics, transform
from shelfmill.sources.tables import read_listings, read_table
from tests.support import get_physical_plan, settings


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_clean_and_transform_use_single_scan_with_predicate_pushdown(
    spark, tiny_tables, rules
):
    plan = get_physical_plan(
        transform.transform(cleaning.clean(read_listings(spark, tiny_tables), rules))
    )
    assert count_shuffles(plan) == 0 and "Join" not in plan and "Python" not in plan
    assert (
        "LessThanOrEqual(inches,20.0)" in plan
        and "GreaterThanOrEqual(price_euros,50.0)" in plan
    )


def test_transform_codegen_stays_below_jit_method_size_limit(
    spark, tiny_tables, rules, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        transform.transform(
            cleaning.clean(read_listings(spark, tiny_tables), rules)
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_unused_columns_are_pruned(spark, tiny_tables):
    assert "ReadSchema: struct<company:string,price:double>" in get_physical_plan(
        prices.avg_price_by_company(spark, tiny_tables)
    )
    assert "ReadSchema: struct<gpu:string>" in get_physical_plan(
        profiling.gpu_brand_counts(spark, tiny_tables)
    )


def test_most_expensive_laptops_avoids_shuffle(spark, tiny_tables):
    plan = get_physical_plan(prices.most_expensive_laptops(spark, tiny_tables))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_top_ten_pushes_down_company_filter(spark, tiny_tables):
    assert "EqualTo(company,Obrix)" in get_physical_plan(
        prices.top_ten_per_company(spark, tiny_tables, "Obrix")
    )


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_tables):
    latest_posts = topics.get_latest_posts(read_table(spark, tiny_tables, "posts"))
    for df in (prices.top_ten_per_company(spark, tiny_tables), latest_posts):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(df))


@pytest.mark.parametrize(
    "job", [inventory.laptops_within_budgets, inventory.next_dearer_laptop]
)
def test_inequalities_become_equi_joins(spark, tiny_tables, as_if_large, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(job(spark, tiny_tables)),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {runtime.CHECKPOINT_SETTING: f"{tmp_path}/"}):
            materialized = [runtime.materialize(spark.range(n)) for n in (1, 2)]
    (app_dir,) = tmp_path.iterdir()
    assert len(list(app_dir.iterdir())) == len(materialized)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
