"""Physical plan shapes: one shuffle for grouped counts, none for projections."""

import pytest

from strata.jobs import people, tables
from tests.helpers import physical_plan as _plan


def test_flagship_has_one_shuffle_and_prunes(spark, small_tables):
    plan = _plan(tables.lineitem_quantity_bands(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<l_quantity:double>" in plan


@pytest.mark.parametrize(
    "job", [tables.part_pair_size, tables.part_small_flags, tables.part_size_bands, tables.events_id_doubled,
            tables.orders_load_stamp, tables.nation_renamed, people.people_age_flags]
)
def test_projections_stay_narrow_and_in_the_jvm(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "*(" in plan  # whole-stage code generation


def test_column_scan_reads_three_columns(spark, small_tables):
    plan = _plan(tables.orders_column_scan(spark, small_tables))
    assert "ReadSchema: struct<o_orderkey:bigint,o_orderstatus:string,o_totalprice:double>" in plan


def test_preview_is_top_k_not_a_sort(spark, small_tables):
    plan = _plan(tables.part_preview_by_key(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_threshold_sweep_aggregates_before_its_window(spark, small_tables):
    plan = _plan(people.age_threshold_sweep(spark, small_tables))
    assert "partial_count" in plan
    assert "ReadSchema: struct<age:int>" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_name_variants_run_without_python(spark, small_tables):
    plan = _plan(people.name_spelling_variants(spark, small_tables))
    assert "EvalPython" not in plan and "partial_count" in plan


def test_header_filter_reaches_the_scan(spark, small_tables):
    from strata.jobs.people_text import PEOPLE_INT_FIELDS, PEOPLE_LINE_COLUMNS, PEOPLE_LINE_HEADER
    from strata.operators import split_landed_lines
    from strata.sources import read_table

    lines = read_table(spark, small_tables, "people_lines").select(*PEOPLE_LINE_COLUMNS)
    plan = _plan(split_landed_lines(lines, PEOPLE_INT_FIELDS, PEOPLE_LINE_HEADER))
    assert "PushedFilters: [Or(Or(Not(EqualNullSafe(name,name))" in plan
    # One shuffle: the whole-line de-duplication, partial before it.
    assert plan.count("Exchange hashpartitioning") == 1
