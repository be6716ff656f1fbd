"""Every job that has SQL stating its result, compared with DuckDB over the same tables."""

import pytest

from strata.jobs import activity, deployment, feed_history, numbers, people, people_text, tables
from tests.conftest import duck_for
from tests.helpers import assert_same_rows, multiset

JOBS_WITH_SQL = [
    (activity.numbers_served_withdrawals, activity.SERVED_WITHDRAWALS_SQL),
    (activity.numbers_rows_to_recheck, activity.ROWS_TO_RECHECK_SQL),
    (people.people_headcount_subtotals, people.HEADCOUNT_SUBTOTALS_SQL),
    (people.role_top_names, people.ROLE_TOP_NAMES_SQL),
    (tables.events_user_sessions, tables.EVENTS_USER_SESSIONS_SQL),
    (numbers.stamped_id_job, numbers.STAMPED_IDS_SQL),
    (numbers.id_range, numbers.ID_RANGE_SQL),
    (numbers.feed_rows_per_source, numbers.FEED_ROWS_PER_SOURCE_SQL),
    (numbers.feed_rows_per_file, numbers.FEED_ROWS_PER_FILE_SQL),
    (numbers.feed_landing_delay, numbers.FEED_LANDING_DELAY_SQL),
    (numbers.feed_replayed_files, numbers.FEED_REPLAYED_FILES_SQL),
    (people_text.people_lines_file_summary, people_text.PEOPLE_LINES_FILE_SUMMARY_SQL),
    (numbers.numbers_range_refresh, numbers.RANGE_SILVER_SQL),
    (numbers.numbers_layer_refresh, numbers.FEED_SILVER_SQL),
    (numbers.numbers_bronze_layer, numbers.FEED_BRONZE_SQL),
    (numbers.numbers_silver_layer, numbers.FEED_SILVER_SQL),
    (numbers.numbers_target_isolation, numbers.TARGET_ISOLATION_SQL),
    (numbers.numbers_refresh_all_targets, numbers.ALL_TARGETS_SQL),
    (numbers.numbers_publish_schema, numbers.FEED_SILVER_SQL),
    (numbers.numbers_silver_unique, numbers.UNIQUE_SILVER_SQL),
    (numbers.numbers_gold_layer, numbers.DAILY_ACTIVITY_SQL),
    (deployment.production_run, deployment.PRODUCTION_RUN_SQL),
    (feed_history.numbers_incremental_refresh, feed_history.INCREMENTAL_SILVER_SQL),
    (feed_history.numbers_layer_changes, feed_history.LAYER_CHANGES_SQL),
    (people.people_age_report, people.AGE_GROUP_COUNTS_SQL),
    (people.people_age_groups_parquet, people.PEOPLE_AGE_GROUPS_SQL),
    (people.people_age_groups_table, people.PEOPLE_AGE_GROUPS_SQL),
    (people.people_age_flags, people.PEOPLE_AGE_FLAGS_SQL),
    (people.people_preview, people.PEOPLE_PREVIEW_SQL),
    (people.role_headcount, people.ROLE_HEADCOUNT_SQL),
    (people.age_group_by_role, people.AGE_GROUP_BY_ROLE_SQL),
    (people.name_counts, people.NAME_COUNTS_SQL),
    (people.age_counts, people.AGE_COUNTS_SQL),
    (people.name_spelling_variants, people.NAME_SPELLING_VARIANTS_SQL),
    (people.age_threshold_sweep, people.AGE_THRESHOLD_SWEEP_SQL),
    (people.people_layer_refresh, people.PEOPLE_SILVER_SQL),
    (people_text.people_text_load, people_text.PEOPLE_TEXT_LOAD_SQL),
    (people_text.people_text_rejects, people_text.PEOPLE_TEXT_REJECTS_SQL),
    (people_text.people_text_age_report, people_text.PEOPLE_TEXT_AGE_GROUPS_SQL),
    (people_text.people_lines_layer_refresh, people_text.PEOPLE_LINES_SILVER_SQL),
    (tables.lineitem_quantity_bands, tables.LINEITEM_QUANTITY_BANDS_SQL),
    (tables.part_size_bands, tables.PART_SIZE_BANDS_SQL),
    (tables.part_small_flags, tables.PART_SMALL_FLAGS_SQL),
    (tables.part_pair_size, tables.PART_PAIR_SIZE_SQL),
    (tables.events_id_doubled, tables.EVENTS_ID_DOUBLED_SQL),
    (tables.events_type_counts, tables.EVENTS_TYPE_COUNTS_SQL),
    (tables.orders_load_stamp, tables.ORDERS_LOAD_STAMP_SQL),
    (tables.events_bronze_landing, tables.EVENTS_BRONZE_SQL),
    (tables.events_silver_enrich, tables.EVENTS_SILVER_SQL),
    (tables.orders_layer_refresh, tables.ORDERS_SILVER_SQL),
    (tables.orders_column_scan, tables.ORDERS_COLUMN_SCAN_SQL),
    (tables.part_small_overwrite, tables.PART_SMALL_OVERWRITE_SQL),
    (tables.customer_table_overwrite, tables.CUSTOMER_TABLE_OVERWRITE_SQL),
    (tables.supplier_table_scan, tables.SUPPLIER_TABLE_SCAN_SQL),
    (tables.customer_upstream_read, tables.CUSTOMER_UPSTREAM_SQL),
    (tables.orders_status_counts_stored, tables.ORDERS_STATUS_COUNTS_SQL),
    (tables.part_preview_by_key, tables.PART_PREVIEW_SQL),
    (tables.nation_renamed, tables.NATION_RENAMED_SQL),
    (tables.events_published_enriched, tables.EVENTS_PUBLISHED_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
def test_job_matches_sql(spark, small_tables, monkeypatch, job, sql):
    monkeypatch.setenv("STRATA_TABLE_FALLBACK", "parquet")
    assert_same_rows(job(spark, small_tables), duck_for(small_tables), sql)


ODD_JOBS = [
    (activity.numbers_served_withdrawals, activity.SERVED_WITHDRAWALS_SQL),
    (activity.numbers_rows_to_recheck, activity.ROWS_TO_RECHECK_SQL),
    (people.people_headcount_subtotals, people.HEADCOUNT_SUBTOTALS_SQL),
    (people.role_top_names, people.ROLE_TOP_NAMES_SQL),
    (tables.events_user_sessions, tables.EVENTS_USER_SESSIONS_SQL),
    (people.people_age_report, people.AGE_GROUP_COUNTS_SQL),
    (people.name_counts, people.NAME_COUNTS_SQL),
    (people.name_spelling_variants, people.NAME_SPELLING_VARIANTS_SQL),
    (people.age_threshold_sweep, people.AGE_THRESHOLD_SWEEP_SQL),
    (people.people_preview, people.PEOPLE_PREVIEW_SQL),
    (people_text.people_text_load, people_text.PEOPLE_TEXT_LOAD_SQL),
    (people_text.people_text_rejects, people_text.PEOPLE_TEXT_REJECTS_SQL),
    (numbers.numbers_layer_refresh, numbers.FEED_SILVER_SQL),
    (numbers.numbers_silver_unique, numbers.UNIQUE_SILVER_SQL),
    (numbers.numbers_gold_layer, numbers.DAILY_ACTIVITY_SQL),
    (deployment.production_run, deployment.PRODUCTION_RUN_SQL),
    (feed_history.numbers_incremental_refresh, feed_history.INCREMENTAL_SILVER_SQL),
    (feed_history.numbers_layer_changes, feed_history.LAYER_CHANGES_SQL),
    (numbers.feed_rows_per_file, numbers.FEED_ROWS_PER_FILE_SQL),
    (numbers.feed_replayed_files, numbers.FEED_REPLAYED_FILES_SQL),
    (people_text.people_lines_file_summary, people_text.PEOPLE_LINES_FILE_SUMMARY_SQL),
    (tables.events_type_counts, tables.EVENTS_TYPE_COUNTS_SQL),
    (tables.orders_status_counts_stored, tables.ORDERS_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_JOBS, ids=[j.__name__ for j, _ in ODD_JOBS])
def test_job_on_odd_rows(spark, odd_tables, monkeypatch, job, sql):
    monkeypatch.setenv("STRATA_TABLE_FALLBACK", "parquet")
    assert_same_rows(job(spark, odd_tables), duck_for(odd_tables), sql)


def test_show_rows_are_labelled_input_rows(spark, small_tables):
    shown = people.people_show_rows(spark, small_tables).collect()
    assert len(shown) == 20
    con = duck_for(small_tables)
    available = {}
    for row in con.sql(people.PEOPLE_AGE_GROUPS_SQL).fetchall():
        available[row] = available.get(row, 0) + 1
    for row in shown:
        key = tuple(row)
        assert available.get(key, 0) > 0
        available[key] -= 1


def test_text_load_and_quarantine_partition_the_lines(spark, small_tables):
    load, rejects = people_text.load_people_lines(spark, small_tables)
    con = duck_for(small_tables)
    distinct = con.sql(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM people_lines WHERE NOT (name IS NOT DISTINCT FROM 'name' "
        "AND age IS NOT DISTINCT FROM 'age' AND role IS NOT DISTINCT FROM 'role'))"
    ).fetchall()[0][0]
    assert load.count() + rejects.count() == distinct


def test_publish_refuses_hyphenated_schema(spark, small_tables):
    from strata.errors import InvalidNameError

    with pytest.raises(InvalidNameError):
        numbers.numbers_publish_schema(spark, small_tables, target="qa-east")
    with pytest.raises(InvalidNameError):
        numbers.numbers_publish_schema(spark, small_tables, target="Dev2")


def test_publish_catalog_lists_both_tables(spark, small_tables):
    rows = numbers.numbers_publish_catalog(spark, small_tables).collect()
    feed_rows = spark.read.parquet(f"{small_tables}/number_feed.parquet").count()
    assert sorted(r.table_name for r in rows) == ["bronze_numbers", "silver_numbers"]
    assert {r.rows for r in rows} == {feed_rows}
    assert {r.catalog for r in rows} == {spark.catalog.currentCatalog()}


def test_export_round_trips_rows(spark, small_tables):
    from strata.sinks import EXPORT_TIMESTAMP_FORMAT

    rows = numbers.table_export_download(spark, small_tables).collect()
    feed_rows = spark.read.parquet(f"{small_tables}/number_feed.parquet").count()
    assert {r.table_name: r.rows for r in rows} == {"bronze_numbers": feed_rows, "silver_numbers": feed_rows}
    con = duck_for(small_tables)
    expected = {"bronze_numbers": numbers.FEED_BRONZE_SQL, "silver_numbers": numbers.FEED_SILVER_SQL}
    for row in rows:
        want = con.sql(expected[row.table_name])
        schema = ", ".join(
            f"{c} {'bigint' if c in ('id', 'double_id') else 'timestamp' if c.endswith('_at') or c == 'ts' else 'string'}"
            for c in want.columns
        )
        back = (
            spark.read.option("header", True)
            .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
            .schema(schema)
            .csv(row.export_path)
        )
        assert multiset(back.collect()) == multiset(want.fetchall())


def test_table_jobs_fail_without_format_or_fallback(spark, small_tables, scratch):
    from strata.errors import FormatUnavailableError

    # A format name that no session has, so the missing-connector branch is taken.
    missing = "no.such.table.format"
    with pytest.raises(FormatUnavailableError):
        tables.customer_table_overwrite(spark, small_tables, fmt=missing, fallback=None, path=f"{scratch}/c")
    with pytest.raises(FormatUnavailableError):
        people.people_age_groups_table(spark, small_tables, fmt=missing, fallback=None, path=f"{scratch}/p")
    with pytest.raises(FormatUnavailableError):
        people.people_age_report(spark, small_tables, fmt=missing, fallback=None, display=None, folder=f"{scratch}/r")
    import os

    assert not os.path.exists(f"{scratch}/c") and not os.path.exists(f"{scratch}/p")
    assert not os.path.exists(f"{scratch}/r/people_age_groups_table")


def test_layered_refresh_quarantine_matches_rejects(spark, small_tables, scratch):
    from datetime import datetime

    from strata.plans import read_upstream

    people_text.people_lines_layer_refresh(spark, small_tables, root=scratch)
    quarantine = people_text.people_lines_quarantine(read_upstream(spark, scratch, "people_lines_checked"))
    assert {r.ts for r in quarantine.select("ts").distinct().collect()} == {datetime(2024, 6, 1)}
    con = duck_for(small_tables)
    assert multiset(quarantine.drop("ts").collect()) == multiset(con.sql(people_text.PEOPLE_TEXT_REJECTS_SQL).fetchall())


def test_range_refresh_under_a_target_root(spark, small_tables, scratch):
    import os

    target = numbers.read_targets(spark, small_tables)[0]
    silver = numbers.numbers_range_refresh(spark, small_tables, target=target.target, storage_base=scratch)
    feed_rows = spark.read.parquet(f"{small_tables}/number_feed.parquet").count()
    assert silver.count() == feed_rows
    assert os.path.isdir(f"{scratch}/{target.storage_root.lstrip('/')}/silver_numbers")
