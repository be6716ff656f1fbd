"""The people analysis.

People rows (name, age, role) are held to their declared schema, labelled
``Young`` below an age of 30 and ``Experienced`` otherwise (an unknown age
included), counted per label and along other keys, and written to and read
back from Parquet and a transactional table.  The same rows also run
through a bronze/silver layered refresh.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from strata.functions import name_key
from strata.functions.text import NAME_BLANKS
from strata.jobs.stamps import load_instant
from strata.operators import (
    bucket_by_threshold,
    count_by,
    flag_below,
    preview,
    stamp_rows,
    threshold_sweep,
)
from strata.plans import Layer, refresh_layers, run_side_by_side
from strata.session import work_folder
from strata.sinks import parquet_overwrite, table_overwrite
from strata.sources import parquet_scan, read_declared, table_path, table_scan

# Declared schema of a person row; every field may be NULL.
PEOPLE_SCHEMA = StructType(
    [
        StructField("name", StringType(), True),
        StructField("age", IntegerType(), True),
        StructField("role", StringType(), True),
    ]
)
# Age below which a person is labelled young, and the two labels.
AGE_THRESHOLD = 30
YOUNG = "Young"
EXPERIENCED = "Experienced"


def read_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people table, held to :data:`PEOPLE_SCHEMA` with nothing coerced."""
    return read_declared(spark, table_path(tables_dir, "people"), PEOPLE_SCHEMA)


def label_age_groups(df: DataFrame) -> DataFrame:
    """Append ``age_group``: Young when age < 30, else Experienced (NULL too)."""
    return bucket_by_threshold(df, "age", AGE_THRESHOLD, YOUNG, EXPERIENCED, "age_group")


def _show(df: DataFrame) -> None:
    df.show(truncate=40)


AGE_GROUP_COUNTS_SQL = """
SELECT CASE WHEN age < 30 THEN 'Young' ELSE 'Experienced' END AS age_group, count(*) AS count
FROM people GROUP BY 1
"""


def people_age_report(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "delta",
    fallback: str | None = None,
    display: Callable[[DataFrame], None] | None = _show,
    folder: str | None = None,
) -> DataFrame:
    """The analysis job end to end; returns the count of people per age group.

    Labels every person, overwrites a Parquet folder with the labelled rows
    and a ``fmt`` table with the same rows (or ``fallback`` when that format
    is not installed) -- the two writes are independent and run side by
    side -- reads both back, shows a preview of the table, and counts each
    label over the stored Parquet, reading only its ``age_group`` column.
    """
    folder = folder or work_folder(spark, "people_age_report")
    labelled = label_age_groups(read_people(spark, tables_dir))
    parquet_path = f"{folder}/people_age_groups"
    table_location = f"{folder}/people_age_groups_table"
    written = run_side_by_side(
        {
            "parquet": lambda: parquet_overwrite(labelled, parquet_path),
            "table": lambda: table_overwrite(labelled, table_location, fmt, fallback),
        }
    )
    used = written["table"]
    stored = parquet_scan(spark, parquet_path)
    if display is not None:
        display(preview(table_scan(spark, table_location, used)))
    return count_by(stored.select("age_group"), "age_group")


PEOPLE_AGE_GROUPS_SQL = """
SELECT name, age, role, CASE WHEN age < 30 THEN 'Young' ELSE 'Experienced' END AS age_group FROM people
"""


def people_age_groups_parquet(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The labelled people rows after a Parquet overwrite and a fresh read."""
    path = path or f"{work_folder(spark, 'people_age_groups')}/people_age_groups"
    parquet_overwrite(label_age_groups(read_people(spark, tables_dir)), path)
    return parquet_scan(spark, path)


def people_age_groups_table(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "delta",
    fallback: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """The labelled people rows after a table overwrite, read back in the format used."""
    path = path or f"{work_folder(spark, 'people_age_groups_table')}/people_age_groups"
    used = table_overwrite(label_age_groups(read_people(spark, tables_dir)), path, fmt, fallback)
    return table_scan(spark, path, used)


PEOPLE_AGE_FLAGS_SQL = "SELECT name, age, role, age < 30 AS is_young FROM people"


def people_age_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person with ``is_young = age < 30`` (NULL for an unknown age)."""
    return flag_below(read_people(spark, tables_dir), "age", AGE_THRESHOLD, "is_young")


PEOPLE_PREVIEW_SQL = """
SELECT name, age, role FROM people
ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST, role ASC NULLS FIRST LIMIT 20
"""


def people_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` people by name, age and role (NULLs first, UTF-8 byte order)."""
    order = [F.col(c).asc_nulls_first() for c in ("name", "age", "role")]
    return preview(read_people(spark, tables_dir), n, order)


def people_show_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` labelled people, as a plain display shows them."""
    return preview(label_age_groups(read_people(spark, tables_dir)), n)


ROLE_HEADCOUNT_SQL = "SELECT role, count(*) AS count FROM people GROUP BY role"


def role_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per role as entered (byte for byte; NULL is one group)."""
    return count_by(read_people(spark, tables_dir), "role")


AGE_GROUP_BY_ROLE_SQL = """
SELECT role, CASE WHEN age < 30 THEN 'Young' ELSE 'Experienced' END AS age_group, count(*) AS count
FROM people GROUP BY 1, 2
"""


def age_group_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per role and age group."""
    labelled = label_age_groups(read_people(spark, tables_dir)).select("role", "age_group")
    return count_by(labelled, ["role", "age_group"])


NAME_COUNTS_SQL = "SELECT name, count(*) AS count FROM people GROUP BY name"


def name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per name as entered.

    One name (a form default) holds about a tenth of the rows; the partial
    aggregate before the shuffle folds it to one row per map task, so no
    reducer receives its rows.
    """
    return count_by(read_people(spark, tables_dir), "name")


NAME_SPELLING_VARIANTS_SQL = """
WITH per_name AS (SELECT name, count(*) AS c FROM people WHERE name IS NOT NULL GROUP BY name)
SELECT min(trim(name, ' ' || chr(9) || chr(13) || chr(10))) AS name_key,
       count(*) AS spellings, sum(c) AS rows
FROM per_name GROUP BY lower(nfc_normalize(trim(name, ' ' || chr(9) || chr(13) || chr(10)))) HAVING count(*) > 1
"""


def name_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names entered under several spellings of one person, with their rows.

    Spellings that differ only in case, surrounding blanks or composed
    versus decomposed accents share a key (:func:`strata.functions.name_key`).
    Per key with more than one spelling: the spellings and the rows they
    hold; the first spelling in byte order, without blanks around it, stands
    for the key.  People are first counted per raw name -- a partial aggregate,
    so a name holding a large share of the rows costs one row per task.
    """
    per_name = count_by(read_people(spark, tables_dir).select("name").where(F.col("name").isNotNull()), "name")
    variants = per_name.groupBy(name_key("name").alias("folded")).agg(
        F.min(F.trim("name", F.lit(NAME_BLANKS))).alias("name_key"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("count").cast("bigint").alias("rows"),
    )
    return variants.where(F.col("spellings") > 1).drop("folded")


AGE_COUNTS_SQL = "SELECT age, count(*) AS count FROM people GROUP BY age"


def age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per exact age, absurd ages and NULL included."""
    return count_by(read_people(spark, tables_dir), "age")


AGE_THRESHOLD_SWEEP_SQL = """
SELECT CAST(t AS INTEGER) AS threshold,
       (SELECT count(*) FROM people WHERE age < t) AS below,
       (SELECT count(*) FROM people) - (SELECT count(*) FROM people WHERE age < t) AS otherwise
FROM range(0, 101) r(t)
"""


def age_threshold_sweep(spark: SparkSession, tables_dir: str, lowest: int = 0, highest: int = 100) -> DataFrame:
    """For each whole-year threshold, people below it and the rest (NULL age included)."""
    return threshold_sweep(read_people(spark, tables_dir), "age", lowest, highest)


def people_layers(at: datetime | None) -> list[Layer]:
    """Bronze lands people with a load stamp; silver adds the age group."""
    at = load_instant(at)
    return [
        Layer("bronze_people", lambda src: stamp_rows(src, "ts", at)),
        Layer("silver_people", label_age_groups),
    ]


PEOPLE_SILVER_SQL = """
SELECT name, age, role, TIMESTAMPTZ '2024-06-01 00:00:00+00' AS ts,
       CASE WHEN age < 30 THEN 'Young' ELSE 'Experienced' END AS age_group
FROM people
"""


def people_layer_refresh(
    spark: SparkSession, tables_dir: str, at: datetime | None = None, root: str | None = None
) -> DataFrame:
    """Refresh bronze and silver people under ``root``; return stored silver."""
    root = root or work_folder(spark, "people_layers")
    stored = refresh_layers(spark, read_people(spark, tables_dir), people_layers(at), root)
    return stored["silver_people"]


HEADCOUNT_SUBTOTALS_SQL = """
SELECT role, age_group, grouping(role) = 1 AS all_roles, grouping(age_group) = 1 AS all_age_groups,
       count(*) AS rows, count(DISTINCT name) AS names
FROM (SELECT *, CASE WHEN age < 30 THEN 'Young' ELSE 'Experienced' END AS age_group FROM people)
GROUP BY CUBE (role, age_group) HAVING count(*) > 0
"""


def people_headcount_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct names per role and age group, with subtotals and a grand total.

    ``all_roles`` and ``all_age_groups`` tell a total from people without a role.
    """
    people = label_age_groups(read_people(spark, tables_dir))
    # Rows are counted per name first, so that the four groupings expand those counts and not the people.
    named = people.groupBy("role", "age_group", "name").agg(F.count("*").alias("n"))
    totals = named.cube("role", "age_group").agg(
        F.grouping("role").alias("r"), F.grouping("age_group").alias("a"), F.sum("n").alias("rows"), F.countDistinct("name").alias("names")
    )
    return totals.select("role", "age_group", (F.col("r") == 1).alias("all_roles"), (F.col("a") == 1).alias("all_age_groups"), "rows", "names")


ROLE_TOP_NAMES_SQL = """
SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY count DESC, name NULLS FIRST) AS INTEGER) AS rank, name, count
FROM (SELECT role, name, count(*) AS count FROM people GROUP BY ALL) QUALIFY rank <= 10
"""


def role_top_names(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent names of each role with their exact counts; NULL is a role and a name.

    Spark keeps only the best ``n`` of each role in every task before it gathers
    the roles, so a role with most of the names stays small.
    """
    counts = read_people(spark, tables_dir).groupBy("role", "name").agg(F.count("*").alias("count"))
    order = Window.partitionBy("role").orderBy(F.desc("count"), F.asc_nulls_first("name"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("role", "rank", "name", "count")
