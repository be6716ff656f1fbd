import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from strata.errors import SchemaMismatchError
from strata.jobs.people import PEOPLE_SCHEMA
from strata.sources import inline_rows, parquet_scan, range_source, read_declared, sized_range, stamped_sequence

SCHEMA = StructType([StructField("k", StringType()), StructField("v", IntegerType())])


def test_range_is_half_open_and_reversed_is_empty(spark):
    assert [r.id for r in range_source(spark, 0, 5).collect()] == [0, 1, 2, 3, 4]
    assert range_source(spark, 9, 2).count() == 0
    assert not range_source(spark, 0, 3).schema["id"].nullable


def test_range_independent_of_partitions(spark):
    ids = {tuple(sorted(r.id for r in range_source(spark, 5, 105, p).collect())) for p in (1, 3, 8)}
    assert ids == {tuple(range(5, 105))}


def test_sized_range_counts_every_row(spark):
    like = spark.createDataFrame([(None,), (None,), (1,)], "x int")
    assert [r.id for r in sized_range(spark, like, start=10).collect()] == [10, 11, 12]


def test_stamped_sequence_job_golden(spark):
    rows = stamped_sequence(spark, 0, 5).collect()
    assert [r.id for r in rows] == [0, 1, 2, 3, 4]
    assert len({r.ts for r in rows}) == 1


@pytest.mark.parametrize("bad", [[("x", "7")], [("x", 2**31)], [("x",)]])
def test_inline_rows_coerces_nothing(spark, bad):
    with pytest.raises(Exception):
        inline_rows(spark, bad, SCHEMA).collect()


def test_inline_rows_keeps_values_and_empty(spark):
    # Made-up names with stray blanks and a decomposed accent.
    rows = [(" Ann ", 3), ("é", None), (None, -1), (" Ann ", 3)]
    assert sorted(map(tuple, inline_rows(spark, rows, SCHEMA).collect()), key=repr) == sorted(rows, key=repr)
    empty = inline_rows(spark, [], SCHEMA)
    assert empty.count() == 0 and empty.columns == ["k", "v"]


def test_inline_rows_from_rdd_checks_in_tasks(spark):
    rdd = spark.sparkContext.parallelize([("a", 1), ("b", "2")], 2)
    with pytest.raises(Exception):
        inline_rows(spark, rdd, SCHEMA).collect()


def test_missing_path_raises(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        parquet_scan(spark, f"{scratch}/nothing-here")


def test_read_declared_refuses_other_types(spark, scratch):
    spark.createDataFrame([("a", 1, "r")], "name string, age bigint, role string").write.parquet(f"{scratch}/p")
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, f"{scratch}/p", PEOPLE_SCHEMA)
    spark.createDataFrame([("a", 1, "r")], "role string, age int, name string").write.parquet(f"{scratch}/q")
    assert read_declared(spark, f"{scratch}/q", PEOPLE_SCHEMA).columns == ["name", "age", "role"]
