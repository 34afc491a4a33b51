import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from keytally.operators.project import conform, field_at, select_field
from keytally.plans.archive import archive_students_job
from keytally.plans.frequency import count_first_column_job, count_to_table_job, daily_counts_job
from keytally.session import fresh_database
from keytally.sources.tables import qualified, read_table, save_partitioned, table_location, write_table
from tests.files_util import written
from tests.util import bag

# Made-up students for the tests.
STUDENTS = [("ash", 1, 20), ("bo", 2, 21), ("ash", 3, 20), (None, 4, 9), ("cy", 5, 20)]


@pytest.fixture
def db(spark):
    name = fresh_database(spark, "t")
    spark.createDataFrame(STUDENTS, "name string, id int, age int").write.saveAsTable(qualified(name, "student"))
    spark.sql(f"CREATE TABLE {qualified(name, 'student_out')} (age INT, cnt INT) USING parquet")
    return name


def test_first_column_lines(spark, db, tmp):
    count_first_column_job(spark, db, "student", f"{tmp}/out", report=f"{tmp}/report")
    assert sorted(written(f"{tmp}/out")) == sorted(["(ash,2)", "(bo,1)", "(cy,1)", "(null,1)"])
    assert sorted(written(f"{tmp}/report")) == sorted(["ash: 2", "bo: 1", "cy: 1", "null: 1"])


def test_first_column_refuses_table_location(spark, db):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(db, 'student')}").where("col_name = 'Location'").first()[1]
    with pytest.raises(ValueError, match="overlaps"):
        count_first_column_job(spark, db, "student", location)
    assert spark.table(qualified(db, "student")).count() == 5


def test_count_to_table_append_and_overwrite(spark, db):
    count_to_table_job(spark, db, "student", "student_out")
    out = qualified(db, "student_out")
    assert sorted(map(tuple, spark.table(out).collect())) == [(9, 1), (20, 3), (21, 1)]
    count_to_table_job(spark, db, "student", "student_out")
    assert spark.table(out).count() == 6
    count_to_table_job(spark, db, "student", "student_out", overwrite=True)
    assert sorted(map(tuple, spark.table(out).collect())) == [(9, 1), (20, 3), (21, 1)]


def test_null_key_fails_and_writes_nothing(spark, db):
    spark.sql(f"INSERT INTO {qualified(db, 'student')} VALUES ('dee', 6, NULL)")
    with pytest.raises(Exception, match="null key"):
        count_to_table_job(spark, db, "student", "student_out")
    assert spark.table(qualified(db, "student_out")).count() == 0


def test_key_column_checked_before_any_job(spark, db):
    spark.createDataFrame([("x", "20")], "name string, age string").write.saveAsTable(qualified(db, "texty"))
    with pytest.raises(TypeError):
        count_to_table_job(spark, db, "texty", "student_out")
    with pytest.raises(ValueError):
        count_to_table_job(spark, db, "student", "student_out", column="missing")


def test_missing_or_narrow_target(spark, db):
    with pytest.raises(Exception):
        count_to_table_job(spark, db, "student", "no_such_table")
    spark.sql(f"CREATE TABLE {qualified(db, 'one_col')} (age INT) USING parquet")
    with pytest.raises(ValueError):
        count_to_table_job(spark, db, "student", "one_col")


def test_insert_by_position_and_overflow(spark, db):
    spark.sql(f"CREATE TABLE {qualified(db, 'pairs')} (code STRING, n BIGINT) USING parquet")
    pairs = spark.createDataFrame([("x", 1), ("y ", 2)], "k string, v long")
    write_table(pairs, db, "pairs")
    write_table(pairs, db, "pairs")
    assert spark.table(qualified(db, "pairs")).count() == 4
    write_table(pairs, db, "pairs", overwrite=True)
    assert sorted(map(tuple, spark.table(qualified(db, "pairs")).collect())) == [("x", 1), ("y ", 2)]
    big = spark.createDataFrame([(1, 2**40)], "age int, cnt long")
    with pytest.raises(Exception):
        write_table(conform(big, spark.table(qualified(db, "student_out")).schema), db, "student_out")


def test_partitioned_scan(spark, tmp):
    db = fresh_database(spark, "p")
    rows = [(1, "a", "d1"), (2, "b", "d2"), (2, "b", "d2")]
    save_partitioned(spark.createDataFrame(rows, "id int, name string, dt string"), db, "par", by=["dt"], spread=["id"])
    full = read_table(spark, db, "par")
    assert full.columns == ["id", "name", "dt"]
    assert sorted(map(tuple, full.collect())) == sorted(rows)
    data = read_table(spark, db, "par", partition_columns=False)
    assert data.columns == ["id", "name"]


def test_projections(spark):
    df = spark.createDataFrame([("a", 1, 20)], "name string, id bigint, age int")
    assert select_field(df, "age", IntegerType()).columns == ["age"]
    with pytest.raises(TypeError):
        select_field(df, "id", "int")
    with pytest.raises(ValueError):
        select_field(df, "nope")
    assert field_at(df, 1).schema.fields[0].dataType == LongType()
    assert select_field(df, 2, "int").columns == ["age"]
    with pytest.raises(TypeError):
        select_field(df, 0, "int")
    with pytest.raises(IndexError):
        field_at(df, 3)
    target = StructType([StructField("day", StringType()), StructField("cnt", IntegerType())])
    shaped = conform(df.select("name", "id"), target)
    assert shaped.columns == ["day", "cnt"] and shaped.first() == ("a", 1)
    with pytest.raises(ValueError):
        conform(df.select("name"), target)
    with pytest.raises(Exception):
        conform(df.select("name", F.lit(2**40).alias("n")), target).collect()


def test_empty_table_gives_empty_output(spark, tmp):
    db = fresh_database(spark, "e")
    spark.createDataFrame([], "name string, id int, age int").write.saveAsTable(qualified(db, "student"))
    spark.sql(f"CREATE TABLE {qualified(db, 'student_out')} (age INT, cnt INT) USING parquet")
    assert count_first_column_job(spark, db, "student", f"{tmp}/out").count() == 0
    assert written(f"{tmp}/out") == []
    count_to_table_job(spark, db, "student", "student_out")
    assert spark.table(qualified(db, "student_out")).count() == 0


def test_insert_into_fewer_columns_fails(spark, db):
    spark.sql(f"CREATE TABLE {qualified(db, 'narrow')} (n STRING, i INT) USING parquet")
    with pytest.raises(Exception):
        write_table(spark.table(qualified(db, "student")), db, "narrow")
    assert spark.table(qualified(db, "narrow")).count() == 0


def test_insert_into_partitioned_table(spark, db):
    spark.sql(f"CREATE TABLE {qualified(db, 'daily')} (code STRING, n BIGINT, dt STRING) USING parquet PARTITIONED BY (dt)")
    rows = spark.createDataFrame([("x", 1, "d1"), ("y", 2, "d2"), ("z", 3, "d2")], "a string, b long, c string")
    write_table(rows, db, "daily")
    got = read_table(spark, db, "daily")
    assert got.columns == ["code", "n", "dt"]
    assert sorted(map(tuple, got.collect())) == [("x", 1, "d1"), ("y", 2, "d2"), ("z", 3, "d2")]
    assert sorted(r.dt for r in spark.sql(f"SHOW PARTITIONS {qualified(db, 'daily')}").select(F.regexp_extract("partition", "dt=(.*)", 1).alias("dt")).collect()) == ["d1", "d2"]
    assert read_table(spark, db, "daily", partition_columns=False).columns == ["code", "n"]


def test_command_line_table_jobs(spark, db, tmp):
    from keytally.cli import main, run

    run(["count-first-column", "--db", db, "--table", "student", "--output", f"{tmp}/names"], spark)
    assert sorted(written(f"{tmp}/names")) == sorted(["(ash,2)", "(bo,1)", "(cy,1)", "(null,1)"])
    run(["count-to-table", "--db", db, "--source", "student", "--target", "student_out"], spark)
    assert spark.table(qualified(db, "student_out")).count() == 3
    assert main(["count-to-table", "--db", db, "--source", "student", "--target", "student_out",
                 "--column", "name"]) == 1


@pytest.mark.parametrize("fmt", ["orc", "json", "csv", "parquet"])
def test_scan_any_catalog_format(spark, fmt):
    db = fresh_database(spark, "f")
    rows = spark.createDataFrame([("a", 1, 20), ("b", 2, None)], "name string, id int, age int")
    rows.write.format(fmt).saveAsTable(qualified(db, "t"))
    got = read_table(spark, db, "t")
    assert got.columns == ["name", "id", "age"]
    assert sorted(map(tuple, got.collect())) == [("a", 1, 20), ("b", 2, None)]


def test_failed_overwrite_keeps_old_rows(spark, db):
    """A null key, or a count that does not fit, leaves the target as it was."""
    spark.sql(f"CREATE TABLE {db}.kept (age INT, cnt INT) USING parquet")
    spark.sql(f"INSERT INTO {db}.kept VALUES (7, 1)")
    spark.createDataFrame([(1,), (None,)], "age int").write.saveAsTable(f"{db}.holes")
    with pytest.raises(Exception, match="null key"):
        count_to_table_job(spark, db, "holes", "kept", overwrite=True)
    with pytest.raises(Exception):
        write_table(spark.createDataFrame([(1, 1 << 40)], "age int, cnt bigint"), db, "kept", overwrite=True)
    assert [tuple(r) for r in spark.table(f"{db}.kept").collect()] == [(7, 1)]


def test_location_with_a_column_of_that_name(spark, db):
    spark.sql(f"CREATE TABLE {db}.places (Location STRING) USING parquet")
    assert table_location(spark, db, "places").endswith("/places")


def test_only_the_days_written_are_replaced(spark, db):
    spark.sql(f"CREATE TABLE {qualified(db, 'daily')} (k STRING, n BIGINT, dt STRING) USING parquet PARTITIONED BY (dt)")
    write_table(spark.createDataFrame([("old", 1, "d1"), ("old", 1, "d2")], "k string, n long, dt string"), db, "daily")
    rows = spark.createDataFrame([("a", "d2"), ("a", "d2"), ("b", "d3")], "k string, dt string")
    for _ in range(2):
        got = daily_counts_job(rows, "k", "dt", db, "daily")
        assert sorted(map(tuple, got.collect())) == [("a", 2, "d2"), ("b", 1, "d3"), ("old", 1, "d1")]


def test_failed_append_writes_nothing(spark, db):
    """Also with a committer that publishes each task's files as soon as it ends."""
    spark.createDataFrame([(i, 100 + i) for i in range(50)] + [(50, None)], "id int, age int").write.saveAsTable(qualified(db, "late"))
    child = spark.newSession()
    child.conf.set("mapreduce.fileoutputcommitter.algorithm.version", "2")
    child.conf.set("spark.sql.adaptive.enabled", "false")
    with pytest.raises(Exception, match="null key"):
        count_to_table_job(child, db, "late", "student_out")
    assert spark.read.schema("age int, cnt int").parquet(table_location(spark, db, "student_out")).count() == 0


def test_archive_appends_new_rows_once(spark):
    db = fresh_database(spark)
    schema = "id long, name string, age int, remarks string"
    students = [(1, "a", 20, "x"), (1, "a", 20, "y"), (2, None, 30, None), (3, "A", None, "no age"), (3, "A", None, "no age")]
    spark.createDataFrame(students, schema).write.saveAsTable(f"{db}.student")
    spark.createDataFrame([("old", 9, 50), ("old", 9, 50), (None, 2, 30)], "name string, id long, age int").write.saveAsTable(f"{db}.past")
    spark.createDataFrame([], schema).write.saveAsTable(f"{db}.set_aside")
    for _ in range(2):
        archive_students_job(spark, db, "student", "past", "set_aside")
        assert bag(spark.table(f"{db}.past").collect()) == bag([("old", 9, 50), ("old", 9, 50), (None, 2, 30), ("a", 1, 20)])
        assert [tuple(r) for r in spark.table(f"{db}.set_aside").collect()] == [(3, "A", None, "no age")]
