"""How much one task reads."""

from __future__ import annotations

from tagtally.sources.tables import SHUFFLE_PARTS, SHUFFLE_ROWS, TASK_BYTES, read_table, tasks_for


def test_reading_a_table_bounds_tasks_unless_the_session_chose(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/numbers.parquet")
    files, rows = TASK_BYTES
    session = spark.newSession()
    session.conf.set(rows, "48m")
    assert read_table(session, scratch, "numbers").count() == 3
    assert session.conf.get(files) == "32m"
    assert session.conf.get(rows) == "48m"


def test_shuffles_of_larger_tables_start_with_more_parts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    tasks_for(session, 3 * SHUFFLE_ROWS)
    assert session.conf.get(SHUFFLE_PARTS, None) is None
    tasks_for(session, 40 * SHUFFLE_ROWS)
    tasks_for(session, 5 * SHUFFLE_ROWS)
    assert session.conf.get(SHUFFLE_PARTS) == "40"
