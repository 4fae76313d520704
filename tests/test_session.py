"""Sessions made for a job leave the given one as it is."""

from trialcart.session import TASK_ROWS, bounded_session


def test_tasks_stay_bounded_as_tables_grow(spark):
    parts = "spark.sql.shuffle.partitions"
    before = spark.conf.get(parts)
    assert bounded_session(spark, 10).conf.get(parts) == before
    assert bounded_session(spark, 50 * TASK_ROWS + 1).conf.get(parts) == "51"
    assert spark.conf.get(parts) == before
