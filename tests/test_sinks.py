"""Laws of the writers: appends never update, exports read back exactly."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.schemas import INSIGHTS_COLUMNS, MESSAGE
from cohortflow.sources.sinks import (
    append_insights,
    create_insights_table,
    export_delimited,
    publish_messages,
    read_delimited_insights,
)
from cohortflow.sources.tables import read_messages, scan_insights


def test_insights_table_appends_twice_and_keeps_repeats(spark, medium_dir):
    session.prepare(spark)
    rows = scan_insights(spark, f"{medium_dir}/minute_insights.parquet")
    root = tempfile.mkdtemp(prefix="sink-")
    table = create_insights_table(spark, "sink_tests", "twice", os.path.join(root, "t"), os.path.join(root, "db"))
    # Creating it again is a no-op.
    create_insights_table(spark, "sink_tests", "twice", os.path.join(root, "t"), os.path.join(root, "db"))
    append_insights(rows, table)
    append_insights(rows, table)
    stored = spark.table(table)
    assert stored.columns == INSIGHTS_COLUMNS
    assert stored.count() == 2 * rows.count()
    doubled = rows.unionByName(rows)
    assert stored.exceptAll(doubled).count() == 0 and doubled.exceptAll(stored).count() == 0


def test_publishing_twice_doubles_every_row(spark, small_dir):
    messages = read_messages(spark, f"{small_dir}/messages.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="pub-"), "messages")
    publish_messages(messages, folder)
    publish_messages(messages, folder)
    back = spark.read.schema(MESSAGE).parquet(folder)
    doubled = messages.unionByName(messages)
    assert back.exceptAll(doubled).count() == 0 and doubled.exceptAll(back).count() == 0


def test_delimited_export_reads_back_bit_for_bit(spark, medium_dir):
    session.prepare(spark)
    rows = scan_insights(spark, f"{medium_dir}/minute_insights.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "export")
    export_delimited(rows, folder)
    back = read_delimited_insights(spark, folder)
    # Doubles compare by their shortest exact text, timestamps by microseconds.
    def exact(df):
        return df.select(
            F.unix_micros("timestamp").alias("t"),
            "Number_of_customer",
            "number_of_male",
            "number_of_female",
            F.col("avg_customer_age").cast("string").alias("a"),
            F.col("avg_customer_registred_age").cast("string").alias("r"),
        )

    assert exact(back).exceptAll(exact(rows)).count() == 0
    assert exact(rows).exceptAll(exact(back)).count() == 0
    with open(next(os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n").split("\t") == INSIGHTS_COLUMNS
