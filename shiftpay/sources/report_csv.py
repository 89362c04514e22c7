"""The wage report as a headed CSV file.

The report is written as one CSV part file with a header row, in report
order, replacing earlier output in its folder.  Quotes are escaped by
doubling them, so names holding commas or quotes survive a read-back, and
IDs stay text so leading zeros are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Report column -> header name written in the file.
REPORT_HEADER = {
    "person_id": "Person ID",
    "person_name": "Person Name",
    "salary": "Salary",
    "evening_part": "Evening part",
    "overtime_part": "Overtime part",
}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(report: DataFrame, folder: str) -> None:
    """Write ``report`` to ``folder`` as a single headed CSV file in report order.

    The report holds one row per person, so one writing task is enough; it
    sorts after the repartition so the file order is the report order.
    """
    headed = report.select(*[F.col(c).alias(h) for c, h in REPORT_HEADER.items()])
    (headed.repartition(1)
     .sortWithinPartitions(F.col("Person ID").asc(), F.col("Person Name").asc())
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(folder))


def read_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a written report back, selecting columns by header name."""
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(folder)
    return df.select(
        F.col("`Person ID`").alias("person_id"),
        F.col("`Person Name`").alias("person_name"),
        F.col("Salary").cast("double").alias("salary"),
        F.col("`Evening part`").cast("double").alias("evening_part"),
        F.col("`Overtime part`").cast("double").alias("overtime_part"))
