"""shiftpay: timesheet and payroll analytics on Spark.

Reads work shifts, splits their time into day and evening quarter hours,
applies tiered daily overtime and prices each person-day exactly; the
modules build DataFrame plans from Spark's built-in expressions so that the
same code runs on a laptop or a cluster.

Packages:
    functions   column expressions (parsing, band split, allocation)
    operators   DataFrame -> DataFrame steps
    sources     reading tables and CSV files, writing reports
    plans       jobs over the input tables, taking (spark, tables_dir)
    streaming   Structured Streaming jobs
"""

from shiftpay.policy import CORRECTED, STANDARD, PayPolicy

__all__ = ["PayPolicy", "STANDARD", "CORRECTED"]
