"""Report calendar: the month spine of the monthly delivery reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_spine(spark: SparkSession, as_of: dt.date | str) -> DataFrame:
    """Month starts from twelve months before ``as_of``'s month up to the first month start on or after ``as_of``.

    That is 13 rows when ``as_of`` is the first of a month and 14 otherwise,
    because the calendar keeps adding a month while the previous one lies
    before the report date. The result is at most 14 rows whatever the data
    size, so joining it by broadcast is safe.
    Columns: month_start date, month_label string ("November 2025").
    """
    as_of_date = F.to_date(F.lit(str(as_of)))
    first = F.add_months(F.trunc(as_of_date, "MM"), -12)
    last = F.add_months(F.trunc(F.date_sub(as_of_date, 1), "MM"), 1)
    return (
        spark.range(1)
        .select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
        .select("month_start", F.date_format("month_start", "MMMM yyyy").alias("month_label"))
    )
