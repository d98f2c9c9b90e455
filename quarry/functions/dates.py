"""Date parsing for the staff tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day-month月-two digit year, e.g. 17-12月-80.
DAY_MONTH_YY = "^([0-9]{1,2})-([0-9]{1,2})月-([0-9]{2})$"


def parse_day_month_yy(text: str | Column, pivot: int = 50) -> Column:
    """Parse ``d-M月-yy`` into a date; two-digit years below ``pivot`` are 20xx.

    Spark's own ``yy`` pattern would put every year in 2000-2099, so the century
    is supplied here.  Empty, malformed or impossible dates give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    def part(i: int) -> Column:
        return F.regexp_extract(text, DAY_MONTH_YY, i)

    yy = part(3).try_cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    iso = F.concat_ws("-", year.cast("string"), part(2), part(1))
    return F.when(text.rlike(DAY_MONTH_YY), F.try_to_date(iso, "yyyy-M-d"))
