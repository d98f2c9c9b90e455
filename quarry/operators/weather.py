"""Fixed-width weather observations.

Input: ``weather_records(file, line_no, line)``, one 75-character observation per
line, each ``(file, line_no)`` stored once.  Offsets are 0-based and end-exclusive:
station [4, 10), year [15, 19), temperature [45, 50) in signed tenths of a degree,
quality code [50, 51).  A reading is valid when its temperature is not +9999 (the
missing-value mark; -9999 is kept) and its quality code is 0, 1, 4, 5 or 9.

A line too short to hold the quality code, or a year or temperature that is not
an integer, fails the job: the check is part of the column expressions every line
passes through, so no filter can skip it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field layout: (name, start, end), 0-based and end-exclusive.
LAYOUT = {"station": (4, 10), "obs_year": (15, 19), "temperature": (45, 50),
          "quality": (50, 51)}
MONTH = (19, 21)
MISSING_TEMPERATURE = 9999
GOOD_QUALITY = ["0", "1", "4", "5", "9"]
MIN_LENGTH = 51


def _checked(line: Column, fields: dict[str, Column], where: Column | None = None) -> list[Column]:
    """Typed columns of a reading; ``where`` names the line in errors, by default its text.  The
    month is checked and returned where ``fields`` has one."""
    where = line if where is None else where

    def checked_int(name):
        text = fields[name]
        value = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))
        return (F.when(F.length(line) < MIN_LENGTH,
                       F.raise_error(F.concat(F.lit("weather line too short: "), where)))
                .when(value.isNull(),
                      F.raise_error(F.concat(F.lit(f"weather {name} is not an integer: "), where)))
                .otherwise(value))

    temperature, year = checked_int("temperature"), checked_int("obs_year")
    quality = fields["quality"]
    month = [checked_int("month")] if "month" in fields else []
    # A filter on validity must check the dates too, or a bad one would pass unseen.
    dated = functools.reduce(Column.__and__, (part.isNotNull() for part in [year, *month]))
    valid = dated & (temperature != MISSING_TEMPERATURE) & quality.isin(GOOD_QUALITY)
    return [fields["station"].alias("station"), year.alias("obs_year"),
            temperature.alias("temperature"), quality.alias("quality"), valid.alias("valid"),
            *[part.alias("month") for part in month]]


def readings(lines: DataFrame) -> DataFrame:
    """Typed readings: file, line_no, station, obs_year, temperature, quality, valid."""
    line = F.col("line")
    fields = {name: F.substring(line, start + 1, end - start) for name, (start, end) in LAYOUT.items()}
    where = F.concat(F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
    return lines.select("file", "line_no", *_checked(line, fields, where))


def monthly_readings(lines: DataFrame) -> DataFrame:
    """Valid readings with their calendar month: file, line_no, station, obs_year, month, temperature."""
    line = F.col("line")
    fields = {name: F.substring(line, start + 1, end - start)
              for name, (start, end) in {**LAYOUT, "month": MONTH}.items()}
    where = F.concat(F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
    return (lines.select("file", "line_no", *_checked(line, fields, where)).filter("valid")
            .select("file", "line_no", "station", "obs_year", "month", "temperature"))


def climate(fields: DataFrame) -> DataFrame:
    """Usual temperatures per station and calendar month, from records whose fields of ``LAYOUT``
    and ``MONTH`` are already cut out as text: station, month, years, readings, min_temperature,
    max_temperature and mean_temperature.

    Readings are summed up per year first, so counting the years needs no list of them.
    """
    checked = fields.select(*_checked(F.col("line"), {name: F.col(name) for name in [*LAYOUT, "month"]}))
    yearly = checked.filter("valid").groupBy("station", "month", "obs_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total"),
        F.min("temperature").alias("low"), F.max("temperature").alias("high"))
    return yearly.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("years"), F.sum("n").alias("readings"), F.min("low").alias("min_temperature"),
        F.max("high").alias("max_temperature"), (F.sum("total") / F.sum("n")).alias("mean_temperature"))


def outliers(lines: DataFrame, reach: float = 3.0) -> DataFrame:
    """Valid readings more than ``reach`` interquartile ranges outside the quartiles of their
    station and calendar month: file, line_no, station, month, temperature, low and high.

    Quartiles are exact; they come from counts per distinct temperature, of which a station has
    few however many readings there are.
    """
    readings_ = monthly_readings(lines)
    quartiles = (readings_.groupBy("station", "month", "temperature").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("station", "month")
                 .agg(F.percentile("temperature", [0.25, 0.75], F.col("n")).alias("q")))
    spread = (F.col("q")[1] - F.col("q")[0]) * reach
    limits = quartiles.select("station", "month", (F.col("q")[0] - spread).alias("low"),
                              (F.col("q")[1] + spread).alias("high"))
    return (readings_.join(limits, ["station", "month"])
            .filter((F.col("temperature") < F.col("low")) | (F.col("temperature") > F.col("high")))
            .select("file", "line_no", "station", "month", "temperature", "low", "high"))


def _yearly_max(checked: DataFrame) -> DataFrame:
    return (checked.filter(F.col("valid")).groupBy("obs_year")
            .agg(F.max("temperature").alias("max_temperature")))


def yearly_max(lines: DataFrame) -> DataFrame:
    """Highest valid temperature per year (unscaled tenths); years without a valid
    reading are absent.  One partial-aggregated shuffle on the year."""
    return _yearly_max(readings(lines))


def yearly_max_of_fields(fields: DataFrame) -> DataFrame:
    """As ``yearly_max``, for records whose fields of ``LAYOUT`` are already cut out as text."""
    return _yearly_max(fields.select(*_checked(
        F.col("line"), {name: F.col(name) for name in LAYOUT})))


WEATHER_READINGS_SQL = """
SELECT file, line_no, substr(line, 5, 6) AS station, substr(line, 16, 4)::INT AS obs_year,
       substr(line, 46, 5)::INT AS temperature, substr(line, 51, 1) AS quality,
       (substr(line, 46, 5)::INT <> 9999 AND substr(line, 51, 1) IN ('0', '1', '4', '5', '9')) AS valid
FROM weather_records
"""

WEATHER_YEARLY_MAX_SQL = f"""
SELECT obs_year, max(temperature) AS max_temperature FROM ({WEATHER_READINGS_SQL})
WHERE valid GROUP BY obs_year
"""

WEATHER_MONTHS_SQL = """
SELECT file, line_no, substr(line, 5, 6) AS station, substr(line, 16, 4)::INT AS obs_year,
       substr(line, 20, 2)::INT AS month, substr(line, 46, 5)::INT AS temperature
FROM weather_records
WHERE substr(line, 46, 5)::INT <> 9999 AND substr(line, 51, 1) IN ('0', '1', '4', '5', '9')
"""

WEATHER_CLIMATE_SQL = f"""
SELECT station, month, count(DISTINCT obs_year)::BIGINT AS years, count(*)::BIGINT AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM ({WEATHER_MONTHS_SQL}) GROUP BY station, month
"""

WEATHER_OUTLIERS_SQL = f"""
WITH r AS ({WEATHER_MONTHS_SQL}),
q AS (SELECT station, month, quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3
      FROM r GROUP BY station, month)
SELECT file, line_no, station, month, temperature, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
FROM r JOIN q USING (station, month) WHERE temperature < low OR temperature > high
"""
