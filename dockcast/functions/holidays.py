"""French public holidays as column expressions and as a calendar table.

A date is a holiday when it is one of the fixed days (1 January, 1 May, 8 May,
14 July, 15 August, 1 November, 11 November, 25 December) or Easter Monday,
Ascension Thursday or Whit Monday (Easter Sunday + 1, + 39 and + 50 days).
Easter Sunday itself is not a holiday. Easter follows the anonymous Gregorian
computus (Meeus/Jones/Butcher), written here as integer column arithmetic so
the holiday test runs inside generated code with no join and no year table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed-date holidays as (month, day): New Year, Labour Day, Victory in Europe Day,
# Bastille Day, Assumption, All Saints, Armistice, Christmas.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (5, 8), (7, 14), (8, 15), (11, 1), (11, 11), (12, 25))
# Movable holidays as days after Easter Sunday: Easter Monday, Ascension, Whit Monday.
EASTER_OFFSETS = (("easter_monday", 1), ("ascension", 39), ("whit_monday", 50))
FIXED_NAMES = ("new_year", "labour_day", "victory_day", "bastille_day",
               "assumption", "all_saints", "armistice", "christmas")


def _div(x: Column, n: int) -> Column:
    return F.floor(x / F.lit(n)).cast("int")


def _mod(x: Column, n: int) -> Column:
    return F.pmod(x, F.lit(n))


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of a year column, as a date."""
    y = year.cast("int")
    golden = _mod(y, 19)
    century = _div(y, 100)
    year_in_century = _mod(y, 100)
    leap_centuries = _div(century, 4)
    century_rest = _mod(century, 4)
    moon_fix = _div(century + 8, 25)
    moon_corr = _div(century - moon_fix + 1, 3)
    epact = _mod(golden * 19 + century - leap_centuries - moon_corr + 15, 30)
    quarter = _div(year_in_century, 4)
    quarter_rest = _mod(year_in_century, 4)
    weekday_fix = _mod(century_rest * 2 + quarter * 2 + 32 - epact - quarter_rest, 7)
    late_fix = _div(golden + epact * 11 + weekday_fix * 22, 451)
    total = epact + weekday_fix - late_fix * 7 + 114
    return F.make_date(y, _div(total, 31), _mod(total, 31) + 1)


def is_holiday(day: Column) -> Column:
    """True when the date is a public holiday; null for a null date."""
    month_day = F.month(day) * 100 + F.dayofmonth(day)
    fixed = month_day.isin([m * 100 + d for m, d in FIXED_HOLIDAYS])
    easter = easter_sunday(F.year(day))
    movable = F.lit(False)
    for _, offset in EASTER_OFFSETS:
        movable = movable | (day == F.date_add(easter, offset))
    return fixed | movable


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per distinct holiday date of the years, with the holiday names of that date."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return holiday_table(years)


def holiday_table(years: DataFrame) -> DataFrame:
    """Holidays of the years in a one-column ``year`` frame: (date, names, year).

    Two holidays can fall on one date (Ascension on 8 May in 1997, on 1 May in 2008);
    the calendar keeps such a date once, so joining it never duplicates rows.
    """
    easter = easter_sunday(F.col("year"))
    entries = [F.struct(F.make_date(F.col("year"), F.lit(m), F.lit(d)).alias("date"),
                        F.lit(name).alias("name"))
               for (m, d), name in zip(FIXED_HOLIDAYS, FIXED_NAMES)]
    entries += [F.struct(F.date_add(easter, offset).alias("date"), F.lit(name).alias("name"))
                for name, offset in EASTER_OFFSETS]
    exploded = years.select(F.inline(F.array(*entries)))
    return (exploded.groupBy("date")
            .agg(F.array_sort(F.collect_set("name")).alias("names"))
            .withColumn("year", F.year("date")))
