"""Declared schemas of every input table; no job infers a schema."""

from pyspark.sql import types as T

DAILY_READINGS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("bike_stands", T.IntegerType()),
    T.StructField("available_bike_stands", T.IntegerType()),
    T.StructField("available_bikes", T.IntegerType()),
    T.StructField("last_update", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

STATION_SNAPSHOTS = T.StructType([
    T.StructField("station_numbers", T.LongType()),
    T.StructField("station_names", T.StringType()),
    T.StructField("station_addresses", T.StringType()),
    T.StructField("station_pos", T.StringType()),
    T.StructField("station_capacities", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("snapshot_file", T.StringType()),
])

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_HOURLY = T.StructType([
    T.StructField("hour_utc", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.IntegerType()),
])

SEARCH_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("term", T.StringType()),
])

TABLES = {
    "daily_readings": DAILY_READINGS,
    "station_snapshots": STATION_SNAPSHOTS,
    "feed_pages": FEED_PAGES,
    "weather_hourly": WEATHER_HOURLY,
    "forecast_requests": FORECAST_REQUESTS,
    "search_terms": SEARCH_TERMS,
}

# One record of the station feed, as sent.
FEED_RECORD = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("position", T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ])),
    T.StructField("status", T.StringType()),
    T.StructField("bike_stands", T.IntegerType()),
    T.StructField("available_bike_stands", T.IntegerType()),
    T.StructField("available_bikes", T.IntegerType()),
    T.StructField("last_update", T.StringType()),
])

# A page of the station feed: the total number of stations and one page of records.
FEED_BODY = T.StructType([
    T.StructField("total_count", T.IntegerType()),
    T.StructField("results", T.ArrayType(FEED_RECORD)),
])

# The five fields of a reading, which together identify it exactly.
READING_KEY = ("number", "bike_stands", "available_bike_stands", "available_bikes", "last_update")
