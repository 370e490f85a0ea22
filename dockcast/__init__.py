"""dockcast: bike-share station availability analytics and forecasting on Spark.

The package turns an archive of station readings, dated station lists and raw
feed pages into a training dataset, seasonal baselines, boosted-tree models and
hourly forecasts of bikes, free docks and shortage risk for every station.

Layout:
  sources/    table readers with declared schemas, feed-page decoding, paged connector
  functions/  column expressions: instants and local time, holidays, names, risk rules
  operators/  DataFrame -> DataFrame building blocks (coverage, stations, baseline, metrics, ...)
  plans/      the named jobs, each a function of (spark, data_dir) returning a DataFrame
  streaming/  Structured Streaming ingest of landed feed pages
"""

__version__ = "0.1.0"
