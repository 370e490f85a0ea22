"""Seasonal-mean baseline jobs: profile, holdout predictions, backtest, risk cuts, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.risk import risk_state
from dockcast.operators import forecast, metrics, requests, stations
from dockcast.operators.stats import exact_quantiles
from dockcast.plans.archive import Archive
from dockcast.plans.sqlparts import ARCHIVE_CATALOGUE, ARCHIVE_PROFILE, CATALOGUE, PROFILE
from dockcast.session import materialize

SHORTAGE_P = {"available_bikes_shortage": "pred__available_bikes_shortage",
              "available_bike_stands_shortage": "pred__available_bike_stands_shortage"}
CUT_NAMES = {"uncertain_threshold": settings.RISK_QUANTILES[0],
             "high_risk_threshold": settings.RISK_QUANTILES[1]}


def seasonal_profile(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                     test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Means of the four targets on train rows per cell, per station and globally."""
    return Archive(spark, data_dir, min_days=min_days, test_days=test_days).train_profile.long()


def _test_predictions(a: Archive) -> DataFrame:
    pred = a.train_profile.predict(a.test, with_levels=True)
    return pred.select(
        "station", "last_update", "date", "day_of_week", "hour", "capacity", "available_bikes",
        "available_bike_stands", "available_bikes_shortage", "available_bike_stands_shortage",
        F.col("pred__available_bikes").alias("pred_bikes"),
        F.col("pred__available_bike_stands").alias("pred_stands"),
        F.col("pred__available_bikes_shortage").alias("p_bike_shortage"),
        F.col("pred__available_bike_stands_shortage").alias("p_dock_shortage"),
        F.col("level__available_bikes").alias("bikes_level"))


def baseline_test_predictions(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                              test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Seasonal-mean predictions of the four targets for every holdout row."""
    return _test_predictions(Archive(spark, data_dir, min_days=min_days, test_days=test_days))


COUNT_SPECS = [("available_bikes", "available_bikes", "pred_bikes"),
               ("available_bike_stands", "available_bike_stands", "pred_stands")]
SHORTAGE_SPECS = [("available_bikes_shortage", "available_bikes_shortage", "p_bike_shortage"),
                  ("available_bike_stands_shortage", "available_bike_stands_shortage", "p_dock_shortage")]


def backtest_long(preds: DataFrame, count_specs=COUNT_SPECS, shortage_specs=SHORTAGE_SPECS) -> DataFrame:
    """(target, metric, value, rows) from predictions in the shape of the holdout predictions."""
    reg = metrics.regression_metrics(metrics.stack(preds, count_specs, {"capacity": "capacity"}), ["target"])
    reg_long = reg.select("target", "rows", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("mae", "rmse", "mae_pct")]
    )).alias("m")).select("target", "m.metric", "m.value", "rows")
    cls = metrics.probability_metrics(metrics.stack(preds, shortage_specs), ["target"])
    cls_long = cls.select("target", "rows", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("brier", "log_loss", "auc")]
    )).alias("m")).select("target", "m.metric", "m.value", "rows")
    return reg_long.unionByName(cls_long).select("target", "metric", "value", F.col("rows").cast("bigint"))


def backtest_seasonal_baseline(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                               test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Holdout MAE, RMSE, MAE % of capacity, Brier, log loss and AUC of the baseline."""
    a = Archive(spark, data_dir, min_days=min_days, test_days=test_days)
    return backtest_long(_test_predictions(a))


def _train_probabilities(a: Archive) -> DataFrame:
    """(target, p, y): the baseline's unclipped shortage probability for every labelled train row."""
    pred = a.train_profile.predict(a.train)
    specs = [(t, t, p) for t, p in SHORTAGE_P.items()]
    return metrics.stack(pred, specs).filter(F.col("y").isNotNull())


def _test_probabilities(a: Archive) -> DataFrame:
    pred = a.train_profile.predict(a.test)
    specs = [(t, t, p) for t, p in SHORTAGE_P.items()]
    return metrics.stack(pred, specs).filter(F.col("y").isNotNull())


def risk_cuts(a: Archive) -> DataFrame:
    """Percentiles of the probabilities of all train rows.

    Every labelled train row is predicted by its own cell, so each cell's mean counts as
    often as the cell has rows; the rows themselves aren't read again.
    """
    cells = a.train_profile.long().where((F.col("level") == "cell") & F.col("target").isin(*SHORTAGE_P))
    return exact_quantiles(cells, ["target"], "mean", CUT_NAMES, weight="rows")


def baseline_risk_thresholds(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                             test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Exact 70th and 90th percentiles of the baseline shortage probability on train rows."""
    return risk_cuts(Archive(spark, data_dir, min_days=min_days, test_days=test_days))


def approx_risk_thresholds(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                           test_days: int = settings.TEST_DAYS, accuracy: int = 10000) -> DataFrame:
    """Approximate 70th and 90th percentile risk cuts from a bounded-memory quantile sketch."""
    a = Archive(spark, data_dir, min_days=min_days, test_days=test_days)
    q = F.percentile_approx("p", list(CUT_NAMES.values()), accuracy)
    return (_train_probabilities(a).groupBy("target")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("rows"))
            .select("target", F.col("q")[0].alias("uncertain_threshold"),
                    F.col("q")[1].alias("high_risk_threshold"), F.col("rows").cast("bigint")))


def _calibration(probs: DataFrame, cuts: DataFrame, policy: str | None) -> DataFrame:
    # The cut table has one row per target: broadcasting it is always safe.
    joined = probs.join(F.broadcast(cuts.select("target", "uncertain_threshold", "high_risk_threshold")),
                        "target")
    state = risk_state(F.col("p"), F.col("uncertain_threshold"), F.col("high_risk_threshold"), closed="right")
    out = joined.withColumn("state", state).groupBy("target", "state").agg(
        F.avg("y").alias("rate"), F.count(F.lit(1)).alias("rows"))
    if policy is not None:
        out = out.select(F.lit(policy).alias("policy"), "*")
    return out


def fixed_cuts(spark: SparkSession) -> DataFrame:
    lo, hi = settings.FIXED_CUTS
    return spark.createDataFrame([(t, lo, hi) for t in settings.SHORTAGE_TARGETS],
                                 "target string, uncertain_threshold double, high_risk_threshold double")


def baseline_risk_calibration(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                              test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Observed shortage rate and rows per right-closed risk state on holdout rows."""
    a = Archive(spark, data_dir, min_days=min_days, test_days=test_days)
    return _calibration(_test_probabilities(a), risk_cuts(a), None)


def fixed_vs_percentile_cuts(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                             test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Calibration under the percentile cuts and under fixed 0.33 / 0.66 cuts."""
    a = Archive(spark, data_dir, min_days=min_days, test_days=test_days)
    probs = _test_probabilities(a)
    return (_calibration(probs, risk_cuts(a), "percentile")
            .unionByName(_calibration(probs, fixed_cuts(spark), "fixed")))


def hindsight_baseline_mae(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                           test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Noise floor: error of the cell mean fitted on the holdout rows themselves."""
    a = Archive(spark, data_dir, min_days=min_days, test_days=test_days)
    long = metrics.stack(a.test, [(t, t, t) for t in settings.COUNT_TARGETS],
                         {"station": "station", "day_of_week": "day_of_week", "hour": "hour"})
    long = long.filter(F.col("y").isNotNull())
    cells = long.groupBy("target", "station", "day_of_week", "hour").agg(
        (F.sum(F.col("y")) / F.count(F.lit(1))).alias("cell_mean"))
    joined = long.join(cells, ["target", "station", "day_of_week", "hour"]).withColumn("p", F.col("cell_mean"))
    err = F.col("y") - F.col("p")
    return joined.groupBy("target").agg(
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.lit(1)).alias("rows"))


def _default_dates(dates):
    return dates if dates is not None else (settings.DEFAULT_FORECAST_START, settings.DEFAULT_FORECAST_END)


def forecast_grid(spark: SparkSession, data_dir: str, dates=None,
                  min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Every catalogue station x requested date x hour 0..23 with calendar features."""
    a = Archive(spark, data_dir, min_days=min_days)
    g = forecast.grid(a.catalogue, forecast.dates_frame(spark, _default_dates(dates)))
    return g.select("station", "station_code", "date", "hour", "day_of_week", "weekend", "holiday", "capacity")


def _cut_columns(cuts: DataFrame) -> DataFrame:
    """One row holding both targets' cuts side by side."""
    b, d = settings.SHORTAGE_TARGETS
    return cuts.agg(
        F.max(F.when(F.col("target") == b, F.col("uncertain_threshold"))).alias("bike_lo"),
        F.max(F.when(F.col("target") == b, F.col("high_risk_threshold"))).alias("bike_hi"),
        F.max(F.when(F.col("target") == d, F.col("uncertain_threshold"))).alias("dock_lo"),
        F.max(F.when(F.col("target") == d, F.col("high_risk_threshold"))).alias("dock_hi"))


def _seasonal_forecast(a: Archive, rows: DataFrame) -> DataFrame:
    """Seasonal-mean forecast of grid-shaped rows, with states from the baseline's cuts."""
    pred = a.full_profile.predict(rows)
    # One row of four cuts: broadcasting it is always safe.
    pred = pred.crossJoin(F.broadcast(_cut_columns(risk_cuts(a))))
    return forecast.shape(
        pred, F.col("pred__available_bikes"), F.col("pred__available_bike_stands"),
        F.col("pred__available_bikes_shortage"), F.col("pred__available_bike_stands_shortage"),
        (F.col("bike_lo"), F.col("bike_hi")), (F.col("dock_lo"), F.col("dock_hi")), round_values=False)


def with_states(a: Archive, rows: DataFrame) -> DataFrame:
    """Forecasts with the risk states that the baseline's cuts give their probabilities."""
    # One row of four cuts: broadcasting it is always safe.
    cut = rows.crossJoin(F.broadcast(_cut_columns(risk_cuts(a))))
    states = {f"{name}_shortage_state": risk_state(F.col(f"{name}_shortage_probability"), F.col(f"{name}_lo"), F.col(f"{name}_hi"), closed="left")
              for name in ("bike", "dock")}
    return cut.withColumns(states).select(*forecast.FORECAST_COLUMNS)


def seasonal_days(a: Archive, days: DataFrame) -> DataFrame:
    """Seasonal-mean forecast of every catalogue station and hour of the dates in ``days``."""
    return _seasonal_forecast(a, forecast.grid(a.catalogue, days)).select(*forecast.FORECAST_COLUMNS)


def seasonal_day_forecast(spark: SparkSession, data_dir: str, date: str = settings.DEFAULT_FORECAST_DAY,
                          min_days: int = settings.MIN_DAYS, test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Seasonal-mean forecast of every catalogue station and hour of a date."""
    a = Archive(spark, data_dir, min_days=min_days, test_days=test_days)
    return seasonal_days(a, forecast.dates_frame(spark, [date]))


def resolve_forecast_requests(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Validate every request and resolve its station, with a status instead of an error."""
    a = Archive(spark, data_dir, min_days=min_days)
    return requests.resolve(a.requests, a.catalogue)


def request_rows(resolved: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split resolved requests into grid rows to score (ok) and rows answered by status only."""
    ok = resolved.filter(F.col("status") == requests.OK)
    hours = F.when(F.col("hour").isNull(), F.sequence(F.lit(0), F.lit(23))).otherwise(F.array("hour"))
    codes = catalogue.select("station", "station_code")
    to_score = (ok.drop("candidates").withColumn("hour", F.explode(hours)).join(codes, "station")
                .withColumns(forecast.day_columns("date")))
    others = resolved.filter(F.col("status") != requests.OK)
    return to_score, others


def answer_columns(scored: DataFrame, others: DataFrame) -> DataFrame:
    cols = ["request_id", "status", "station", "station_name", "capacity", "date", "hour",
            *forecast.FORECAST_COLUMNS[5:]]
    rest = others.select("request_id", "status", "station", "station_name", "capacity", "date", "hour",
                         *[F.lit(None).cast("string" if c.endswith("state") else "double").alias(c)
                           for c in forecast.FORECAST_COLUMNS[5:]])
    return scored.select(*cols).unionByName(rest)


def baseline_request_answers(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS,
                             test_days: int = settings.TEST_DAYS) -> DataFrame:
    """Each request answered with the seasonal-mean forecast: its hour, or all 24."""
    a = Archive(spark, data_dir, min_days=min_days, test_days=test_days)
    resolved = requests.resolve(a.requests, a.catalogue)
    to_score, others = request_rows(resolved, a.catalogue)
    return answer_columns(_seasonal_forecast(a, to_score), others)


def station_search(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Catalogue stations whose label contains each search term, ignoring case."""
    a = Archive(spark, data_dir, min_days=min_days)
    return requests.search(a.terms, a.catalogue)


def station_listing(spark: SparkSession, data_dir: str, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """The catalogue in French alphabetical order of name."""
    return stations.listing(Archive(spark, data_dir, min_days=min_days).catalogue)


def recalibrate(rows: DataFrame, days: int = settings.TEST_DAYS) -> DataFrame:
    """Risk cuts for each window of ``days`` through the history, fresh ones against those one window old.

    ``rows`` have station, date, day_of_week, hour and the shortage labels. The readings are added up
    once, by window and by station, weekday and hour. All that a window learns from, the sums of older
    windows, comes from there.
    """
    newest = rows.agg(F.max("date").alias("newest"))
    labels = F.array(*(F.struct(F.lit(t).alias("target"), F.col(t).cast("bigint").alias("y")) for t in settings.SHORTAGE_TARGETS))
    # One row: broadcasting it is always safe.
    window = F.floor(F.datediff("newest", "date") / days).cast("int")
    cell = ["target", "station", "day_of_week", "hour"]
    sums = [F.sum("y").alias("y"), F.sum("n").alias("n")]
    cells = materialize(rows.crossJoin(F.broadcast(newest)).select("station", "day_of_week", "hour", "newest", window.alias("window"), F.explode(labels).alias("e"))
                        .filter("e.y is not null").groupBy("newest", "window", "e.target", "station", "day_of_week", "hour")
                        .agg(F.sum("e.y").alias("y"), F.count("*").alias("n")))
    learned = materialize(cells.filter("window > 0").withColumn("window", F.explode(F.sequence(F.lit(0), F.col("window") - 1)))
                          .groupBy("window", *cell).agg(*sums).withColumn("p", F.col("y") / F.col("n")))
    cuts = exact_quantiles(learned, ["window", "target"], "p", CUT_NAMES, weight="n").drop("rows")
    cuts = materialize(cuts)
    policies = cuts.withColumn("policy", F.lit("fresh")).unionByName(
        cuts.withColumns({"window": F.col("window") - 1, "policy": F.lit("stale")}).filter("window >= 0"))

    def level(name: str, *keys: str) -> DataFrame:
        return learned.groupBy("window", *keys).agg(*sums).select("window", *keys, (F.col("y") / F.col("n")).alias(name))

    scored = (cells.join(learned.select("window", *cell, "p"), ["window", *cell], "left")
              .join(level("station_p", "target", "station"), ["window", "target", "station"], "left")
              .join(F.broadcast(level("all_p", "target")), ["window", "target"])
              .withColumn("p", F.coalesce("p", "station_p", "all_p")))
    # The cuts have two rows for each window and target: broadcasting them is always safe.
    state = risk_state(F.col("p"), F.col("uncertain_threshold"), F.col("high_risk_threshold"), closed="right")
    return (scored.join(F.broadcast(policies), ["window", "target"]).withColumn("state", state)
            .withColumn("window_start", F.date_sub("newest", (F.col("window") + 1) * days - 1))
            .groupBy("window_start", "target", "policy", "state", *CUT_NAMES).agg(*sums)
            .select("window_start", "target", "policy", "state", *CUT_NAMES, (F.col("y") / F.col("n")).alias("rate"), F.col("n").alias("rows")))


def recalibrate_risk_cuts(spark: SparkSession, data_dir: str, days: int = settings.TEST_DAYS, min_days: int = settings.MIN_DAYS) -> DataFrame:
    """Observed shortage rate per risk state and window, with cuts taken afresh and with those of the window before."""
    return recalibrate(Archive(spark, data_dir, min_days=min_days).labelled, days)


# Reference SQL (DuckDB, views named after the input tables) for the jobs above.
SEASONAL_PROFILE_SQL = ARCHIVE_PROFILE + """,
t AS (
  SELECT station, day_of_week, hour, 'available_bikes' AS target, CAST(available_bikes AS DOUBLE) AS y FROM train
  UNION ALL SELECT station, day_of_week, hour, 'available_bike_stands', available_bike_stands FROM train
  UNION ALL SELECT station, day_of_week, hour, 'available_bikes_shortage', available_bikes_shortage FROM train
  UNION ALL SELECT station, day_of_week, hour, 'available_bike_stands_shortage', available_bike_stands_shortage
  FROM train
)
SELECT target, 'cell' AS level, station, day_of_week, hour, avg(y) AS mean, count(y) AS rows
FROM t WHERE y IS NOT NULL GROUP BY target, station, day_of_week, hour
UNION ALL
SELECT target, 'station', station, NULL, NULL, avg(y), count(y) FROM t WHERE y IS NOT NULL GROUP BY target, station
UNION ALL
SELECT target, 'global', NULL, NULL, NULL, avg(y), count(y) FROM t WHERE y IS NOT NULL GROUP BY target"""

_PREDICTIONS = """,
preds AS (
  SELECT t.station, t.last_update, t.date, t.day_of_week, t.hour, t.capacity, t.available_bikes,
         t.available_bike_stands, t.available_bikes_shortage, t.available_bike_stands_shortage,
         coalesce(c.m_b, s.m_b, g.m_b) AS pred_bikes, coalesce(c.m_s, s.m_s, g.m_s) AS pred_stands,
         coalesce(c.m_bs, s.m_bs, g.m_bs) AS p_bike_shortage, coalesce(c.m_ss, s.m_ss, g.m_ss) AS p_dock_shortage,
         CASE WHEN c.m_b IS NOT NULL THEN 'cell' WHEN s.m_b IS NOT NULL THEN 'station'
              WHEN g.m_b IS NOT NULL THEN 'global' END AS bikes_level
  FROM test t LEFT JOIN cellm c ON c.station = t.station AND c.day_of_week = t.day_of_week AND c.hour = t.hour
  LEFT JOIN stationm s ON s.station = t.station CROSS JOIN globalm g
)"""

BASELINE_TEST_PREDICTIONS_SQL = ARCHIVE_PROFILE + _PREDICTIONS + """
SELECT * FROM preds"""

BACKTEST_SEASONAL_BASELINE_SQL = ARCHIVE_PROFILE + _PREDICTIONS + """,
reg AS (
  SELECT 'available_bikes' AS target, CAST(available_bikes AS DOUBLE) AS y, pred_bikes AS p, capacity FROM preds
  UNION ALL SELECT 'available_bike_stands', available_bike_stands, pred_stands, capacity FROM preds
),
rm AS (
  SELECT target, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse, avg(capacity) AS cap,
         count(*) AS rows
  FROM reg WHERE y IS NOT NULL GROUP BY target
),
cls AS (
  SELECT 'available_bikes_shortage' AS target, CAST(available_bikes_shortage AS DOUBLE) AS y,
         least(greatest(p_bike_shortage, 0.001), 0.999) AS p FROM preds
  UNION ALL SELECT 'available_bike_stands_shortage', available_bike_stands_shortage,
         least(greatest(p_dock_shortage, 0.001), 0.999) FROM preds
),
cm AS (
  SELECT target, avg((p - y) * (p - y)) AS brier, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss,
         count(*) AS rows
  FROM cls WHERE y IS NOT NULL GROUP BY target
),
sc AS (SELECT target, p, sum(y) AS pos, sum(1 - y) AS neg FROM cls WHERE y IS NOT NULL GROUP BY target, p),
sr AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY target ORDER BY p
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc),
auc AS (SELECT target, CASE WHEN sum(pos) * sum(neg) > 0
                            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
        FROM sr GROUP BY target)
SELECT target, 'mae' AS metric, mae AS value, rows FROM rm
UNION ALL SELECT target, 'rmse', rmse, rows FROM rm
UNION ALL SELECT target, 'mae_pct', CASE WHEN cap <> 0 THEN 100 * mae / cap END, rows FROM rm
UNION ALL SELECT target, 'brier', brier, rows FROM cm
UNION ALL SELECT target, 'log_loss', log_loss, rows FROM cm
UNION ALL SELECT cm.target, 'auc', auc.auc, rows FROM cm JOIN auc ON auc.target = cm.target"""

_TRAIN_P = """,
trainp AS (
  SELECT 'available_bikes_shortage' AS target, coalesce(c.m_bs, s.m_bs, g.m_bs) AS p,
         t.available_bikes_shortage AS y
  FROM train t LEFT JOIN cellm c ON c.station = t.station AND c.day_of_week = t.day_of_week AND c.hour = t.hour
  LEFT JOIN stationm s ON s.station = t.station CROSS JOIN globalm g WHERE t.available_bikes_shortage IS NOT NULL
  UNION ALL
  SELECT 'available_bike_stands_shortage', coalesce(c.m_ss, s.m_ss, g.m_ss), t.available_bike_stands_shortage
  FROM train t LEFT JOIN cellm c ON c.station = t.station AND c.day_of_week = t.day_of_week AND c.hour = t.hour
  LEFT JOIN stationm s ON s.station = t.station CROSS JOIN globalm g
  WHERE t.available_bike_stands_shortage IS NOT NULL
),
cuts AS (
  SELECT target, quantile_cont(p, 0.7) AS uncertain_threshold, quantile_cont(p, 0.9) AS high_risk_threshold,
         count(*) AS rows
  FROM trainp GROUP BY target
)"""

BASELINE_RISK_THRESHOLDS_SQL = ARCHIVE_PROFILE + _TRAIN_P + """
SELECT * FROM cuts"""

_TEST_P = """,
testp AS (
  SELECT 'available_bikes_shortage' AS target, p_bike_shortage AS p, CAST(available_bikes_shortage AS DOUBLE) AS y
  FROM preds WHERE available_bikes_shortage IS NOT NULL
  UNION ALL
  SELECT 'available_bike_stands_shortage', p_dock_shortage, available_bike_stands_shortage
  FROM preds WHERE available_bike_stands_shortage IS NOT NULL
),
pcts AS (
  SELECT 'percentile' AS policy, target, uncertain_threshold AS lo, high_risk_threshold AS hi FROM cuts
  UNION ALL SELECT 'fixed', 'available_bikes_shortage', 0.33, 0.66
  UNION ALL SELECT 'fixed', 'available_bike_stands_shortage', 0.33, 0.66
),
states AS (
  SELECT c.policy, t.target, CASE WHEN t.p <= c.lo THEN 'safe' WHEN t.p <= c.hi THEN 'uncertain'
                                  ELSE 'high_risk' END AS state, t.y
  FROM testp t JOIN pcts c ON c.target = t.target
)"""

BASELINE_RISK_CALIBRATION_SQL = ARCHIVE_PROFILE + _PREDICTIONS + _TRAIN_P + _TEST_P + """
SELECT target, state, avg(y) AS rate, count(*) AS rows FROM states WHERE policy = 'percentile'
GROUP BY target, state"""

FIXED_VS_PERCENTILE_CUTS_SQL = ARCHIVE_PROFILE + _PREDICTIONS + _TRAIN_P + _TEST_P + """
SELECT policy, target, state, avg(y) AS rate, count(*) AS rows FROM states GROUP BY policy, target, state"""

HINDSIGHT_BASELINE_MAE_SQL = ARCHIVE_PROFILE + """,
t AS (
  SELECT 'available_bikes' AS target, station, day_of_week, hour, CAST(available_bikes AS DOUBLE) AS y FROM test
  UNION ALL SELECT 'available_bike_stands', station, day_of_week, hour, available_bike_stands FROM test
),
m AS (SELECT *, avg(y) OVER (PARTITION BY target, station, day_of_week, hour) AS p FROM t WHERE y IS NOT NULL)
SELECT target, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse, count(*) AS rows
FROM m GROUP BY target"""

_GRID = """,
fdays AS (SELECT CAST(unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS DATE) AS date),
grid AS (
  SELECT c.station, c.station_code, c.station_name, d.date, CAST(h.hour AS INTEGER) AS hour,
         CAST(isodow(d.date) - 1 AS INTEGER) AS day_of_week, CAST(isodow(d.date) >= 6 AS INTEGER) AS weekend,
         CAST(d.date IN (SELECT holiday_date FROM holidays) AS INTEGER) AS holiday, c.capacity
  FROM catalogue c CROSS JOIN fdays d CROSS JOIN (SELECT unnest(range(0, 24)) AS hour) h
)"""

FORECAST_GRID_SQL = ARCHIVE_CATALOGUE + _GRID.format(start="2025-10-01", end="2025-10-31") + """
SELECT station, station_code, date, hour, day_of_week, weekend, holiday, capacity FROM grid"""

_FULL_PROFILE = """,
cellf AS (
  SELECT station, day_of_week, hour, avg(available_bikes) AS m_b, avg(available_bike_stands) AS m_s,
         avg(available_bikes_shortage) AS m_bs, avg(available_bike_stands_shortage) AS m_ss
  FROM labelled GROUP BY 1, 2, 3
),
stationf AS (
  SELECT station, avg(available_bikes) AS m_b, avg(available_bike_stands) AS m_s,
         avg(available_bikes_shortage) AS m_bs, avg(available_bike_stands_shortage) AS m_ss
  FROM labelled GROUP BY 1
),
globalf AS (
  SELECT avg(available_bikes) AS m_b, avg(available_bike_stands) AS m_s,
         avg(available_bikes_shortage) AS m_bs, avg(available_bike_stands_shortage) AS m_ss FROM labelled
),
fc AS (
  SELECT g.*, coalesce(c.m_b, s.m_b, f.m_b) AS b, coalesce(c.m_s, s.m_s, f.m_s) AS st,
         coalesce(c.m_bs, s.m_bs, f.m_bs) AS pb, coalesce(c.m_ss, s.m_ss, f.m_ss) AS pd
  FROM grid g LEFT JOIN cellf c ON c.station = g.station AND c.day_of_week = g.day_of_week AND c.hour = g.hour
  LEFT JOIN stationf s ON s.station = g.station CROSS JOIN globalf f
),
bc AS (SELECT uncertain_threshold AS lo, high_risk_threshold AS hi FROM cuts WHERE target = 'available_bikes_shortage'),
dc AS (SELECT uncertain_threshold AS lo, high_risk_threshold AS hi FROM cuts
       WHERE target = 'available_bike_stands_shortage')
"""

SEASONAL_DAY_FORECAST_SQL = (
    ARCHIVE_PROFILE.rstrip("\n") + "," + CATALOGUE.strip("\n") + _TRAIN_P
    + _GRID.format(start="2025-10-15", end="2025-10-15") + _FULL_PROFILE + """
SELECT station, station_name, capacity, date, hour,
       CASE WHEN b IS NULL THEN NULL WHEN capacity IS NULL THEN greatest(b, 0)
            ELSE least(greatest(b, 0), capacity) END AS predicted_available_bikes,
       CASE WHEN st IS NULL THEN NULL WHEN capacity IS NULL THEN greatest(st, 0)
            ELSE least(greatest(st, 0), capacity) END AS predicted_available_bike_stands,
       pb AS bike_shortage_probability,
       CASE WHEN pb IS NULL THEN NULL WHEN pb >= bc.hi THEN 'high_risk' WHEN pb >= bc.lo THEN 'uncertain'
            ELSE 'safe' END AS bike_shortage_state,
       pd AS dock_shortage_probability,
       CASE WHEN pd IS NULL THEN NULL WHEN pd >= dc.hi THEN 'high_risk' WHEN pd >= dc.lo THEN 'uncertain'
            ELSE 'safe' END AS dock_shortage_state
FROM fc CROSS JOIN bc CROSS JOIN dc""")

STATION_SEARCH_SQL = ARCHIVE_CATALOGUE + """
SELECT t.term_id, c.station, coalesce(c.station_name, 'null') || ' (#' || CAST(c.station AS VARCHAR) || ')' AS label
FROM search_terms t JOIN catalogue c
  ON contains(lower(coalesce(c.station_name, 'null') || ' (#' || CAST(c.station AS VARCHAR) || ')'), lower(t.term))"""


def day_forecast_documents(spark: SparkSession, data_dir: str, date: str = settings.DEFAULT_FORECAST_DAY,
                           min_days: int = settings.MIN_DAYS, test_days: int = settings.TEST_DAYS) -> DataFrame:
    """The seasonal day forecast served as one document per station and date.

    Counts are rounded to 1 decimal and probabilities to 3 (states use the unrounded
    values); the 24 hourly entries are nested in hour order, and ``document`` is the
    JSON text of the whole answer.
    """
    day = seasonal_day_forecast(spark, data_dir, date, min_days, test_days)
    rounded = day.withColumns({
        "predicted_available_bikes": F.round("predicted_available_bikes", 1),
        "predicted_available_bike_stands": F.round("predicted_available_bike_stands", 1),
        "bike_shortage_probability": F.round("bike_shortage_probability", 3),
        "dock_shortage_probability": F.round("dock_shortage_probability", 3)})
    nested = forecast.nest_day(rounded)
    return nested.withColumn("document", F.to_json(F.struct("station", "station_name", "capacity", "date",
                                                            "predictions"), {"ignoreNullFields": "false"}))
