"""Shared DuckDB CTE fragments for the reference SQL of the jobs.

The reference SQL restates each job declaratively over the raw tables, so tests
can compare a job's result with an independent engine. Fragments are joined into
one ``WITH`` clause by ``with_ctes``.
"""

# Readings with the instant parsed (offset honoured) and rows that do not parse dropped.
READINGS = """
readings AS (
  SELECT number, bike_stands, available_bike_stands, available_bikes, source_file,
         TRY_CAST(last_update AS TIMESTAMPTZ) AS last_update
  FROM daily_readings
),
parsed AS (SELECT * FROM readings WHERE last_update IS NOT NULL)"""

# Holiday dates of 1900-2200: fixed days plus Easter Monday, Ascension and Whit Monday,
# with Easter Sunday from the anonymous Gregorian computus.
HOLIDAYS = """
years AS (SELECT CAST(range AS INTEGER) AS y FROM range(1900, 2201)),
computus AS (
  SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years
),
computus2 AS (
  SELECT y, a, b, c, b // 4 AS d, b % 4 AS e, (b - (b + 8) // 25 + 1) // 3 AS g, c // 4 AS i, c % 4 AS k
  FROM computus
),
computus3 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h FROM computus2),
computus4 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM computus3),
easter AS (
  SELECT y, make_date(y, CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) // 31 AS INTEGER),
                      CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) % 31 + 1 AS INTEGER)) AS sunday
  FROM computus4
),
holidays AS (
  SELECT DISTINCT holiday_date FROM (
    SELECT make_date(y, md // 100, md % 100) AS holiday_date
    FROM years, (VALUES (101), (501), (508), (714), (815), (1101), (1111), (1225)) f(md)
    UNION ALL
    SELECT CAST(sunday + o AS DATE) FROM easter, (VALUES (1), (39), (50)) v(o)
  )
)"""

# Parsed readings with the Paris wall clock and calendar features.
LOCAL = """
local0 AS (SELECT *, timezone('Europe/Paris', last_update) AS local_time FROM parsed),
feat AS (
  SELECT l.*, CAST(local_time AS DATE) AS date, CAST(hour(local_time) AS INTEGER) AS hour,
         CAST(isodow(local_time) - 1 AS INTEGER) AS day_of_week, CAST(month(local_time) AS INTEGER) AS month,
         CAST(dayofyear(local_time) AS INTEGER) AS day_of_year,
         CAST(isodow(local_time) >= 6 AS INTEGER) AS weekend,
         CAST(h.holiday_date IS NOT NULL AS INTEGER) AS holiday
  FROM local0 l LEFT JOIN holidays h ON h.holiday_date = CAST(l.local_time AS DATE)
)"""

# Station snapshots with dates from file names and parsed positions; the newest snapshot.
SNAPSHOTS = r"""
snaphist AS (
  SELECT CASE WHEN regexp_matches(snapshot_file, '^\d{2}-\d{2}-\d{4}\.csv$')
              THEN CAST(try_strptime(snapshot_file, '%d-%m-%Y.csv') AS DATE) END AS snapshot_date,
         station_numbers, station_names, station_addresses,
         TRY_CAST(regexp_extract(trim(station_pos), '^\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)$', 1) AS DOUBLE) AS lon0,
         TRY_CAST(regexp_extract(trim(station_pos), '^\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)$', 2) AS DOUBLE) AS lat0,
         regexp_matches(trim(station_pos), '^\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)$') AS pos_ok,
         station_capacities, status
  FROM station_snapshots
),
snapshots_dated AS (
  SELECT snapshot_date, station_numbers, station_names, station_addresses,
         CASE WHEN pos_ok AND lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lon0 END AS lon,
         CASE WHEN pos_ok AND lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lat0 END AS lat,
         station_capacities, status
  FROM snaphist
),
latest AS (
  SELECT * FROM snapshots_dated
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots_dated)
)"""

# The training dataset (min_days = 150), codes and labelled rows (test_days = 42).
DATASET = """
days AS (SELECT number, count(DISTINCT date) AS days FROM feat GROUP BY number),
kept AS (SELECT number FROM days WHERE days >= 150),
names AS (SELECT station_numbers AS station, min(station_names) AS station_name FROM latest GROUP BY 1),
dataset AS (
  SELECT f.number AS station, n.station_name, f.date, f.hour, f.day_of_week, f.month, f.day_of_year,
         f.weekend, f.holiday, f.bike_stands AS capacity, f.available_bikes, f.available_bike_stands,
         f.last_update
  FROM feat f JOIN kept k ON k.number = f.number LEFT JOIN names n ON n.station = f.number
),
codes AS (
  SELECT station, CAST(row_number() OVER (ORDER BY station) - 1 AS INTEGER) AS station_code
  FROM (SELECT DISTINCT station FROM dataset)
),
labelled AS (
  SELECT d.station, c.station_code, d.station_name, d.date, d.hour, d.day_of_week, d.month, d.day_of_year,
         d.weekend, d.holiday, d.capacity, d.available_bikes, d.available_bike_stands, d.last_update,
         CAST(CASE WHEN d.available_bikes IS NULL THEN NULL WHEN d.available_bikes <= 1 THEN 1 ELSE 0 END
              AS INTEGER) AS available_bikes_shortage,
         CAST(CASE WHEN d.available_bike_stands IS NULL THEN NULL WHEN d.available_bike_stands <= 1 THEN 1
              ELSE 0 END AS INTEGER) AS available_bike_stands_shortage,
         CASE WHEN d.date <= (SELECT max(date) FROM dataset) - 42 THEN 'train' ELSE 'test' END AS split
  FROM dataset d JOIN codes c ON c.station = d.station
),
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * FROM labelled WHERE split = 'test')"""

# The catalogue: code, name and capacity of the latest dataset row, position from the newest snapshot.
CATALOGUE = """
geo AS (
  SELECT station_numbers AS station, station_names AS station_name, lon, lat FROM latest
  WHERE station_numbers IN (SELECT station FROM dataset)
),
lastrow AS (
  SELECT station, station_name, capacity FROM (
    SELECT station, station_name, capacity,
           row_number() OVER (PARTITION BY station ORDER BY last_update DESC, capacity DESC NULLS LAST) AS rn
    FROM dataset) WHERE rn = 1
),
geo1 AS (
  SELECT station, lon, lat FROM (
    SELECT station, lon, lat,
           row_number() OVER (PARTITION BY station ORDER BY lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM geo) WHERE rn = 1
),
catalogue AS (
  SELECT r.station, c.station_code, r.station_name, r.capacity, g.lon, g.lat
  FROM lastrow r JOIN codes c ON c.station = r.station LEFT JOIN geo1 g ON g.station = r.station
)"""

# Seasonal means fitted on train rows, per target, at the cell, station and global levels.
PROFILE = """
cellm AS (
  SELECT station, day_of_week, hour,
         avg(available_bikes) AS m_b, avg(available_bike_stands) AS m_s,
         avg(available_bikes_shortage) AS m_bs, avg(available_bike_stands_shortage) AS m_ss
  FROM train GROUP BY 1, 2, 3
),
stationm AS (
  SELECT station, avg(available_bikes) AS m_b, avg(available_bike_stands) AS m_s,
         avg(available_bikes_shortage) AS m_bs, avg(available_bike_stands_shortage) AS m_ss
  FROM train GROUP BY 1
),
globalm AS (
  SELECT avg(available_bikes) AS m_b, avg(available_bike_stands) AS m_s,
         avg(available_bikes_shortage) AS m_bs, avg(available_bike_stands_shortage) AS m_ss
  FROM train
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


BASE = with_ctes(READINGS, HOLIDAYS, LOCAL)
ARCHIVE = with_ctes(READINGS, HOLIDAYS, LOCAL, SNAPSHOTS, DATASET)
ARCHIVE_CATALOGUE = with_ctes(READINGS, HOLIDAYS, LOCAL, SNAPSHOTS, DATASET, CATALOGUE)
ARCHIVE_PROFILE = with_ctes(READINGS, HOLIDAYS, LOCAL, SNAPSHOTS, DATASET, PROFILE)
