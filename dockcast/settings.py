"""Defaults shared by the jobs; every job takes them as overridable parameters."""

# Local clock used for calendar features.
ZONE = "Europe/Paris"
# A station is kept for training when it has readings on at least this many local days.
MIN_DAYS = 150
# Stations with at least this many local days count as "usable" in the coverage profile.
USABLE_DAYS = 200
# Length of the holdout at the end of the history, in local days.
TEST_DAYS = 42
# A count at or below this value is a shortage.
SHORTAGE_THRESHOLD = 1
# Quantiles of training probabilities used as the "uncertain" and "high risk" cuts.
RISK_QUANTILES = (0.70, 0.90)
# Fixed cuts compared against the percentile cuts.
FIXED_CUTS = (0.33, 0.66)
# Probabilities are clipped to this range before log loss, Brier score and AUC.
PROBABILITY_CLIP = (0.001, 0.999)
# Page size of the station feed.
FEED_PAGE_SIZE = 100

# The two count targets and their shortage labels.
COUNT_TARGETS = ("available_bikes", "available_bike_stands")
SHORTAGE_TARGETS = ("available_bikes_shortage", "available_bike_stands_shortage")
ALL_TARGETS = COUNT_TARGETS + SHORTAGE_TARGETS

# Model features; month and day_of_year are kept in the dataset but not used by default.
FEATURES = ("station_code", "hour", "day_of_week", "weekend", "holiday", "capacity")

# Boosted-tree settings: 300 rounds, learning rate 0.08, trees of up to 256 leaves, seed 42.
TREE_ITERATIONS = 300
TREE_STEP_SIZE = 0.08
TREE_MAX_DEPTH = 8
TREE_SEED = 42
# Readings that a leaf holds at least.
TREE_MIN_LEAF_ROWS = 20

# Forecast dates used when none are given.
DEFAULT_FORECAST_START = "2025-10-01"
DEFAULT_FORECAST_END = "2025-10-31"
DEFAULT_FORECAST_DAY = "2025-10-15"
