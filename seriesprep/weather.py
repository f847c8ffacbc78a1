"""Weather station constants: measurement columns, series definitions and shared thresholds."""

from seriesprep.series import Series

# Measurement columns, grouped by source.
REPORT_MEASUREMENTS = ("t", "po", "p", "u", "ff10")
DAILY_MEASUREMENTS = ("tavg", "tmin", "tmax", "prcp", "wspd")
SPARSE_MEASUREMENTS = ("wdir", "wpgt", "snow")

SUMMARY_MEASUREMENTS = DAILY_MEASUREMENTS + SPARSE_MEASUREMENTS
CORE_MEASUREMENTS = REPORT_MEASUREMENTS + DAILY_MEASUREMENTS
MEASUREMENTS = CORE_MEASUREMENTS + SPARSE_MEASUREMENTS

# Model inputs: the predictors (temperature, humidity, pressure, wind speed) and target (rainfall).
PREDICTORS = ("t", "u", "p", "ff10")
RAIN = "prcp"
KEY_FEATURES = (*PREDICTORS, RAIN)

# Heavy rain is the signal to be forecast, so rainfall outliers are flagged but never replaced.
REPAIRED_MEASUREMENTS = tuple(name for name in CORE_MEASUREMENTS if name != RAIN)

# Load and prune thresholds. A column is sparse if strictly more than this percentage is missing.
LOAD_SPARSE_PERCENT = 40
PRUNE_SPARSE_PERCENT = 30

# Sizes in rows: the rolling windows, the window for recent rain counts, and a model input sequence.
ROLLING_WINDOW_SIZES = (3, 7, 14)
RECENT_ROWS = 7
SEQUENCE_LENGTH = 14

STATION = "station_id"
ARCHIVE_SERIES = Series((STATION,), "obs_time", ("obs_id",))
LIVE_SERIES = Series((STATION,), "obs_time", ("message_id",))
