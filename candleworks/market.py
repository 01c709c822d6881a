"""Constants for the candle API. Times and durations are in seconds."""

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Candle intervals supported by the API.
GRANULARITIES = (60, 300, 900, 3600, 21600, 86400)

# Maximum number of candles returned per request.
PAGE_SIZE = 300

# Maximum requests per second, shared across all collectors.
RATE_LIMIT = 7

# Default start date for download requests that do not specify one.
HISTORY_START = "2012-01-01"
