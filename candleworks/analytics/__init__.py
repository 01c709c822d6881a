"""Market statistics over ``minutes``, the output of ``operators.candles.get_minute_candles``.

Minute rows are processed in time blocks. Windows partitioned only by symbol are limited to hourly
or daily aggregates, which have at most 8,784 rows per symbol per year regardless of trading volume.
"""
