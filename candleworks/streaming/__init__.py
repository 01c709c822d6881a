"""Structured Streaming jobs over the landing directories where a collector writes Parquet files.

History is backfilled one symbol at a time and trades can arrive days late, so no watermark is
used: watermarks are global and would silently drop those rows. Results are independent of batch
boundaries, duplicates and restarts. Only the ingest ledger and the price changes depend on arrival
order, because they record a sequence of events.
"""
