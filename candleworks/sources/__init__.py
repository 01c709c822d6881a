"""Readers and writers for landed tables, the candle store, symbol lists and monthly archives."""
