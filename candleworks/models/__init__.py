"""Models trained on minute candles. All randomness is seeded."""
