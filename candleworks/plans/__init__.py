"""Batch jobs that connect operators to their input and output tables. All are safe to rerun."""
