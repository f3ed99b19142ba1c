"""Runnable jobs: each takes a session and a data folder of Parquet tables and returns a DataFrame."""
