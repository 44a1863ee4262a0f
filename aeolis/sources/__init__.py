"""Inputs and outputs: feed tables, landed CSV files, Parquet tables, month ranges."""
