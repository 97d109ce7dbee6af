"""Readers and writers for input tables, the raw archive, station CSV files and storage layers."""
