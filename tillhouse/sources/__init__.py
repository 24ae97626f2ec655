"""Readers and writers for CSV files, lake tables, warehouses and scratch storage."""
