"""Readers and writers for input tables, CSV files, lake layers, topics and versioned tables."""
