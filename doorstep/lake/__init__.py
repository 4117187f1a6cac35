"""Batch pipeline from the source export to raw, cleansed and curated layers, with audits."""
