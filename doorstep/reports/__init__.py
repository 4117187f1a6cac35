"""Dashboard reports and analyses.

Reports do not deduplicate fact rows, and they exclude facts with null or orphaned foreign keys to
the dimensions they need. Additive measures are pre-aggregated by surrogate key, so a high-volume
restaurant or city contributes a single row to the join.
"""
