"""DataFrame transformations.

These are designed for skewed data, where one subject, site or group may account for a third of a
table. Rows are pre-aggregated before shuffling where possible, and row-level joins use
``joins.lookup_join``.
"""
