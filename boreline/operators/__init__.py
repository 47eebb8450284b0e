"""The analyses as functions of DataFrames.

``cleaning`` (clean readings, quarantine, current phases), ``phases`` (phase
rows, catalog, windows, readings in windows), ``series`` (skew-safe ordered
operations: positions, previous rows, running totals, trailing means, lags,
as-of lookups), ``profiles`` (depth bins, profiles, cumulative time, ranking),
``footage`` (best and next day), ``bha`` (assembly report and checks),
``wells`` (identity and overlap checks), ``telemetry`` (time buckets, gaps,
rig states, stalls, quantiles), ``monotone`` (never-decreasing depth fit) and
``learning`` (Spark ML models).
"""
