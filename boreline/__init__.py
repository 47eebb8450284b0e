"""Drilling analytics on Spark.

Matches rig-sensor wells to job phases, turns one-second rig telemetry into
smoothed depth profiles with cumulative drilling time, finds each well's best
24 hours of footage, and joins relational assembly runs to nested performance
documents.  Every analysis is a DataFrame transformation that works on all
wells at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
