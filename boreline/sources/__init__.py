"""Declared schemas, checked reads and sinks of the drilling source tables."""
