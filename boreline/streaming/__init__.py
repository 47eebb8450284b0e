"""Incrementally maintained tables fed by streams of trace files and phase versions."""
