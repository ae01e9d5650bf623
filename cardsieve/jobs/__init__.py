"""Rerunnable jobs that take their inputs, outputs and settings as arguments and write results.

Streaming jobs start their queries in a ``StreamRun`` and return immediately; the run awaits them.
"""
