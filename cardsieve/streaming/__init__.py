"""Structured Streaming implementations of the rules and monitors.

Rows arrive out of order, so each is buffered in Spark's state store until the watermark passes its
window. The results then match the batch version of the same rule, regardless of micro-batch
boundaries or job restarts.
"""
