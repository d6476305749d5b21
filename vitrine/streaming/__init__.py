"""Structured Streaming versions of the event filter and the running counts.

Sinks are written per micro-batch under the batch id, so a batch that is
re-run after a failure overwrites its own output: with the query's
checkpoint this delivers each input row exactly once.
"""
