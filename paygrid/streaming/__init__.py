"""Structured Streaming jobs over landed files.

Every job reads a file stream with ``trigger(availableNow=True)`` and a
checkpoint, and applies each micro-batch with ``foreachBatch`` in an
idempotent way (anti-joins on identities or page keys), so a replayed
micro-batch after a failure or restart changes nothing.
"""
