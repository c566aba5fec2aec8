"""Structured Streaming jobs: incremental file landing and keyed upserts.

Both jobs use ``foreachBatch`` with writes keyed by the micro-batch id, so a
micro-batch replayed after a failure overwrites exactly its own output and
a restart from the checkpoint applies nothing twice.  Event-time watermarks
are not used: a late row is never dropped, it is merged by its own audit
time.
"""
