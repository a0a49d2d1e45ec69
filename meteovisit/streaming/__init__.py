"""Structured Streaming versions of the ingest and refresh jobs.

Progress lives in each query's checkpoint, so a stopped stream restarts
where it left off; sinks write per micro-batch id, so a batch replayed after
a failure overwrites its own output instead of adding to it.
"""
