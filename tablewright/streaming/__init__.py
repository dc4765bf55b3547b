"""Streaming loads of the raw feed.

The feed is read with ``readStream``. ``foreachBatch`` reduces every micro-batch
to the rows that can still win, and the load runs over those reduced rows.
Outputs are written per batch id, so a replayed batch overwrites its own
earlier attempt; the stream's checkpoint records progress for a restart.
"""
