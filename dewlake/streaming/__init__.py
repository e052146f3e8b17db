"""Streaming jobs that keep tables up to date, even with out-of-order or arbitrarily late input.

Each job takes a streaming DataFrame and a warehouse and returns a configured `DataStreamWriter`; `runner.start` keeps
it running and `runner.run_available_now` processes the available input. Progress is checkpointed in the warehouse, and
a retried micro-batch overwrites its own output, so a job can stop at any point without losing or duplicating rows.

No job sets a watermark: a review can arrive years after its date, and a watermark would drop it.
"""
