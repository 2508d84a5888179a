"""Structured Streaming jobs that keep database tables up to date.

None of the jobs uses a watermark, so late data is never dropped. Stored results are independent of
arrival order, batch sizes, batch replays and restarts.
"""
