"""Streaming jobs that keep tables up to date as files arrive.

Rows can arrive months late and out of order, and none may be dropped, so no job uses a watermark.
However the input is batched, the final tables match those of a single batch run over all rows.
"""
