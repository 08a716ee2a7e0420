"""Structured Streaming jobs that incrementally update stored tables as files arrive.

None of the jobs sets a watermark, because a payout or journal line may arrive weeks late and must still be
processed. Results are therefore independent of arrival order and micro-batch boundaries.
"""
