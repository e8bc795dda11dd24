"""Incremental jobs on Structured Streaming.

Exact distinct counts and row-number ranking cannot run as streaming
aggregations, so these jobs keep no streaming state: each micro-batch is
stored as received (one folder per batch id, rewritten if the batch is
replayed), and the partitions the batch touches are recomputed in full from
everything received so far and replaced with dynamic partition overwrite.
Late data needs no watermark, and replaying a batch changes nothing.
Progress (which files were processed) lives in the stream's checkpoint.
"""
