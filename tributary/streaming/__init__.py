"""Structured Streaming forms of the jobs.

Exact per-record output (running counts, as-of lookups) is produced in
``foreachBatch``: each micro-batch is processed with the same skew-safe batch
operators, its output is written to a folder named by the batch id (so a
replayed batch overwrites itself and the output is exactly-once), and the
per-key totals carried to the next batch are kept as a versioned table next to
the stream's checkpoint.
"""
