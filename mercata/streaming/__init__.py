"""Structured Streaming jobs that keep results current as raw rows arrive.

Each job reads its raw table as a file stream and writes every micro-batch
with ``foreachBatch`` into a versioned table (see ``mercata.sources.store``).
A version is tagged with the epoch it contains, so an epoch replayed after a
stop is recognised and skipped: every row counts exactly once. The stream's
checkpoint and its table must live in a shared folder.
"""
