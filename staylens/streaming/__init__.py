"""Structured Streaming versions of the jobs.

Streams read files landing in a folder. Where Spark's own stateful operators
fit (a complete-mode aggregation, deduplication) they hold the state; where
each micro-batch must run a batch job (validating whole extract files,
merging change state into tables) ``foreachBatch`` writes outputs keyed by the
batch id, so a batch replayed after a stop overwrites its own output and
nothing is applied twice.
"""
