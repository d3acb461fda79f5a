"""Structured Streaming jobs that keep silver current as raw files arrive.

Each job reads newly arrived files with a file stream source and applies
every micro-batch with ``foreachBatch``. A batch is merged with the winner
rule of the batch jobs (newest file wins), so the tables after all files
are processed equal the batch result whatever the batch boundaries or
arrival order. Progress lives in the query's checkpoint; a replayed batch
rewrites the same rows, so a restart neither loses nor doubles anything.
"""
