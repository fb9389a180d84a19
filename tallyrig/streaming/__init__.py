"""Incremental versions of the jobs with Structured Streaming.

Each job reads a landing folder into which Parquet files of one raw table keep arriving
(oldest file first), keeps its progress and state in a checkpoint folder, and can be
stopped and restarted at any time: a restarted job resumes after the last committed
micro-batch, so no row is lost or counted twice. Running aggregates are written as the
complete current table after every micro-batch; invalid rows go to an append-only
quarantine folder written by a second query on the same source.
"""
