"""Structured Streaming jobs for the event lake.

Each job reads a file stream with a checkpoint, applies the same operators as the batch jobs,
and writes every micro-batch idempotently: outputs are keyed by the micro-batch id and
written with dynamic partition overwrite, or as a new snapshot built from the previous one,
so a replayed micro-batch rewrites exactly what it wrote before.
"""
