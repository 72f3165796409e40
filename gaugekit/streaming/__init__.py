"""Continuous versions of the jobs on Structured Streaming.

Each stream reads a landing folder with a declared schema, keeps its
progress in a checkpoint folder so a restart resumes where it stopped, and
writes through ``foreachBatch`` with idempotent merges, so a micro-batch
that is replayed after a failure changes nothing a second time.
"""
