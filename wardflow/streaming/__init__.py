"""Structured Streaming jobs over the readings and ledger streams.

Every job reads its source with a declared schema, keeps its progress in a
checkpoint, and writes idempotently per micro-batch (a batch's output folder
is replaced when the batch is replayed), so a restart neither loses nor
repeats output.
"""
