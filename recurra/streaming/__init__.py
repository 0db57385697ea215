"""Structured Streaming jobs: API answers, single-expense requests and batch requests.

Every job reads its source with an explicit schema, processes micro-batches
with ``foreachBatch`` and writes each batch's outputs into folders named
after the batch id.  A replayed batch overwrites its own folders, and the
checkpoint records which batches are done, so stopping and restarting a job
neither loses nor repeats output rows.  No job keeps per-key state except
the request de-duplication, which is bounded by a watermark.
"""
