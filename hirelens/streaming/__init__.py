"""Structured Streaming versions of the ingest jobs.

Landed records are read with ``readStream`` from a landing folder (files
arriving over time); the page log and search specs are read as they stand at
every micro-batch.  State lives in the stream's checkpoint (deduplication,
per-id announcement) or in versioned tables written by ``foreachBatch`` with
the micro-batch id, so a restart neither loses nor repeats output.
"""
