"""Incremental (Structured Streaming) versions of the counting jobs.

Every stream follows one pattern:

1. read the input folder as a file stream (new files are new data);
2. keep, per de-duplication key, its first arrival in Spark's state store (RocksDB), with
   the micro-batch in which the key was first and last seen;
3. in ``foreachBatch``, take the keys first seen in this micro-batch, write them (and the
   counts they add) under a folder named after the batch id, replacing that folder -- so a
   batch re-run after a failure rewrites the same output instead of adding to it;
4. result tables are the sum of these outputs, which are merged now and then.

Progress lives in the checkpoint folder, so a stopped stream restarts where it left off
without losing or double counting a key.
"""
