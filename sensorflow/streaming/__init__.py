"""Structured Streaming jobs that keep the tables fresh from topics and landed records.

Every stream runs its batch transform in ``foreachBatch`` and writes each
micro-batch to a folder named by its batch id, so a batch retried after a
failure replaces its own output instead of adding to it.  Checkpoints live
under the session's shared folder.
"""
