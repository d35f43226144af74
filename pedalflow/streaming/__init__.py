"""Structured Streaming jobs over landed feed folders.

Each job reads a landing folder as a file stream with an explicit schema and
keeps its progress in a checkpoint.  Output tables are maintained by
``foreachBatch`` steps that are idempotent: a micro-batch replayed after a
failure finds its rows already present and adds nothing, so stopping and
restarting neither loses nor repeats a row.  The target table itself is the
de-duplication state, read only for the partitions a batch touches, so state
does not grow inside the stream.
"""
