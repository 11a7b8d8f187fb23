"""Structured Streaming jobs over export files that arrive whole, in any order.

Every job checkpoints its progress (the file source's offset log and the commit
log) under a caller-given checkpoint folder and writes each micro-batch into its
own ``batch_id=N`` partition with overwrite semantics. A batch replayed after a
failure or restart reads the same files and rewrites the same partition, so no
file is lost or counted twice.
"""
