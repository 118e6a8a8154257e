"""Structured Streaming jobs for the transaction feed, scores and delivery receipts.

Each job takes a warehouse and streaming DataFrames from any source, and returns a
``DataStreamWriter``: set a trigger and start it. Checkpoints are stored in the warehouse, and every
write is tagged with its batch ID, so a restart neither loses nor duplicates rows.

Messages can arrive months late and must still be processed, so no job sets a watermark. Aggregation
state therefore grows with the number of keys, and is stored in RocksDB. Jobs that need message history
partition it by day and read only the partitions a batch can affect, plus one summary row per card.
"""
