"""Structured Streaming jobs: change exports and memberships applied as they arrive.

Each job reads new files of a landing location as micro-batches, keeps its progress
(and any operator state) in a checkpoint folder, and writes every micro-batch to a
folder named after its batch id. A restarted query re-runs an unfinished batch with
the same id and data, and overwriting that folder makes the rerun harmless, so no
line is lost or applied twice. Results are read by merging the batch folders.
"""
