"""Structured Streaming jobs: item ingest, running frequent-item state and running grid counts.

Every job reads its table as a file stream with an explicit schema, keeps its
state in the checkpoint folder, and writes each micro-batch's results under a
folder named for the batch's epoch, overwriting it. A replayed epoch therefore
rewrites the same rows, and a restart resumes from the last committed epoch with
nothing lost or counted twice.
"""
