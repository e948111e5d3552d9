"""Structured Streaming versions of the jobs: topic folders read as streams,
state kept in checkpoints, results published per micro-batch."""
