"""Batch jobs. Each takes its input and output locations as arguments and logs a run summary."""
