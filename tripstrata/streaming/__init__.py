"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating input.

Events can arrive days late and must still be included, so no watermark could safely evict streaming state.
The jobs therefore keep their state in their output tables, to which each micro-batch appends only
its own rows or partial aggregates.
"""
