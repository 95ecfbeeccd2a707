"""Structured Streaming versions of the jobs.

The jobs never drop late rows, and they resume from their checkpoints without losing or duplicating rows.
Each returns a configured writer: start it with your own trigger, or pass it to
:func:`sparkrefine.streaming.files.run_available_now`.
"""
