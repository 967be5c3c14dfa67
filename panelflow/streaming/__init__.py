"""Structured Streaming versions of landing, silver, star load and report refresh.

Every stream reads files with an explicit schema and keeps its progress in
a checkpoint folder; sinks are idempotent per micro-batch (a replayed batch
overwrites its own output), so a restart neither loses nor repeats rows.
"""
