"""Structured Streaming jobs that process order increments.

Increments may arrive weeks late or be dated years ahead, so no job uses a watermark or drops rows
as late data. Each job can be stopped at any point and restarted from its checkpoint.
"""
