"""Sessionize game transactions with Spark.

Turns tables and streams of game transactions into player sessions: events of one
(session token, user, game) key are grouped, split where the silence between two
events exceeds an inactivity gap, and reported with their start, end and totals.
The same operators serve batch backfills and Structured Streaming jobs.
"""

from sessionflow.config import SessionSettings

__all__ = ["SessionSettings"]
