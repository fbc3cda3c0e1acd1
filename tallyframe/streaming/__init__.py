"""Streaming jobs: running aggregates and file ingestion with checkpointed progress."""

from tallyframe.streaming.ingest import ingest_ticket_files
from tallyframe.streaming.register import keep_register, ticket_register_stream, unusable_messages
from tallyframe.streaming.running import (
    busiest_hours_stream,
    hour_key_counts_stream,
    player_hit_rate_stream,
    player_profile_stream,
    read_table_stream,
    run_complete,
    violation_share_stream,
)

__all__ = [
    "busiest_hours_stream",
    "hour_key_counts_stream",
    "ingest_ticket_files",
    "keep_register",
    "player_hit_rate_stream",
    "player_profile_stream",
    "read_table_stream",
    "run_complete",
    "ticket_register_stream",
    "unusable_messages",
    "violation_share_stream",
]
