"""Declared schemas, table readers, ingest, stores and the chat outbox."""

from feedlens.sources.tables import (
    CHAT_OUTBOX, FEED_ACTIONS, MESSAGE_ACTIONS, SCHEMAS, SEGMENT_DAILY,
    read_feed, read_messages, read_outbox, read_segment_daily, read_table,
)

__all__ = [
    "CHAT_OUTBOX", "FEED_ACTIONS", "MESSAGE_ACTIONS", "SCHEMAS", "SEGMENT_DAILY",
    "read_feed", "read_messages", "read_outbox", "read_segment_daily",
    "read_table",
]
