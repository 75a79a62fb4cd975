"""Reading and landing the event export, and publishing report tables."""

from eventlens.sources.events import (
    read_event_shards,
    read_events,
    read_redeliveries,
    read_table,
    shard_range,
    table_path,
    write_event_shards,
)

__all__ = ["read_event_shards", "read_events", "read_redeliveries", "read_table", "shard_range", "table_path", "write_event_shards"]
