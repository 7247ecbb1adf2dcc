"""Sources and sinks: declared schemas, feed readers and the versioned table store."""

from tavola.sources.feeds import Feeds, SchemaMismatch, check_schema, feed_path, read_feed
from tavola.sources.tables import ScratchStore, TableStore, checkpoint_root, scratch_for, store_for

__all__ = [
    "Feeds",
    "SchemaMismatch",
    "ScratchStore",
    "TableStore",
    "check_schema",
    "checkpoint_root",
    "feed_path",
    "read_feed",
    "scratch_for",
    "store_for",
]
