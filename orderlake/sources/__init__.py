"""Table and stream readers, snapshot writers and table publishing."""

from orderlake.sources.lake import (
    append_batch,
    publish_table,
    read_batch_log,
    read_table,
    replace_table,
    write_snapshot,
)
from orderlake.sources.streams import broker_message_stream, message_stream, table_stream

__all__ = [
    "append_batch",
    "broker_message_stream",
    "message_stream",
    "publish_table",
    "read_batch_log",
    "read_table",
    "replace_table",
    "table_stream",
    "write_snapshot",
]
