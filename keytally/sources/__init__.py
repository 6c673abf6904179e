"""Reading and writing topic tables, binary dump codecs and versioned tables."""

from keytally.sources.topics import append_topic, read_table, read_topic, table_path

__all__ = ["append_topic", "read_table", "read_topic", "table_path"]
