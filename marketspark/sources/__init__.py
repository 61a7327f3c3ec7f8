"""Readers and writers: declared-schema table reads, the tick stream, table sinks."""
