"""Reading, loading and merging the raw store tables."""

from shoplake.sources.raw import RawTables, read_raw

__all__ = ["RawTables", "read_raw"]
