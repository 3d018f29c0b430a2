"""Reading crash extracts and writing report tables."""

from crashlens.sources.tables import CrashTables, crash_tables

__all__ = ["CrashTables", "crash_tables"]
