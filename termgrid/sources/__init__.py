"""Declared schemas, typed loading, load reports, fingerprints and writers."""

from termgrid.sources import sinks, tables

__all__ = ["sinks", "tables"]
