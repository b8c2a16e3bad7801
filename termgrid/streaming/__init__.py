"""Incremental jobs: the current-absence view and the report refresh."""

__all__ = []
