"""Column expressions shared by the operators and jobs."""

from termgrid.functions import terms, text

__all__ = ["terms", "text"]
