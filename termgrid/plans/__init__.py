"""Domain jobs: schedule reports, path reports, section and term jobs, the
integrity audit and request-driven edits.  Each module keeps a DuckDB
statement of its results beside the code (the ``*_SQL`` constants)."""
