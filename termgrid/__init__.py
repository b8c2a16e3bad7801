"""termgrid: term scheduling and curriculum analytics on Spark.

The package turns sheet-like tables of classes, instructors, sections,
absences and degree paths into reports (who teaches what in each term,
which classes a degree path recommends and when they are offered, which
keys are orphaned) and applies bulk edits to those tables.

Layout:

- ``functions``: column expressions (term arithmetic, key cleaning, labels,
  section texts, markup escaping).
- ``operators``: generic ``DataFrame -> DataFrame`` building blocks
  (distributed row numbering, fill-down, latest row per key, ordered
  concatenation, ordered categories, paging and search).
- ``sources``: declared table schemas, typed loading, load reports,
  fingerprints and table writers.
- ``plans``: the domain jobs built from the pieces above.
- ``streaming``: incremental versions of the absence view and of the
  schedule report.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
