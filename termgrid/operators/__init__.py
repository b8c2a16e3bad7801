"""Generic ``DataFrame -> DataFrame`` operators for tables where row order is
data: numbering, fill-down, first/latest row per key, ordered concatenation,
ordered categories, paging, search, projection and id unions."""
