"""Degree-path reports: which classes a path recommends, and when they are
offered.

``paths`` is an outline: a path's id, name and url appear only on its first
row, and a category's description and minimum only on the category's first
row.  ``path_recommendations`` flattens it with a bucketed fill-down and
first-row spreading; the reports then join the flat rows to a catalog keyed
by both real and cross-listed alias codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions import terms as T
from termgrid.functions import text as X
from termgrid.operators import rows as R
from termgrid.plans import sections as SEC

HOME_PROGRAM = "ERTH"
DEFAULT_TERMS = ("Fall 2025", "Spring 2026", "Fall 2026", "Spring 2027", "Fall 2027")
# A cross-listed undergraduate/graduate code such as ERTH4700/5700.
CROSS_LISTED = r"4[0-9]{3}/5[0-9]{3}"
# Tier labels in rank order.
TIERS = (
    "Required classes",
    "Strongly recommended in some paths",
    "Recommended in some paths",
    "Other upper division classes",
    "Other ERTH upper division classes",
)
ALL_PATHS = "ALL"


def _tier_labels(home: str) -> tuple[str, ...]:
    return TIERS[:4] + (f"Other {home} upper division classes",)


# --------------------------------------------------------------- catalog

def path_catalog(classes: DataFrame) -> DataFrame:
    """Catalog keyed by ``path_class``: every real code plus, for a
    cross-listed code, an alias without its first '/5ddd' unless a real row
    already has that key.  First row per key wins (real rows, then alias
    rows, each by row_id)."""
    cls = X.strip_key("class")
    base = classes.select(
        "row_id", cls.alias("class"), "title", F.col("credits").cast("int").alias("credits"),
        X.is_true("inactive").alias("inactive"),
    )
    real = base.withColumn("path_class", F.col("class")).withColumn("is_alias", F.lit(False))
    alias = (
        base.where(F.col("class").rlike(CROSS_LISTED))
        .withColumn("path_class", F.regexp_replace("class", r"(?s)^(.*?)/5[0-9]{3}", "$1"))
        .withColumn("is_alias", F.lit(True))
    )
    keyed = R.first_per_key(real.unionByName(alias), ["path_class"], ["is_alias", "row_id"])
    number = F.regexp_substr(F.col("class"), F.lit("[0-9]+")).try_cast("int")
    return keyed.select(
        "row_id", "class", "path_class", "is_alias", "title", "credits", "inactive",
        F.regexp_substr(F.col("class"), F.lit("^[^0-9]+")).alias("program"),
        number.alias("number"),
        F.coalesce(number.between(3000, 4999), F.lit(False)).alias("upper_division"),
    )


# ------------------------------------------------------- recommendations

def requirement_labels(rec_min, category) -> tuple:
    """(n, category_info) from a category's minimum text."""
    n = F.when(rec_min.isNotNull() & (rec_min != ""), F.substring(rec_min, 1, 1))
    info = (
        F.when(n.isNull(), category)
        .when(n.rlike("^[0-9]$"), F.concat(X.na(category), F.lit(" (at least "), n, F.lit(" recommended)")))
        .otherwise(F.concat(X.na(category), F.lit(" (take "), rec_min, F.lit(")")))
    )
    return n, info


def path_recommendations(paths: DataFrame) -> DataFrame:
    """One complete row per outline row, in row_id order."""
    filled = R.fill_down(paths, ["path_id", "category"], "row_id")
    filled = R.spread_first(filled, ["path_id"], ["path", "url"], "row_id")
    filled = R.spread_first(filled, ["path_id", "category"], ["category_description", "rec_min"], "row_id")
    n, info = requirement_labels(F.col("rec_min"), F.col("category"))
    return filled.select(
        "row_id", "path_id", "path", "url",
        F.concat(X.na("path"), F.lit(" ("), X.na("path_id"), F.lit(")")).alias("path_w_id"),
        "category", info.alias("category_info"), "category_description", "rec_min", n.alias("n"),
        "class", "reason",
    )


def label_requirements(paths: DataFrame) -> DataFrame:
    """Distinct (path_id, category, rec_min) with n and category_info."""
    recs = path_recommendations(paths).select("path_id", "category", "rec_min").distinct()
    n, info = requirement_labels(F.col("rec_min"), F.col("category"))
    return recs.select("path_id", "category", "rec_min", n.alias("n"), info.alias("category_info"))


def resolve_path_classes(paths: DataFrame, classes: DataFrame) -> DataFrame:
    """Each path row matched, exactly and uncleaned, to the catalog by
    ``path_class`` (a null class matches a null key)."""
    recs = path_recommendations(paths)
    catalog = path_catalog(classes).select(
        F.col("path_class").alias("_key"), F.col("class").alias("canonical"), "title", "credits", "program",
        "upper_division", F.col("row_id").alias("class_row_id"),
    )
    joined = recs.join(catalog, recs["class"].eqNullSafe(catalog["_key"]), "left")
    return joined.select(
        "row_id", "path_id", "path", "path_w_id", "category", "category_info", "category_description",
        "rec_min", "n", F.col("class").alias("path_class"), F.col("canonical").alias("class"), "title",
        "credits", "program", "upper_division", "reason", "class_row_id",
    )


def group_quota(paths: DataFrame, classes: DataFrame) -> DataFrame:
    """Per path row: the category's row count and the recommendation label
    ('take', '<n>/<total>' or null)."""
    return _quotas(resolve_path_classes(paths, classes))


def _quotas(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("path_id", "category").agg(F.count(F.lit(1)).alias("total"))
    rows = R.null_safe_join(rows, totals, ["path_id", "category"], "left")
    rec = (
        F.when(F.col("n") == "a", F.lit("take"))
        .when(F.col("n").isNull(), F.lit(None).cast("string"))
        .otherwise(F.concat(F.col("n"), F.lit("/"), F.col("total").cast("string")))
    )
    return rows.select("row_id", "path_id", "category", "class", "total", rec.alias("recommendation"))


def group_tier(paths: DataFrame, classes: DataFrame, home: str = HOME_PROGRAM) -> DataFrame:
    """The highest tier each canonical class reaches on any path."""
    rows = resolve_path_classes(paths, classes)
    return _tiers(rows, home)


def _tiers(rows: DataFrame, home: str) -> DataFrame:
    labels = _tier_labels(home)
    category, info = F.coalesce(F.col("category"), F.lit("")), F.coalesce(F.col("category_info"), F.lit(""))
    agg = rows.groupBy("class").agg(
        F.bool_or(category.contains("Required") | category.contains("required")).alias("_req"),
        F.bool_or(category.contains("Strongly") | category.contains("strongly")).alias("_strong"),
        F.bool_or(info.contains("Recommended") | info.contains("recommended")).alias("_rec"),
        F.min_by("program", "row_id").alias("_program"),
    )
    rank = (
        F.when(F.col("_req"), 1).when(F.col("_strong"), 2).when(F.col("_rec"), 3)
        .when(F.coalesce(F.col("_program") == F.lit(home), F.lit(False)), 5).otherwise(4)
    )
    tier = F.element_at(F.array(*[F.lit(t) for t in labels]), rank)
    return agg.select("class", tier.alias("tier"), rank.cast("int").alias("tier_rank"))


def first_path_id(paths: DataFrame) -> str | None:
    """Id of the first path in outline order (a scalar parameter)."""
    return paths.where(F.col("path_id").isNotNull()).agg(F.min_by("path_id", "row_id")).collect()[0][0]


def path_ids_in_order(paths: DataFrame) -> list[str]:
    """Distinct path ids by first appearance; these become pivot columns."""
    firsts = paths.where(F.col("path_id").isNotNull()).groupBy("path_id").agg(F.min("row_id").alias("r"))
    return [r["path_id"] for r in firsts.orderBy("r").collect()]


def path_list(paths: DataFrame) -> DataFrame:
    """'ALL', then distinct '<path> (<path_id>)' labels by first appearance."""
    recs = path_recommendations(paths)
    firsts = recs.groupBy("path_w_id").agg(F.min("row_id").alias("first_row_id")).withColumn("_all", F.lit(1))
    spark = paths.sparkSession
    everything = spark.createDataFrame([(ALL_PATHS, None, 0)], "path_w_id string, first_row_id bigint, _all int")
    ranked = R.with_row_id(everything.unionByName(firsts), ["_all", "first_row_id", "path_w_id"], "rank")
    return ranked.select(F.col("rank").cast("int"), "path_w_id", "first_row_id")


def path_matrix(paths: DataFrame, classes: DataFrame, path_ids: Sequence[str] | None = None) -> DataFrame:
    """Class by path: the recommendations of a class on a path joined by
    ', ' in row order; one column per path in first-appearance order."""
    quotas = group_quota(paths, classes)
    ids = list(path_ids) if path_ids is not None else path_ids_in_order(path_recommendations(paths))
    return _path_columns(quotas, ids)


def _per_path(quotas: DataFrame) -> DataFrame:
    """(class, path_id, recommendation): a class's recommendations on one path."""
    return R.ordered_concat(quotas, ["class", "path_id"], "recommendation", ["row_id"], ", ")


def _path_columns(quotas: DataFrame, ids: Sequence[str]) -> DataFrame:
    entry = F.when(F.col("path_id").isNotNull(), F.struct("path_id", "recommendation"))
    wide = _per_path(quotas).groupBy("class").agg(F.map_from_entries(F.collect_list(entry)).alias("_paths"))
    return wide.select("class", *[F.element_at("_paths", F.lit(pid)).alias(pid) for pid in ids])


# ---------------------------------------------------------- availability

def _offered_by_class(sections: DataFrame, terms: Sequence[str]) -> DataFrame:
    """(class, _o0.._oN): whether a live offering exists in each exact term."""
    offers = SEC.live_offerings(sections).where(F.col("term").isin(list(terms)))
    return offers.groupBy("class").agg(
        *[F.bool_or(F.col("term") == F.lit(t)).alias(f"_o{i}") for i, t in enumerate(terms)]
    )


def _availability(program, offered_cols: Sequence[str], names: Sequence[str], home: str):
    other = program.isNotNull() & (program != F.lit(home))
    return [
        F.when(F.coalesce(F.col(c), F.lit(False)), F.lit("yes"))
        .when(other, F.lit("?"))
        .otherwise(F.lit("no"))
        .alias(n)
        for c, n in zip(offered_cols, names)
    ]


def class_availability(
    classes: DataFrame, sections: DataFrame, terms: Sequence[str] = DEFAULT_TERMS, home: str = HOME_PROGRAM
) -> DataFrame:
    """Per catalog class: 'yes' if offered in the term, '?' for another
    program, else 'no'.  Every requested term gets a column."""
    catalog = path_catalog(classes).where(~F.col("is_alias")).select(
        F.col("row_id").alias("class_row_id"), "class", "program"
    )
    offered = _offered_by_class(sections, terms)
    joined = R.null_safe_join(catalog, offered, ["class"], "left")
    names = [T.column_name(t) for t in terms]
    return joined.select(
        "class_row_id", "class", *_availability(F.col("program"), [f"_o{i}" for i in range(len(terms))], names, home)
    )


def offering_history(classes: DataFrame, sections: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Class by term: 'yes' where a live offering of a catalog class exists
    in that exact term, else null; classes sorted and numbered."""
    offered = _offered_by_class(sections, terms)
    known = classes.select(X.strip_key("class").alias("class")).where(F.col("class").isNotNull()).distinct()
    offered = offered.join(known, "class", "left_semi")
    names = [T.column_name(t) for t in terms]
    grid = offered.select(
        "class", *[F.when(F.col(f"_o{i}"), F.lit("yes")).alias(n) for i, n in enumerate(names)]
    )
    numbered = R.with_row_id(grid, ["class"], "row")
    return numbered.select("row", "class", *names)


# --------------------------------------------------------------- reports

def _overview(
    rows: DataFrame, sections: DataFrame, terms: Sequence[str], home: str, per_path: DataFrame | None = None
) -> DataFrame:
    """One numbered row for each class of ``rows`` with its tier and availability;
    ``_class`` is its code.  Columns of ``per_path`` come before the terms."""
    details = rows.groupBy("class").agg(
        F.min_by(F.struct("credits", "title", "program"), "row_id").alias("_d")
    ).select("class", "_d.credits", "_d.title", "_d.program")
    report = R.null_safe_join(details, _tiers(rows, home), ["class"], "inner")
    if per_path is not None:
        report = R.null_safe_join(report, per_path, ["class"], "left")
    report = R.null_safe_join(report, _offered_by_class(sections, terms), ["class"], "left")
    names = [T.column_name(t) for t in terms]
    ids = [c for c in per_path.columns if c != "class"] if per_path is not None else []
    wide = report.select(
        F.col("tier").alias("Category"),
        X.class_label("class", "credits").alias("Class"),
        F.col("title").alias("Title"),
        *[F.col(f"`{pid}`") for pid in ids],
        *_availability(F.col("program"), [f"_o{i}" for i in range(len(terms))], names, home),
        "tier_rank",
        F.coalesce(F.col("program") == F.lit(home), F.lit(False)).alias("_home"),
        F.col("program").alias("_program"),
        F.col("class").alias("_class"),
    )
    numbered = R.with_row_id(
        wide,
        [
            "tier_rank", F.col("_home").desc(), F.col("_program").asc_nulls_last(),
            F.col("_class").asc_nulls_last(),
        ],
        "row",
        hold_input=True,
    )
    return numbered.select(
        "row", "Category", "Class", "Title", *[F.col(f"`{pid}`") for pid in ids], *names, "_class"
    )


def paths_overview(
    paths: DataFrame, classes: DataFrame, sections: DataFrame, terms: Sequence[str] = DEFAULT_TERMS,
    home: str = HOME_PROGRAM, path_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Every class on any path with its tier, each path's recommendation and
    its availability per term, sorted by tier, home program, program, class.
    All codes that match no catalog class form one row."""
    rows = resolve_path_classes(paths, classes)
    ids = list(path_ids) if path_ids is not None else path_ids_in_order(path_recommendations(paths))
    return _overview(rows, sections, terms, home, _path_columns(_quotas(rows), ids)).drop("_class")


def paths_overview_long(
    paths: DataFrame, classes: DataFrame, sections: DataFrame, terms: Sequence[str] = DEFAULT_TERMS,
    home: str = HOME_PROGRAM,
) -> DataFrame:
    """The overview with one row for each class and path that lists it, so more
    paths add rows, not columns.  ``row`` is that of the class in the overview."""
    rows = resolve_path_classes(paths, classes)
    overview = _overview(rows, sections, terms, home)
    first = rows.groupBy("path_id").agg(F.min_by("path", "row_id").alias("path"), F.min("row_id").alias("_first"))
    ranked = R.with_row_id(first, ["_first"], "path_rank").withColumn("path_rank", F.col("path_rank").cast("int"))
    listed = R.null_safe_join(_per_path(_quotas(rows)), ranked, ["path_id"])
    both = R.null_safe_join(overview, listed.withColumnRenamed("class", "_class"), ["_class"])
    return both.select(
        "row", "path_rank", "path_id", "path", "Category", "Class", "Title", "recommendation",
        *[T.column_name(t) for t in terms],
    )


def path_feasibility(
    paths: DataFrame, classes: DataFrame, sections: DataFrame, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """For each path and category: the classes listed, needed and offered in
    ``terms``, and the first term by which enough of them have been offered.

    Classes count once, under their catalog code; a code that matches no catalog
    class is never offered.  A path is complete with its last category.
    """
    offered = _offered_by_class(sections, terms)
    first = F.coalesce(*[F.when(F.col(f"_o{i}"), i) for i in range(len(terms))])
    offered = offered.select(F.col("class").alias("_known"), first.alias("_first"))
    listed = resolve_path_classes(paths, classes).select(
        "path_id", "category", "n", F.coalesce("class", "path_class").alias("_code"), F.col("class").alias("_class")
    ).distinct()
    listed = listed.join(offered, F.col("_class") == F.col("_known"), "left")
    found = listed.groupBy("path_id", "category", "n").agg(
        F.count("_code").alias("listed"),
        F.count("_first").alias("offered"),
        F.array_sort(F.collect_list(F.when(F.col("_first").isNull(), F.col("_code")))).alias("not_offered"),
        *[F.count_if(F.col("_first") <= i).alias(f"_by{i}") for i in range(len(terms))],
    )
    needed = F.when(F.col("n") == "a", F.col("listed")).when(F.col("n").rlike("^[0-9]$"), F.col("n").cast("long"))
    found = found.withColumn("needed", F.coalesce(needed, F.lit(0)))
    done = F.coalesce(*[F.when(F.col(f"_by{i}") >= F.col("needed"), i) for i in range(len(terms))])
    found = found.withColumn("_done", done)
    whole = found.groupBy("path_id").agg(
        F.when(F.count("_done") == F.count("*"), F.max("_done")).alias("_path_done")
    )
    names = F.array(*[F.lit(t) for t in terms])
    return R.null_safe_join(found, whole, ["path_id"]).select(
        "path_id", "category", "listed", "needed", "offered", "not_offered",
        F.get(names, F.col("_done")).alias("complete_by"),
        F.get(names, F.col("_path_done")).alias("path_complete_by"),
    )


def remaining_electives(
    paths: DataFrame, classes: DataFrame, path_id: str | None = None, home: str = HOME_PROGRAM
) -> DataFrame:
    """Upper-division catalog keys the path does not list, home program
    first, then other programs; first row per canonical class."""
    recs = path_recommendations(paths)
    pid = path_id if path_id is not None else first_path_id(paths)
    listed = recs.where(F.col("path_id") == F.lit(pid)).select(F.col("class").alias("path_class"))
    catalog = path_catalog(classes).where(F.col("upper_division"))
    labels = _tier_labels(home)
    remaining = catalog.join(listed, catalog["path_class"].eqNullSafe(listed["path_class"]), "left_anti")
    remaining = remaining.where(F.col("program").isNotNull()).select(
        "class", "path_class", "program", "row_id", "is_alias",
        F.when(F.col("program") == F.lit(home), F.lit(0)).otherwise(F.lit(1)).alias("_part"),
        F.when(F.col("program") == F.lit(home), F.lit(labels[4])).otherwise(F.lit(labels[3])).alias("category_info"),
    )
    firsts = R.first_per_key(remaining, ["class"], ["_part", "is_alias", "row_id"])
    ranked = R.with_row_id(firsts, ["_part", "is_alias", "row_id"], "rank")
    return ranked.select("rank", "class", "path_class", "program", "category_info")


def path_detail(
    paths: DataFrame, classes: DataFrame, sections: DataFrame, path_id: str | None = None,
    terms: Sequence[str] = DEFAULT_TERMS, home: str = HOME_PROGRAM,
) -> DataFrame:
    """One path's classes in outline order, then the remaining electives,
    first row per canonical class, with availability per term."""
    pid = path_id if path_id is not None else first_path_id(paths)
    rows = resolve_path_classes(paths, classes).where(F.col("path_id") == F.lit(pid))
    desc = F.col("category_description")
    described = F.concat(
        X.escape_text(X.na("category_info")), F.lit("<br/><i>"), X.escape_text(desc), F.lit("</i>")
    )
    category = F.when(desc.isNotNull(), described).otherwise(X.escape_text("category_info"))
    listed = rows.select(
        "class", "credits", "title", "program", category.alias("Category"),
        X.escape_text("reason").alias("relevance_for_this_path"),
        F.lit(0).alias("_part"), F.lit(False).alias("_alias"), F.col("row_id").alias("_pos"),
    )
    catalog = path_catalog(classes).select(
        F.col("path_class").alias("_pc"), F.col("credits").alias("_credits"), F.col("title").alias("_title")
    )
    electives = remaining_electives(paths, classes, pid, home)
    electives = electives.join(catalog, electives["path_class"] == catalog["_pc"], "left").select(
        "class", F.col("_credits").alias("credits"), F.col("_title").alias("title"), "program",
        F.col("category_info").alias("Category"), F.lit(None).cast("string").alias("relevance_for_this_path"),
        F.lit(1).alias("_part"), F.lit(False).alias("_alias"), F.col("rank").alias("_pos"),
    )
    branches = R.ordered_union(listed.drop("_part"), electives.drop("_part"), branch="_part")
    merged = R.first_per_key(branches, ["class"], ["_part", "_pos"])
    offered = _offered_by_class(sections, terms)
    merged = R.null_safe_join(merged, offered, ["class"], "left")
    names = [T.column_name(t) for t in terms]
    wide = merged.select(
        "Category", X.class_label("class", "credits").alias("Class"), F.col("title").alias("Title"),
        "relevance_for_this_path",
        *_availability(F.col("program"), [f"_o{i}" for i in range(len(terms))], names, home),
        "_part", "_pos",
    )
    numbered = R.with_row_id(wide, ["_part", "_pos"], "row", hold_input=True)
    return numbered.select("row", "Category", "Class", "Title", "relevance_for_this_path", *names)


# Reference SQL (DuckDB) over the raw tables registered as views under
# their names; tests compare each job with its statement.

_CREDITS_SQL = (
    r"""CASE WHEN regexp_matches(regexp_replace(credits, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),"""
    r"""'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(trunc(CAST(regexp_replace(credits,"""
    r"""'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END"""
)

PATH_CATALOG_SQL = rf"""
WITH c AS (SELECT row_id, regexp_replace(class, '[ \r\n]', '', 'g') AS class, title, {_CREDITS_SQL} AS credits,
                  coalesce(inactive, false) AS inactive FROM classes),
k AS (SELECT *, class AS path_class, false AS is_alias FROM c
      UNION ALL
      SELECT *, regexp_replace(class, '/5[0-9]{{3}}', '') AS path_class, true AS is_alias FROM c
      WHERE regexp_matches(class, '4[0-9]{{3}}/5[0-9]{{3}}')),
f AS (SELECT *, row_number() OVER (PARTITION BY path_class ORDER BY is_alias, row_id) AS rn FROM k),
n AS (SELECT *, nullif(regexp_extract(class, '^[^0-9]+'), '') AS program,
             try_cast(nullif(regexp_extract(class, '[0-9]+'), '') AS INTEGER) AS number FROM f WHERE rn = 1)
SELECT row_id, class, path_class, is_alias, title, credits, inactive, program, number,
       coalesce(number BETWEEN 3000 AND 4999, false) AS upper_division
FROM n
"""

PATH_RECOMMENDATIONS_SQL = r"""
WITH f AS (
  SELECT *, last_value(path_id IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fpath,
            last_value(category IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fcat
  FROM paths),
s AS (
  SELECT row_id, fpath AS path_id, fcat AS category, class, reason,
         first_value(path) OVER (PARTITION BY fpath ORDER BY row_id) AS path,
         first_value(url) OVER (PARTITION BY fpath ORDER BY row_id) AS url,
         first_value(category_description) OVER (PARTITION BY fpath, fcat ORDER BY row_id) AS category_description,
         first_value(rec_min) OVER (PARTITION BY fpath, fcat ORDER BY row_id) AS rec_min
  FROM f),
n AS (SELECT *, CASE WHEN rec_min IS NULL OR rec_min = '' THEN NULL ELSE substr(rec_min, 1, 1) END AS n FROM s)
SELECT row_id, path_id, path, url, coalesce(path, 'NA') || ' (' || coalesce(path_id, 'NA') || ')' AS path_w_id,
       category,
       CASE WHEN n IS NULL THEN category
            WHEN regexp_matches(n, '^[0-9]$') THEN coalesce(category, 'NA') || ' (at least ' || n || ' recommended)'
            ELSE coalesce(category, 'NA') || ' (take ' || rec_min || ')' END AS category_info,
       category_description, rec_min, n, class, reason
FROM n
"""

LABEL_REQUIREMENTS_SQL = rf"""
SELECT DISTINCT path_id, category, rec_min, n, category_info FROM ({PATH_RECOMMENDATIONS_SQL})
"""

_RESOLVED = rf"""
r AS ({PATH_RECOMMENDATIONS_SQL}),
pc AS ({PATH_CATALOG_SQL}),
j AS (SELECT r.row_id, r.path_id, r.category, r.category_info, r.n, r.class AS path_class, pc.class, pc.title, pc.credits,
             pc.program, pc.upper_division
      FROM r LEFT JOIN pc ON r.class IS NOT DISTINCT FROM pc.path_class)
"""

RESOLVE_PATH_CLASSES_SQL = rf"""
WITH {_RESOLVED}
SELECT row_id, path_id, category, path_class, class, title, credits, program, upper_division FROM j
"""

GROUP_QUOTA_SQL = rf"""
WITH {_RESOLVED},
t AS (SELECT *, count(*) OVER (PARTITION BY path_id, category) AS total FROM j)
SELECT row_id, path_id, category, class, total,
       CASE WHEN n = 'a' THEN 'take' WHEN n IS NULL THEN NULL ELSE n || '/' || CAST(total AS VARCHAR) END AS recommendation
FROM t
"""

GROUP_TIER_SQL = rf"""
WITH {_RESOLVED},
g AS (SELECT class,
             bool_or(contains(coalesce(category, ''), 'Required') OR contains(coalesce(category, ''), 'required')) AS req,
             bool_or(contains(coalesce(category, ''), 'Strongly') OR contains(coalesce(category, ''), 'strongly')) AS strong,
             bool_or(contains(coalesce(category_info, ''), 'Recommended') OR contains(coalesce(category_info, ''), 'recommended')) AS rec,
             first(program ORDER BY row_id) AS program
      FROM j GROUP BY class),
k AS (SELECT class, CASE WHEN req THEN 1 WHEN strong THEN 2 WHEN rec THEN 3
                         WHEN coalesce(program = 'ERTH', false) THEN 5 ELSE 4 END AS tier_rank FROM g)
SELECT class, CASE tier_rank WHEN 1 THEN 'Required classes' WHEN 2 THEN 'Strongly recommended in some paths'
                             WHEN 3 THEN 'Recommended in some paths' WHEN 4 THEN 'Other upper division classes'
                             ELSE 'Other ERTH upper division classes' END AS tier,
       CAST(tier_rank AS INTEGER) AS tier_rank
FROM k
"""

PATH_LIST_SQL = rf"""
WITH r AS ({PATH_RECOMMENDATIONS_SQL}),
f AS (SELECT path_w_id, min(row_id) AS first_row_id FROM r GROUP BY path_w_id)
SELECT 1 AS rank, 'ALL' AS path_w_id, CAST(NULL AS BIGINT) AS first_row_id
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY first_row_id) AS INTEGER), path_w_id, first_row_id FROM f
"""

CLASS_AVAILABILITY_SQL = rf"""
WITH pc AS ({PATH_CATALOG_SQL}),
o AS (SELECT regexp_replace(class, '[ \r\n]', '', 'g') AS class, term FROM sections
      WHERE deleted IS NULL AND NOT coalesce(canceled, false)),
a AS (SELECT pc.row_id AS class_row_id, pc.class, pc.program,
             bool_or(o.term = 'Fall 2025') AS t1, bool_or(o.term = 'Spring 2026') AS t2, bool_or(o.term = 'Fall 2026') AS t3,
             bool_or(o.term = 'Spring 2027') AS t4, bool_or(o.term = 'Fall 2027') AS t5
      FROM pc LEFT JOIN o ON o.class IS NOT DISTINCT FROM pc.class WHERE NOT pc.is_alias GROUP BY pc.row_id, pc.class, pc.program)
SELECT class_row_id, class,
  CASE WHEN coalesce(t1, false) THEN 'yes' WHEN program IS NOT NULL AND program <> 'ERTH' THEN '?' ELSE 'no' END AS fall_2025,
  CASE WHEN coalesce(t2, false) THEN 'yes' WHEN program IS NOT NULL AND program <> 'ERTH' THEN '?' ELSE 'no' END AS spring_2026,
  CASE WHEN coalesce(t3, false) THEN 'yes' WHEN program IS NOT NULL AND program <> 'ERTH' THEN '?' ELSE 'no' END AS fall_2026,
  CASE WHEN coalesce(t4, false) THEN 'yes' WHEN program IS NOT NULL AND program <> 'ERTH' THEN '?' ELSE 'no' END AS spring_2027,
  CASE WHEN coalesce(t5, false) THEN 'yes' WHEN program IS NOT NULL AND program <> 'ERTH' THEN '?' ELSE 'no' END AS fall_2027
FROM a
"""

REMAINING_ELECTIVES_SQL = rf"""
WITH r AS ({PATH_RECOMMENDATIONS_SQL}),
pc AS ({PATH_CATALOG_SQL}),
first_path AS (SELECT arg_min(path_id, row_id) AS path_id FROM r WHERE path_id IS NOT NULL),
listed AS (SELECT class FROM r WHERE path_id = (SELECT path_id FROM first_path)),
rem AS (SELECT pc.*, CASE WHEN program = 'ERTH' THEN 0 ELSE 1 END AS part FROM pc
        WHERE upper_division AND program IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.class IS NOT DISTINCT FROM pc.path_class)),
f AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY part, is_alias, row_id) AS rn FROM rem)
SELECT row_number() OVER (ORDER BY part, is_alias, row_id) AS rank, class, path_class, program,
       CASE WHEN part = 0 THEN 'Other ERTH upper division classes' ELSE 'Other upper division classes' END AS category_info
FROM f WHERE rn = 1
"""

# Offering grid over the spine Spring 2016 to Fall 2030 (the spine of tables
# whose first sheet row is in Spring 2016).
_SPINE = tuple(T.term_label(o) for o in range(T.parse_term("Spring 2016"), T.parse_term("Fall 2030") + 1))

OFFERING_HISTORY_SQL = (
    r"""
WITH o AS (SELECT regexp_replace(class, '[ \r\n]', '', 'g') AS class, term FROM sections
           WHERE deleted IS NULL AND NOT coalesce(canceled, false)),
k AS (SELECT DISTINCT regexp_replace(class, '[ \r\n]', '', 'g') AS class FROM classes WHERE class IS NOT NULL),
g AS (SELECT class, """
    + ", ".join(f"max(CASE WHEN term = '{t}' THEN 'yes' END) AS {T.column_name(t)}" for t in _SPINE)
    + """
      FROM o WHERE class IN (SELECT class FROM k) AND term IN ("""
    + ", ".join(f"'{t}'" for t in _SPINE)
    + """)
      GROUP BY class)
SELECT row_number() OVER (ORDER BY class) AS row, class, """
    + ", ".join(T.column_name(t) for t in _SPINE)
    + "\nFROM g\n"
)

_ESC = "replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"

PATH_DETAIL_SQL = rf"""
WITH r AS ({PATH_RECOMMENDATIONS_SQL}),
pc AS ({PATH_CATALOG_SQL}),
first_path AS (SELECT arg_min(path_id, row_id) AS path_id FROM r WHERE path_id IS NOT NULL),
listed AS (
  SELECT pc.class, pc.credits, pc.title, pc.program,
         CASE WHEN r.category_description IS NOT NULL
              THEN {_ESC.format(c="coalesce(r.category_info, 'NA')")}
                   || '<br/><i>' || {_ESC.format(c="r.category_description")} || '</i>'
              ELSE {_ESC.format(c="r.category_info")} END AS category,
         {_ESC.format(c="r.reason")} AS relevance, 0 AS part, r.row_id AS pos
  FROM r LEFT JOIN pc ON r.class IS NOT DISTINCT FROM pc.path_class
  WHERE r.path_id = (SELECT path_id FROM first_path)),
electives AS (
  SELECT e.class, pc.credits, pc.title, e.program, e.category_info AS category, CAST(NULL AS VARCHAR) AS relevance,
         1 AS part, e.rank AS pos
  FROM ({REMAINING_ELECTIVES_SQL}) e LEFT JOIN pc ON pc.path_class = e.path_class),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY class ORDER BY part, pos) AS rn
                     FROM (SELECT * FROM listed UNION ALL SELECT * FROM electives)) WHERE rn = 1),
o AS (SELECT regexp_replace(class, '[ \r\n]', '', 'g') AS class, term FROM sections
      WHERE deleted IS NULL AND NOT coalesce(canceled, false)),
a AS (SELECT m.class, m.part, m.pos,
             bool_or(o.term = 'Fall 2025') AS t1, bool_or(o.term = 'Spring 2026') AS t2, bool_or(o.term = 'Fall 2026') AS t3,
             bool_or(o.term = 'Spring 2027') AS t4, bool_or(o.term = 'Fall 2027') AS t5
      FROM m LEFT JOIN o ON o.class IS NOT DISTINCT FROM m.class GROUP BY m.class, m.part, m.pos)
SELECT row_number() OVER (ORDER BY m.part, m.pos) AS row, m.category AS Category,
       coalesce(m.class, 'NA') || '(' || coalesce(CAST(m.credits AS VARCHAR), 'NA') || ')' AS Class,
       m.title AS Title, m.relevance AS relevance_for_this_path,
       CASE WHEN coalesce(a.t1, false) THEN 'yes' WHEN m.program IS NOT NULL AND m.program <> 'ERTH' THEN '?' ELSE 'no' END AS fall_2025,
       CASE WHEN coalesce(a.t2, false) THEN 'yes' WHEN m.program IS NOT NULL AND m.program <> 'ERTH' THEN '?' ELSE 'no' END AS spring_2026,
       CASE WHEN coalesce(a.t3, false) THEN 'yes' WHEN m.program IS NOT NULL AND m.program <> 'ERTH' THEN '?' ELSE 'no' END AS fall_2026,
       CASE WHEN coalesce(a.t4, false) THEN 'yes' WHEN m.program IS NOT NULL AND m.program <> 'ERTH' THEN '?' ELSE 'no' END AS spring_2027,
       CASE WHEN coalesce(a.t5, false) THEN 'yes' WHEN m.program IS NOT NULL AND m.program <> 'ERTH' THEN '?' ELSE 'no' END AS fall_2027
FROM m JOIN a ON a.part = m.part AND a.pos = m.pos
"""
