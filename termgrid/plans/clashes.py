"""Classes of a degree path that cannot be taken in the same term."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions import text as X
from termgrid.plans import bookings as B
from termgrid.plans import paths as P
from termgrid.plans import sections as SEC


def path_clashes(
    paths: DataFrame, classes: DataFrame, sections: DataFrame, terms: Sequence[str] = P.DEFAULT_TERMS
) -> DataFrame:
    """For each path, term and two of its classes that are offered: the ways to
    pick a section of each, and how many of them have no time clash.

    Sections are counted by the times at which they meet, and only these counts
    are compared, once for each two classes whatever paths list them.
    """
    listed = P.resolve_path_classes(paths, classes).where(F.col("class").isNotNull()).select("path_id", "class").distinct()
    offers = SEC.live_rows(sections).where(F.col("term").isin(list(terms))).select(
        "term", X.strip_key("class").alias("class"), B.meeting().alias("meeting")
    )
    offers = offers.join(listed, "class", "left_semi").groupBy("term", "class", "meeting").agg(F.count("*").alias("n"))

    def side(df: DataFrame, name: str, *others: str) -> DataFrame:
        return df.select(F.col("class").alias(f"class_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in others])

    a, b = side(listed, "a", "path_id"), side(listed, "b", "path_id")
    pairs = a.join(b, F.col("path_id_a").eqNullSafe(F.col("path_id_b")) & (F.col("class_a") < F.col("class_b")))
    pairs = pairs.select(F.col("path_id_a").alias("path_id"), "class_a", "class_b")

    a, b = side(offers, "a", "term", "meeting", "n"), side(offers, "b", "term", "meeting", "n")
    both = pairs.select("class_a", "class_b").distinct().join(a, "class_a").join(b, "class_b").where("term_a = term_b")
    ways = F.col("n_a") * F.col("n_b")
    clash = F.coalesce(B.overlap("meeting_a", "meeting_b"), F.lit(False))
    counts = both.groupBy(F.col("term_a").alias("term"), "class_a", "class_b").agg(
        F.sum(ways).alias("choices"), F.sum(F.when(clash, 0).otherwise(ways)).alias("possible")
    )
    return pairs.join(counts, ["class_a", "class_b"]).select(
        "path_id", "term", "class_a", "class_b", "choices", "possible"
    )
