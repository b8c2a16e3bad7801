"""Declared table schemas, typed loading and load reports.

Every source table is read by column name against a declared schema; the
stored layout and column order do not matter.  Sheet text is coerced to the
declared type (for example a catalog's ``credits`` text to an integer), and
columns that are not declared are skipped.  A missing table or declared
column fails the load.
"""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termgrid.functions.text import is_blank

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared columns of each table, matched by name.
DECLARED: dict[str, T.StructType] = {
    "classes": _schema(
        ("row_id", _L), ("class", _S), ("title", _S), ("credits", _I), ("inactive", _B), ("type", _S)
    ),
    "instructors": _schema(
        ("row_id", _L), ("instructor_id", _S), ("last_name", _S), ("first_name", _S),
        ("department", _S), ("position", _S), ("inactive", _B),
    ),
    "sections": _schema(
        ("row_id", _L), ("term", _S), ("class", _S), ("section", _S), ("subtitle", _S),
        ("instructor_id", _S), ("preenrollment", _I), ("enrollment", _I), ("enrollment_cap", _I),
        ("building", _S), ("room", _S), ("days", _S), ("start_time", _S), ("end_time", _S),
        ("created", _TS), ("updated", _TS), ("deleted", _TS), ("canceled", _B), ("confirmed", _B),
        ("notes", _S),
    ),
    "not_teaching": _schema(
        ("row_id", _L), ("term", _S), ("instructor_id", _S), ("reason", _S), ("created", _TS),
        ("deleted", _TS),
    ),
    "paths": _schema(
        ("row_id", _L), ("path_id", _S), ("path", _S), ("url", _S), ("category", _S),
        ("category_description", _S), ("rec_min", _S), ("class", _S), ("reason", _S),
    ),
    "absence_requests": _schema(
        ("request_id", _L), ("instructor_id", _S), ("term", _S), ("reason", _S), ("requested_at", _TS)
    ),
    "class_requests": _schema(
        ("request_id", _L), ("instructor_id", _S), ("co_instructors", T.ArrayType(_S)), ("term", _S),
        ("class", _S), ("subtitle", _S), ("section", _S), ("max_students", _S), ("room_id", _S),
        ("timeslot", _S), ("notes", _S), ("requested_at", _TS),
    ),
    "removal_requests": _schema(
        ("request_id", _L), ("kind", _S), ("instructor_id", _S), ("term", _S), ("class", _S),
        ("requested_at", _TS),
    ),
    "section_edits": _schema(
        ("row_id", _L), ("column_name", _S), ("new_value", _S), ("edited_at", _TS), ("editor", _S)
    ),
}

SHEET_TABLES = ("classes", "instructors", "sections", "not_teaching", "paths")
REQUEST_TABLES = ("absence_requests", "class_requests", "removal_requests", "section_edits")

# Optionally signed decimal text such as '3', '3.0', '+4' or '.5'.
_DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_OUTER_SPACE = r"(?U)\A\s+|\s+\z"


class LoadError(ValueError):
    """A table or a declared column is missing."""


def truncated(text: Column, dtype: T.DataType | str) -> Column:
    """Decimal text truncated toward zero, whatever its number of decimals;
    other text, and numbers that do not fit ``dtype``, are null."""
    whole = F.regexp_extract(text, r"\A([+-]?[0-9]*)", 1)
    number = F.when(whole.rlike("[0-9]"), whole).otherwise("0")
    return F.when(text.rlike(_DECIMAL_TEXT), number.try_cast(dtype))


def text_to_int(c: Column) -> Column:
    """Sheet text to an integer: outer white space removed, read as a decimal
    number and truncated toward zero; anything else is null."""
    return truncated(F.regexp_replace(c.cast("string"), _OUTER_SPACE, ""), "int")


def text_to_bool(c: Column) -> Column:
    """'true' or 'false' in any case; anything else is null."""
    s = F.lower(c.cast("string"))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def text_to_timestamp(c: Column) -> Column:
    """Text in 'yyyy-MM-dd HH:mm:ss' (optional fraction) to TIMESTAMP_NTZ."""
    s = c.cast("string")
    return F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).cast("timestamp_ntz"),
    )


def coerce(c: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """Convert a stored column to its declared type."""
    if stored == declared:
        return c
    if isinstance(declared, (T.IntegerType, T.LongType)) and isinstance(stored, T.StringType):
        return text_to_int(c).cast(declared)
    if isinstance(declared, T.BooleanType) and isinstance(stored, T.StringType):
        return text_to_bool(c)
    if isinstance(declared, T.TimestampNTZType) and isinstance(stored, T.StringType):
        return text_to_timestamp(c)
    if isinstance(declared, T.StringType):
        return c.cast("string")
    return c.try_cast(declared)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table as stored; CSV is read as text with a header row so that
    columns bind by name, never by position."""
    if fmt == "csv":
        return spark.read.option("header", True).option("multiLine", True).csv(path)
    return spark.read.format(fmt).load(path)


def read_if_there(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table as stored, or None if Spark finds nothing at ``path``; other
    failures to read it are errors."""
    try:
        return read_raw(spark, path, fmt)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def typed_scan(
    raw: DataFrame, table: str, schema: T.StructType | None = None, ignore_other_cols: bool = True
) -> DataFrame:
    """Select the declared columns of ``table`` by name, coerced to their types."""
    schema = schema or DECLARED[table]
    stored = {f.name: f.dataType for f in raw.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise LoadError(f"table {table}: missing declared columns {missing}")
    extra = [name for name in stored if name not in schema.fieldNames()]
    if extra and not ignore_other_cols:
        raise LoadError(f"table {table}: undeclared columns {extra}")
    return raw.select(
        [coerce(F.col(f"`{f.name}`"), stored[f.name], f.dataType).alias(f.name) for f in schema.fields]
    )


def load_table(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of a source folder with its declared columns and types."""
    path = table_path(source_dir, table) if fmt == "parquet" else f"{source_dir.rstrip('/')}/{table}.{fmt}"
    raw = read_if_there(spark, path, fmt)
    if raw is None:
        raise LoadError(f"table {table}: not found at {path}")
    return typed_scan(raw, table)


def load_tables(spark: SparkSession, source_dir: str, tables=SHEET_TABLES) -> dict[str, DataFrame]:
    return {t: load_table(spark, source_dir, t) for t in tables}


def load_report_for(
    spark: SparkSession, raw: DataFrame | None, table: str, schema: T.StructType | None = None
) -> DataFrame:
    """Per declared column: present, declared type name and the number of
    non-blank stored values that fail to convert.  One aggregation pass over
    the table; a missing table reports every column as absent."""
    schema = schema or DECLARED[table]
    stored = {} if raw is None else {f.name: f.dataType for f in raw.schema.fields}
    declared = spark.createDataFrame(
        [(table, f.name, f.dataType.simpleString(), f.name in stored) for f in schema.fields],
        "table string, column string, declared string, present boolean",
    )
    if raw is None:
        return declared.withColumn("failures", F.lit(None).cast("bigint"))
    aggs = []
    for f in schema.fields:
        if f.name not in stored:
            value = F.lit(None).cast("bigint")
        elif stored[f.name] == f.dataType:
            value = F.lit(0).cast("bigint")
        else:
            c = F.col(f"`{f.name}`")
            failed = ~is_blank(c.cast("string")) & coerce(c, stored[f.name], f.dataType).isNull()
            value = F.count_if(failed).cast("bigint")
        aggs.append(value.alias(f.name))
    counts = raw.agg(*aggs).unpivot([], [f.name for f in schema.fields], "column", "failures")
    return declared.join(counts, "column", "left").select(
        "table", "column", "declared", "present", "failures"
    )


# Reference SQL (DuckDB) of the typed catalog over the raw table.
TYPED_LOAD_SQL = r"""
SELECT row_id, class, title,
       CASE WHEN regexp_matches(regexp_replace(credits, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN try_cast(trunc(CAST(regexp_replace(credits, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
                                     AS DOUBLE)) AS INTEGER) END AS credits,
       inactive, type
FROM classes
"""


def _load_report_sql() -> str:
    parts = []
    for table in SHEET_TABLES + REQUEST_TABLES:
        for f in DECLARED[table].fields:
            present = (
                f"EXISTS (SELECT 1 FROM information_schema.columns WHERE table_name = '{table}' "
                f"AND column_name = '{f.name}')"
            )
            failures = "0"
            if (table, f.name) == ("classes", "credits"):
                trimmed = r"regexp_replace(credits, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')"
                failures = (
                    f"(SELECT count(*) FROM classes WHERE credits IS NOT NULL "
                    rf"AND NOT regexp_matches(credits, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]*$') "
                    rf"AND NOT coalesce(regexp_matches({trimmed}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') "
                    f"AND try_cast(trunc(try_cast({trimmed} AS DOUBLE)) AS INTEGER) IS NOT NULL, false))"
                )
            parts.append(
                f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS declared, "
                f"{present} AS present, CAST({failures} AS BIGINT) AS failures"
            )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) of the load report; only the catalog's credits are
# stored in a type other than the declared one.
LOAD_REPORT_SQL = _load_report_sql()
