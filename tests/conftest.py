"""Shared fixtures: one local Spark session and small hand-made tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from termgrid.session import configure


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("termgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    configure(session)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termgrid-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


CLASSES_DDL = "row_id bigint, class string, title string, credits int, inactive boolean, type string"
INSTRUCTORS_DDL = (
    "row_id bigint, instructor_id string, last_name string, first_name string, department string, "
    "position string, inactive boolean"
)
NOT_TEACHING_DDL = (
    "row_id bigint, term string, instructor_id string, reason string, created timestamp_ntz, "
    "deleted timestamp_ntz"
)
SECTIONS_DDL = (
    "row_id bigint, term string, class string, section string, subtitle string, instructor_id string, "
    "preenrollment int, enrollment int, enrollment_cap int, building string, room string, days string, "
    "start_time string, end_time string, created timestamp_ntz, updated timestamp_ntz, "
    "deleted timestamp_ntz, canceled boolean, confirmed boolean, notes string"
)
PATHS_DDL = (
    "row_id bigint, path_id string, path string, url string, category string, "
    "category_description string, rec_min string, class string, reason string"
)


def _section(row_id, term, cls, section, subtitle, instructor, enrollment, cap, building, room, days,
             start, end, deleted, canceled, confirmed):
    return (row_id, term, cls, section, subtitle, instructor, None, enrollment, cap, building, room, days,
            start, end, None, None, ts(deleted), canceled, confirmed, None)


@pytest.fixture(scope="session")
def golden(spark):
    """A small invented catalog, roster, absence list, schedule and path
    outline; expected reports for it were traced by hand."""
    classes = spark.createDataFrame(
        [
            (1, "ERTH 3010", "Minerals", 4, None, "lab"),
            (2, "ERTH1010", "Intro", 3, None, None),
            (3, "ERTH4700/5700", "Topics", 2, None, None),
            (4, "ERTH3200", "Maps", 3, True, None),
            (5, "CHEM3100", "Kinetics", 3, None, None),
            (6, "MATH4100", "Models", None, None, None),
            (7, "ERTH3900", "Field", 1, None, None),
        ],
        CLASSES_DDL,
    )
    instructors = spark.createDataFrame(
        [
            (1, "zoe", "Stone", "Zoe", "ERTH", None, None),
            (2, "amy", "Reed", "Amy", "ERTH", None, None),
            (3, "max", "Flint", "Max", "ERTH", None, True),
            (4, "none", "Assigned", "None", None, None, None),
        ],
        INSTRUCTORS_DDL,
    )
    not_teaching = spark.createDataFrame(
        [
            (1, "Spring 2026", "amy", "leave", None, None),
            (2, "Spring 2026", "amy", "sabbatical", None, None),
            (3, "Fall 2026", "zoe", "chair", None, None),
            (4, "Fall 2026", "zoe", "leave", None, ts("2025-09-01 00:00:00")),
            (5, "Fall 2025", "max", "sabbatical", None, None),
            (6, "Autumn 2025", "ghost", "sabbatical", None, None),
        ],
        NOT_TEACHING_DDL,
    )
    sections = spark.createDataFrame(
        [
            _section(1, "Fall 2024", "ERTH3200", None, None, "amy", None, None, None, None, None, None, None,
                     None, None, True),
            _section(2, "Spring 2025", "ERTH3200", "001", None, "max", 12, None, "BESC", "265", "TTH", "2:00p",
                     "3:15p", None, None, True),
            _section(3, "Fall 2025", "ERTH1010", "001", None, "amy, zoe", 90, 100, "BESC", "180.0", "MWF",
                     "9:05a", "9:55a", None, None, True),
            _section(4, "Fall 2025", "ERTH1010", "002", None, "amy", None, 40, None, None, "TTh", None, None,
                     None, None, True),
            _section(5, "Spring 2026", "ERTH 3010", None, None, "zoe", None, None, None, None, None, None, None,
                     None, None, None),
            _section(6, "Fall 2026", "ERTH4700/5700", None, "Ice", None, None, None, None, None, None, None,
                     None, None, None, True),
            _section(7, "Fall 2026", "ERTH1010", None, None, "amy", None, None, None, None, None, None, None,
                     None, True, True),
            _section(8, "Fall 2026", "ERTH3010", None, None, "zoe", None, None, None, None, None, None, None,
                     "2025-09-01 00:00:00", None, True),
            _section(9, "Fall 2026", "ERTH9998", None, None, "zoe", None, None, None, None, None, None, None,
                     None, None, True),
            _section(10, "Spring 2025", "ERTH1010", None, None, "ghost", None, None, None, None, None, None, None,
                     None, None, True),
        ],
        SECTIONS_DDL,
    )
    paths = spark.createDataFrame(
        [
            (1, "GC", "Geochem", "u1", "Required core", "Start & finish", "all", "ERTH1010", "basics"),
            (2, None, None, None, None, None, None, "ERTH3010", None),
            (3, None, None, None, "Electives", None, "1.0", "ERTH4700", "depth"),
            (4, None, None, None, None, None, None, "CHEM3100", None),
            (5, "GP", "Geophys", "u2", "Strongly suggested", None, "2", "ERTH3010", None),
            (6, None, None, None, None, None, None, "CHEM3100", None),
            (7, None, None, None, "Extras", None, None, "ERTH3200", None),
            (8, None, None, None, None, None, None, "MATH4100", None),
        ],
        PATHS_DDL,
    )
    return {
        "classes": classes,
        "instructors": instructors,
        "not_teaching": not_teaching,
        "sections": sections,
        "paths": paths,
    }


GOLDEN_TERMS = ("Spring 2025", "Fall 2025", "Spring 2026", "Fall 2026")
