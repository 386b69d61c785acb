"""Test helpers for writing input tables, comparing results and reading Spark metrics."""

import math
import os
import time
import uuid
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from adsift.sources.tables import SCHEMAS
from tests.brute_force.crawler import Crawler

SELECTOR_STEP_TYPE = pa.struct(
    dict.fromkeys(["tag", "class_token", "attr_name", "attr_value"], pa.string())
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array": pa.list_(SELECTOR_STEP_TYPE),
}


class InputTables:
    """A directory of Parquet input tables. ``str()`` returns the path; indexing by table name returns its rows."""

    def __init__(self, folder: Path):
        self.folder = folder

    def __str__(self):
        return str(self.folder)

    def __getitem__(self, name):
        table = pq.read_table(self.folder / f"{name}.parquet")
        row_type = namedtuple("Row", table.column_names)
        return [row_type(**values) for values in table.to_pylist()]

    def add(self, days_old=0, **rows_by_table):
        """Append one Parquet file to each given table. Rows are tuples in schema column order."""
        for name, rows in rows_by_table.items():
            columns = [
                column.split() for column in SCHEMAS[name].partition("<")[0].split(",")
            ]
            schema = pa.schema(
                {column: ARROW_TYPES[dtype] for column, dtype in columns}
            )
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            file_index = len(list(table_dir.iterdir()))
            file_path = table_dir / f"{file_index}.parquet"
            pq.write_table(
                pa.Table.from_pylist(
                    [dict(zip(schema.names, row)) for row in rows], schema
                ),
                file_path,
            )
            os.utime(file_path, (time.time() + file_index - days_old * 86_400,) * 2)
        return self

    def sql(self, query):
        with duckdb.connect() as conn:
            for path in self.folder.glob("*.parquet"):
                if path.stem in SCHEMAS:
                    conn.register(path.stem, pq.read_table(path))
            return pa.table(conn.sql(query))

    @cached_property
    def crawler(self):
        return Crawler(self["page_fetches"], self["allowed_domains"])


def collect_rows(result):
    """Collect a DataFrame, Arrow table, Parquet directory or iterable of rows into a list of hashable tuples."""
    if isinstance(result, Path):
        result = pq.read_table(result)
    elif hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [_to_hashable(row) for row in result]


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return (
        value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
        if isinstance(value, datetime)
        else value
    )


def assert_same_rows(actual, expected, schema=None):
    """Assert that rows are equal as multisets, with float tolerance. ``schema`` is the expected DDL of ``actual``."""
    if schema:
        assert ", ".join(f"{name} {dtype}" for name, dtype in actual.dtypes) == schema
    actual, expected = Counter(collect_rows(actual)), Counter(collect_rows(expected))
    extra_rows, missing_rows = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus rows {extra_rows[:3]}, lacking rows {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(got, wanted):
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
        if both_floats
        else got == wanted
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_stage_metrics(spark, job_ids):
    """Return the metrics for each stage of the given Spark jobs."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = {}
    for job_id in job_ids:
        # Spark evicts skipped stages early in a long session. Every completed stage must still be retained.
        retained_stages = [
            status_store.lastStageAttempt(stage_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
            if tracker.getStageInfo(stage_id)
        ]
        assert (
            sum(stage.status().name() == "COMPLETE" for stage in retained_stages)
            >= status_store.job(job_id).numCompletedStages()
        )
        stages |= {stage.stageId(): stage for stage in retained_stages}
    return list(stages.values())


def count_shuffled_rows(spark, job_ids):
    """Return the total shuffle write records of the given Spark jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job_ids)
    )


def count_scanned_rows(spark, job_ids):
    """Return the number of rows the given Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, job_ids))


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, "counted")
    yield job_ids
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
