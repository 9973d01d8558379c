"""Helpers for building inputs and comparing results."""

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from parcelloom.definitions import load_sql, get_sql_definition
from parcelloom.sources.consent_files import ConsentFileLayout
from parcelloom.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the schema of an input table; omitted values are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to a data directory; omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection.sql(sql)


def sql_rows(data_dir: str, name: str) -> list[tuple]:
    """Run one of the library's SQL files and return its rows."""
    return run_sql(data_dir, load_sql(name)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(type(value).__name__, value) for value in floats_last]

    return sorted(rows, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10)
    return left == right


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as a DuckDB query."""
    expected = run_sql(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected.fetchall())


def assert_matches_definition(
    job: Callable, spark: SparkSession, data_dir: str, **options
) -> None:
    """Run a job and compare its result with its SQL definition."""
    assert_matches_sql(
        job(spark, data_dir, **options), data_dir, get_sql_definition(job)
    )


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", buffer.getvalue()
    )


class EventLog:
    """Capture Spark's event log in a `with` block, including plans of writes and materialized steps."""

    def __init__(self, spark: SparkSession, log_dir: Path):
        jvm = spark._jvm
        self._context = spark._jsc.sc()
        self._folder = log_dir
        conf = self._context.getConf().set("spark.eventLog.compress", "false")
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        self.text = ""

    def __enter__(self) -> None:
        self._context.listenerBus().waitUntilEmpty()
        self._listener.start()
        self._context.addSparkListener(self._listener)

    def __exit__(self, *_) -> None:
        self._context.listenerBus().waitUntilEmpty()
        self._context.removeSparkListener(self._listener)
        self._listener.stop()
        self.text = (self._folder / "events").read_text(encoding="utf-8")

    @property
    def rows_read(self) -> int:
        """Total number of rows read from files across all tasks."""
        counts = re.findall(
            r'"Input Metrics":{"Bytes Read":\d+,"Records Read":(\d+)', self.text
        )
        return sum(map(int, counts))

    @property
    def rows_shuffled(self) -> int:
        """Total number of shuffle records written across all tasks."""
        return sum(map(int, re.findall(r'"Shuffle Records Written":(\d+)', self.text)))

    @property
    def largest_shuffle_read(self) -> int:
        """Maximum number of shuffle records read by a single task."""
        return max(map(int, re.findall(r'"Total Records Read":(\d+)', self.text)))

    @property
    def largest_broadcast(self) -> int:
        """Row count of the largest table broadcast for a join."""
        events = [json.loads(line) for line in self.text.split("\n") if line]
        accumulators = dict(
            update for event in events for update in event.get("accumUpdates", [])
        )
        nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
        max_rows = 0
        while nodes:
            node = nodes.pop()
            nodes += node["children"]
            if node["nodeName"] == "BroadcastExchange":
                metric_ids = {
                    metric["name"]: metric["accumulatorId"]
                    for metric in node["metrics"]
                }
                max_rows = max(
                    max_rows, accumulators.get(metric_ids["number of output rows"], 0)
                )
        return max_rows


def make_delivery(**values) -> dict:
    """Build a parcel event row, defaulting to a French delivery to a staffed point in June 2024."""
    defaults = {
        "numero_colis": 1,
        "shipping_id": 1,
        "event_type": "ParcelDelivered",
        "evenement": "ColisLivre",
        "event_date": datetime(2024, 6, 5),
        "event_country": "FR",
        "creation_date": datetime(2024, 6, 1),
        "first_event_date": datetime(2024, 6, 1),
        "delivery_mode": "PUDO",
        "type_point_retrait": "REL",
        "recipient_email": "a@mail.example",
        "recipient_country": "FR",
        "loaded_at": datetime(2024, 6, 5),
    }
    return defaults | values


def table_rows(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to row dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def feed(*documents: dict) -> list[dict]:
    """Build JSON feed rows with sequential message IDs."""
    return [
        {
            "message_id": message_id,
            "doc": json.dumps(doc),
            "loaded_at": datetime(2024, 1, 1),
        }
        for message_id, doc in enumerate(documents)
    ]


def make_file_lines(layout: ConsentFileLayout, *records: str) -> list[dict]:
    """Build the raw lines of one opt-in or opt-out file, including its header."""
    return [
        {"file_name": "list.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate([layout.header, *records], 1)
    ]
