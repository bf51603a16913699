"""Shared test helpers."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from flightlens.sources.tables import SCHEMAS
from flightlens.storage.formats import create_small_table

DEFAULT_FLIGHT = {
    "flight_date": "2020-03-02",
    "airline": "AA",
    "origin": "AAA",
    "dest": "BBB",
    "crs_dep_time": "0930",
    "arr_delay_minutes": "0",
    "cancelled": "0.00",
    "diverted": "0.00",
}


def table(spark, name: str, *records: dict) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Fields omitted from a record are null."""
    schema = SCHEMAS[name]
    return create_small_table(
        spark,
        [[record.get(field) for field in schema.names] for record in records],
        schema.toDDL(),
    )


def create_raw_flights(spark, *overrides: dict) -> DataFrame:
    """Create one raw flight per dict of overrides to DEFAULT_FLIGHT, with IDs starting at 1."""
    records = (
        {"flight_id": flight_id, **DEFAULT_FLIGHT, **override}
        for flight_id, override in enumerate(overrides, 1)
    )
    return table(spark, "flights_raw", *records)


def create_data_dir(path: Path, **tables: DataFrame) -> str:
    """Write each table as a Parquet file under `path` and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), path / f"{name}.parquet")
    return str(path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def approx_rows(*expected: tuple) -> list:
    """Return the expected rows with each float wrapped in pytest.approx."""
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


def collect_column_by_id(
    df: DataFrame, column: str, id_column: str = "flight_id"
) -> list:
    """Collect a column's values, ordered by the ID column."""
    return [value for _, value in rows(df, id_column, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types, null counts and rows match, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = (
        arrow_table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)
        for arrow_table in (actual, expected)
    )
    for name in actual.columns:
        if actual[name].dtype == float:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), (
                actual[name].compare(expected[name]).head()
            )


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by brute force, comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((margins > 0).mean() + (margins == 0).mean() / 2)


def average_precision(labels, scores) -> float:
    """Compute average precision directly from its definition."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularized logistic regression, solved in memory to full precision with Newton's method."""

    def __init__(self, train: pd.DataFrame, features):
        self.features = list(features)
        values = train[self.features]
        labels = train["delayed"].to_numpy(float)
        self.mean = values.mean()
        self.scale = values.std(ddof=0).where(values.nunique() > 1, 1.0)
        design_matrix = self.design(train)
        weights = 0.5 / np.where(labels == 1, labels.mean(), 1 - labels.mean())
        penalty = np.diag([1.0] * len(self.features) + [0.0])
        self.terms = np.zeros(design_matrix.shape[1])
        for _ in range(30):
            probs = self.probability(design_matrix)
            gradient = (
                design_matrix.T @ (weights * (probs - labels)) + penalty @ self.terms
            )
            self.terms -= np.linalg.solve(
                (design_matrix.T * weights * probs * (1 - probs)) @ design_matrix
                + penalty,
                gradient,
            )

    def design(self, flights: pd.DataFrame) -> np.ndarray:
        return (
            ((flights[self.features] - self.mean) / self.scale)
            .assign(intercept=1.0)
            .to_numpy(float)
        )

    def score(self, flights: pd.DataFrame) -> np.ndarray:
        return self.probability(self.design(flights))

    def probability(self, design_matrix: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(design_matrix @ self.terms / 2)) / 2
