"""Test the built-in corpus queries against their reference SQL and check their physical plans."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from hpcledger.llm import queries
from tests.comparing import assert_same_table

SQL_QUERY_NAMES = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("*.sql")
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = pa.table(connection.sql(queries.read_reference_sql(name)))
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name, unwanted",
    [
        ("personal_data", "Exchange|Python"),
        ("document_licenses", "Python|NestedLoop|Cartesian"),
        ("source_mix", "Python|SinglePartition"),
        ("benchmark_overlap", "Exchange|(?s:EvalPython.*EvalPython)"),
        ("quality_scores", "Exchange|(?s:EvalPython.*EvalPython)"),
    ],
)
def test_physical_plan_avoids_expensive_operators(
    spark, data_dir, capsys, name, unwanted
):
    getattr(queries, name)(spark, data_dir).explain()
    assert not re.search(unwanted, capsys.readouterr().out)
