"""Test each built-in job against its reference SQL, on the provided tables and on generated edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hpcledger.plans.catalog import discover_jobs
from hpcledger.plans.statements import has_statement
from hpcledger.store.parquet import Store
from tests.awkward import generate_edge_case_dumps, generate_edge_case_readings
from tests.building import write_input_tables
from tests.comparing import assert_same_table, run_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
CASES = [(name, dataset) for dataset in ("given", "awkward") for name in JOBS_WITH_SQL]

# Physical plan operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


def find_unscalable_operators(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory):
    """Map each selected case to a future of its results and plan check. Cases run concurrently since each barely uses one core."""
    edge_case_dir = write_input_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_readings(seed=1),
        **generate_edge_case_dumps(seed=1),
    )
    dataset_dirs = {"given": data_dir, "awkward": edge_case_dir}

    def write_with_plan_check(store, table, df, folder):
        assert find_unscalable_operators(df) == [], f"in a write to {table.name}"
        original_write(store, table, df, folder)

    def run_case(name, dataset):
        result_df = JOBS[name](spark, dataset_dirs[dataset])
        actual = result_df.toArrow()
        return (
            actual,
            run_reference_sql(name, dataset_dirs[dataset]),
            find_unscalable_operators(result_df),
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    original_write = Store._write
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "_write", write_with_plan_check)
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(outcomes, case):
    actual, expected, unscalable_operators = outcomes[case].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
    assert unscalable_operators == []


def test_quarantine_contains_exactly_the_rejected_records(spark, data_dir):
    rejects_df = JOBS["feed_rejects"](spark, data_dir)
    assert rejects_df.filter("raw IS NULL").isEmpty()
    normalized_df = rejects_df.withColumn(
        "raw", F.when(F.col("feed").isin("account", "quota"), F.col("raw"))
    )
    assert_same_table(
        normalized_df.toArrow(), run_reference_sql("refused_places", data_dir)
    )


@pytest.mark.parametrize(
    "other",
    [
        {"id": ["A"], "su": [1.0]},
        {"id": ["a"], "su": [1.001]},
        {"id": ["a"], "su": [1]},
        {"su": [1.0], "id": ["a"]},
    ],
)
def test_assert_same_table_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"id": ["a"], "su": [1.0]}), pa.table(other))
