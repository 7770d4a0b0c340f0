"""Tests for the queries' SQL equivalents, their physical plans, and the CLI."""

import duckdb
import pytest

from stargauge.llm import queries, queries_sql
from stargauge.llm.__main__ import main
from tests.llm.rows import sort_rows, read_parquet_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_substrings, queries_sql.REPEATED_SUBSTRINGS_SQL),
    ],
    ids=["contamination", "substrings"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    result_df = query(spark, sample_data)
    with duckdb.connect() as conn:
        for name in "documents", "benchmark":
            conn.read_parquet(f"{sample_data}/{name}.parquet").create_view(name)
        expected = conn.sql(statement)
        assert (result_df.columns, collect_sorted_rows(result_df)) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.page_texts, queries.toxicity_scores],
)
def test_scan_queries_run_arrow_udf_once_and_shuffle_only_to_repartition(
    spark, sample_data, query
):
    plan = query(spark, sample_data)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 1


def test_cli_writes_all_result_rows(spark, sample_data, tmp_path):
    main(["page_texts", "--data", sample_data, "--output", f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_parquet_rows(sample_data, "pages", "page_id")
    )
