"""Tests that reports with a SQL equivalent return the same rows as their DuckDB queries."""

import duckdb
import pytest

from tests.llm.texts import sort_rows
from tillbook.llm import report_sql, reports


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.repeated_passages, report_sql.REPEATED_PASSAGES),
        (reports.benchmark_overlap, report_sql.BENCHMARK_OVERLAP),
        (reports.filter_interactions, report_sql.FILTER_INTERACTIONS),
        (reports.infilling_examples, report_sql.INFILLING_EXAMPLES),
        (reports.similar_document_groups, report_sql.SIMILAR_DOCUMENT_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_duckdb_query(spark, data_root, report, sql):
    data_dir = data_root / "sf0.001"
    result = report(spark, str(data_dir))
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert sort_rows(result.collect()) == sort_rows(expected.fetchall())
