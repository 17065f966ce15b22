"""Tests for the predefined corpus queries: SQL parity, empty inputs and physical plans."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retailcast.llm import queries, statements
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, table

QUERIES_WITH_SQL = [
    (queries.document_quality, statements.DOCUMENT_QUALITY_SQL),
    (queries.deduplicated_lines, statements.DEDUPLICATED_LINES_SQL),
    (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
]


def write_corpus(output_dir, rows) -> str:
    doc_ids = pa.array(range(len(rows)), pa.int64())
    texts, sources = (pa.array([row[i] for row in rows], pa.string()) for i in (1, 2))
    docs = pa.table({"doc_id": doc_ids, "text": texts, "source": sources})
    pq.write_table(docs, output_dir / "documents.parquet")
    pq.write_table(
        docs.rename_columns(["page_id", "html", "url"]), output_dir / "pages.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS * 3)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query, statement", QUERIES_WITH_SQL, ids=["quality", "lines", "archive"]
)
def test_query_matches_reference_sql(spark, request, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table().to_pandas()
    assert_same_rows(table(query(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.document_quality,
        queries.language_model_scores,
        queries.source_mix,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.packed_pieces,
        queries.personal_data,
        queries.archived_pages,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", [queries.document_quality, queries.personal_data])
def test_rule_based_queries_avoid_python_udfs_and_cross_joins(spark, odd_dir, query):
    plan = query(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
