"""Test that the text queries match their DuckDB SQL equivalents on the columns expressible in SQL."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopwright.llm import equivalent_sql, queries
from tests.llm.support import generate_text
from tests.support.compare import assert_same_table

SQL_BY_QUERY = {
    queries.exact_copy_groups: equivalent_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_copy_groups: equivalent_sql.NEAR_DUPLICATE_GROUPS,
    queries.quality_verdicts: equivalent_sql.TEXT_STATISTICS,
    queries.language_model_scores: equivalent_sql.UNIGRAM_SCORES,
    queries.source_mix: equivalent_sql.SOURCE_TARGETS,
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    edge_cases = [
        None,
        "",
        " \n",
        "a\xa0b",
        "a\vb",
        "A  B",
        "É",
        "é",
        "x x x x",
        "a b c\na b c\r\n\n\na b c",
        "🙂#< >",
    ]
    texts = edge_cases + [generate_text(i % 20, 55 + i // 2) for i in range(60)]
    sources = [
        "A",
        "A",
        *(("big", "big", "big", "Zed", "é", None)[i % 6] for i in range(2, len(texts))),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table = pa.table(
        {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": ["aa"] * len(texts),
            "source": sources,
        }
    )
    pq.write_table(table, corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_equivalent_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.sql(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(
        query(spark, corpus).select(*expected.column_names).toArrow(), expected
    )
