"""Test the exact operators against their DuckDB reference SQL."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.catalog import get_reference_sql
from quayside.llm import queries
from tests.helpers import assert_same_rows, run_sql
from tests.llm.samples import apply_random_edits, generate_text

QUERIES_WITH_SQL = (
    queries.archived_pages,
    queries.repeat_removal,
    queries.nearest_embeddings,
    queries.document_duplicates,
)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write synthetic tables with null, blank, short and periodic texts, chained edits and ties."""
    tables_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \x0b",
        "A b",
        "a\tB",
        "É b",
        "é b",
        "é" * 100,
        "ж" * 101,
        "ab " * 90,
    ]
    texts += [generate_text(rng, 120, "lé")] * 2
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    vectors = [None, [1.0, None], [float("nan"), 1.0]]
    vectors += [[rng.randint(-3, 3) / 300 for _ in range(2)] for _ in range(110)]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {"page_id": range(len(texts)), "url": texts, "html": texts},
        "embeddings": {"vec_id": range(len(vectors)), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    tables_dir = request.getfixturevalue(tables)
    result, (columns, rows) = query(spark, tables_dir), run_sql(
        get_reference_sql(query), tables_dir
    )
    assert result.columns == columns
    assert_same_rows(result, rows)
