"""Fixtures for the corpus tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Return a directory containing the smallest sample's documents and labels.

    Edge-case documents are appended, with nulls in every column except ``doc_id`` and ``text``.
    """
    output_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = get_sample_dir("sf0.001")
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_case_rows = [
        {"doc_id": 10_000 + 7 * i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(edge_case_rows, documents.schema)]
    )
    pq.write_table(documents, output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)
