import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def small_texts(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
