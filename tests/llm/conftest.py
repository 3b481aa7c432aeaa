import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(larger_sample_dir):
    return pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_labels(larger_sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture
def no_broadcasts(monkeypatch, spark):
    """Disable broadcast joins to exercise the shuffle joins used for large results."""
    monkeypatch.setattr("recoloom.llm.corpus.MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
