import pytest

from sluiceway.operators import joins
from tests.llm.samples import make_edge_case_rows, table


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Return edge-case documents with extra columns that collide with internal and output names."""
    return table(spark, rows, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture
def as_if_huge(monkeypatch, no_automatic_broadcast):
    """Simulate a corpus whose derived tables are all too large to broadcast."""
    monkeypatch.setattr(
        joins, "size_in_bytes", lambda rows: joins.BROADCAST_LIMIT_BYTES + 1
    )


@pytest.fixture(scope="session")
def hot_docs(spark):
    """Return a skewed corpus: a third of the rows share row 0's text and the rest are unique."""
    text_expr = (
        "if(id % 3 = 0, 'the same', concat_ws(' ', id, md5(string(id)))) AS text"
    )
    return spark.range(63_000, numPartitions=4).selectExpr("id AS doc_id", text_expr)
