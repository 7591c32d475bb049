import pytest

from tests.llm.corpora import TextGenerator
from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def prose(request):
    return TextGenerator(request.config.getoption("--seed"))


@pytest.fixture(scope="session")
def texts(shop):
    """Return the realistic dataset's document texts, keyed by `doc_id`."""
    return {row["doc_id"]: row["text"] for row in shop.rows("documents")}
