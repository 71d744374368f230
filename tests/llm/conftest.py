import pytest

from stayrisk.llm.tokenizer import Vocabulary
from stayrisk.operators import joins
from tests.support import sql_settings


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate large, skewed inputs by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
