import pytest

from starsift.operators import joins
from starsift.workspace import Scratch
from tests.support import configured


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling broadcast joins and lowering the hot-key threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PORTION", 10)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param != "small":
        request.getfixturevalue(request.param)


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as workspace:
        yield workspace
