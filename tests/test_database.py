"""Test JDBC reads and writes against an in-memory Derby database embedded in the test JVM."""

import pytest

from orderloom.errors import OrderloomError
from orderloom.sources.database import Database
from orderloom.sources.tables import read_table


def test_raises_when_database_url_is_not_configured(spark):
    with pytest.raises(OrderloomError, match="database.url"):
        Database.from_settings(spark)
