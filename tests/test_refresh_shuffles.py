"""Test that a refresh does not shuffle unchanged rows or shuffle changed rows twice."""

from unittest.mock import patch

from hazecast.jobs import refresh
from tests.rows import collect_column, make_reading, table


def test_changed_observations_are_aggregated_once(spark, tmp_path):
    with patch.object(
        refresh, "_net_copies", wraps=refresh._net_copies
    ) as net_copies_spy:
        store = refresh.ObservationStore(spark, str(tmp_path))
        store.refresh(table(spark, "readings", [make_reading("o3", 1.0)] * 2))
        assert net_copies_spy.call_count == 1
    assert collect_column(store.read(), "o3") == [1.0, 1.0]
