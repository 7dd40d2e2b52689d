import pytest

from eventlens.plans import profiles
from tests.oracle import assert_same


@pytest.mark.parametrize("table,col,query", [
    ("profile_messages", "record", profiles.profile_quarantine),
])
def test_quarantine_holds_every_malformed_message(spark, odd, table, col, query):
    from tests.oracle import assert_same
    sql = (f"SELECT msg_offset, {col} FROM {table} "
           f"WHERE NOT CASE WHEN json_valid({col}) THEN json_type({col}) = 'OBJECT' ELSE false END")
    assert assert_same(query(spark, odd), sql, odd) > 0
