"""Binary feed values of several schema versions. The names are made up for the test."""

import json

from hypothesis import given
from hypothesis import strategies as st

from changeflow.sources.avro_values import decode, decode_values, encode, encode_values, record_fields

TEXT = ["null", "string"]
OLD = json.dumps({"type": "record", "name": "c", "fields": [{"name": "name", "type": TEXT}, {"name": "fax", "type": TEXT}]})
NEW = json.dumps({"type": "record", "name": "c", "fields": [{"name": "name", "type": TEXT}, {"name": "level", "type": ["string", "null"], "default": "bronze"}]})
FIELDS = {1: record_fields(OLD), 2: record_fields(NEW)}


def test_known_bytes():
    assert encode({"name": "Zoë", "level": None}, 2, FIELDS[2]) == b"\0\0\0\0\2" + b"\x02\x08Zo\xc3\xab" + b"\x02"
    assert encode({"name": None, "level": "x" * 64}, 2, FIELDS[2]) == b"\0\0\0\0\2" + b"\x00" + b"\x00\x80\x01" + b"x" * 64


@given(st.none() | st.text(max_size=200), st.none() | st.text())
def test_round_trip_and_every_cut(name, fax):
    value = encode({"name": name, "fax": fax}, 1, FIELDS[1])
    assert decode(value, FIELDS) == {"name": name, "fax": fax}
    assert all(decode(value[:k], FIELDS) is None for k in range(len(value)))
    assert decode(value + b"\0", FIELDS) is None


def test_reader_schema(spark):
    rows = [(1, "Ann", "123", None, 1), (2, "Bo", None, None, 2), (3, None, None, "gold", 2), (4, "x", "y", "z", None)]
    feed = encode_values(spark.createDataFrame(rows, "id int, name string, fax string, level string, version int"), "version", {1: OLD, 2: NEW})
    broken = spark.createDataFrame([(5, b""), (6, b"\0\0\0\0\x09\0\0"), (7, b"\1\0\0\0\1\0\0")], "id int, value binary")
    good, bad = decode_values(feed.unionByName(broken), {1: OLD, 2: NEW}, current=2)
    assert sorted(map(tuple, good.collect())) == [(1, "Ann", "bronze", False), (2, "Bo", None, False), (3, None, "gold", False), (4, None, None, True)]
    assert sorted(r.id for r in bad.collect()) == [5, 6, 7]
