"""Validation of raw estate documents.

All bodies below are made up for the test; names, emails and ids are invented.
"""

import datetime as dt
import json

import pytest

from trestle.plans import documents as P
from trestle.sources.catalog import ESTATE_DOCS_SCHEMA

OID = "65c396d0000000000000013c"
T0 = "2025-03-08T19:35:22.071Z"


def user(**kw):
    d = {"full_name": "Ama Test", "email": "ama@example.test", "role": "AGENT", "created_at": T0}
    d.update(kw)
    return d


def prop(**kw):
    d = {"title": "House", "description": "Nice", "type": "HOUSE", "status": "FOR_SALE",
         "bedrooms": 3, "price": 100, "amenities": ["Garden"], "images": [],
         "address": {"street": "1 St", "city": "Accra", "state": "GA", "postal_code": None,
                     "country": "GH"},
         "location": {"type": "Point", "coordinates": [-0.1667, 5.6167]},
         "agent_id": OID, "created_at": T0}
    d.update(kw)
    return d


DOCS = [
    (1, "users", user()),
    (2, "users", user(phone=12, email="b@example.test")),
    (3, "users", user(phone=None, email="c@example.test")),
    (4, "users", user(role="client", email="d@example.test")),
    (5, "users", user(email="a b@@c.d")),
    (6, "users", user(email="bad-address")),
    (7, "users", user(full_name="", email="e@example.test")),
    (8, "users", user(full_name=" ", email="f@example.test")),
    (9, "properties", prop(bedrooms=2.5)),
    (10, "properties", prop(bedrooms=-1, price=-5)),
    (11, "properties", prop(amenities=["a", None])),
    (12, "properties", prop(location={"type": "Point", "coordinates": [1.0]})),
    (13, "properties", prop(location={"type": "Point", "coordinates": [1.0, 91.0]})),
    (14, "properties", prop(address={"street": "1", "state": "x", "country": "y"})),
    (15, "properties", prop(title=12, extra_field="kept")),
    (16, "properties", prop(type="house")),
    (17, "inquiries", {"property_id": OID, "name": "K", "email": "k@example.test", "phone": None,
                       "message": "hi", "status": "NEW", "created_at": T0}),
    (18, "inquiries", {"property_id": OID, "name": "K", "email": "k@example.test",
                       "message": "hi", "status": "NEW", "created_at": "2025-13-01T00:00:00Z"}),
    (19, "appointments", {"property_id": OID, "agent_id": OID, "scheduled_at": T0,
                          "attendee_name": "K", "created_at": T0}),
    (20, "users", user(full_name="Other Test", email="ama@example.test")),
    (21, "properties", prop(location={"type": "point", "coordinates": [1.0, 2.0]})),
    (22, "properties", prop(amenities=None)),
]
RAW = [(23, "users", "null"), (24, "users", "[1]"), (25, "inquiries", '"x"'),
       (26, "appointments", '{"property_id":'), (27, "properties", "{}")]


@pytest.fixture()
def docs_dir(spark, tmp_tables):
    rows = [(seq, coll, json.dumps(body), dt.datetime(2025, 1, 1)) for seq, coll, body in DOCS]
    rows += [(seq, coll, body, dt.datetime(2025, 1, 1)) for seq, coll, body in RAW]
    # a resent copy of document 1, received later
    rows.append((28, "users", json.dumps(user()), dt.datetime(2025, 1, 2)))
    spark.createDataFrame(rows, ESTATE_DOCS_SCHEMA).write.parquet(f"{tmp_tables}/estate_docs.parquet")
    return tmp_tables


def hits(spark, fn, d):
    return {(r.doc_seq, r.path) for r in fn(spark, d).collect()}


def test_types(spark, docs_dir):
    got = hits(spark, P.validate_types, docs_dir)
    assert {(2, "phone"), (3, "phone"), (9, "bedrooms"), (15, "title"), (18, "created_at")} <= got
    assert {(23, "$"), (24, "$"), (25, "$"), (26, "$")} <= got
    assert (17, "phone") not in got and (1, "phone") not in got and (27, "$") not in got


def test_required_and_nested(spark, docs_dir):
    req = hits(spark, P.validate_required, docs_dir)
    assert (14, "address.city") in req
    assert {(27, f) for f in ("title", "type", "status", "price", "location", "address",
                              "agent_id", "created_at")} <= req
    assert not any(seq in (23, 24, 25, 26) for seq, _ in req)
    assert hits(spark, P.validate_nested, docs_dir) == {(14, "address.city")}


def test_enum_pattern_length_minimum(spark, docs_dir):
    assert hits(spark, P.validate_enum, docs_dir) == {(4, "role"), (16, "type"), (21, "location.type")}
    assert hits(spark, P.validate_pattern, docs_dir) == {(6, "email")}
    assert hits(spark, P.validate_min_length, docs_dir) == {(7, "full_name")}
    assert hits(spark, P.validate_minimum, docs_dir) == {(10, "bedrooms"), (10, "price")}


def test_arrays_and_points(spark, docs_dir):
    assert hits(spark, P.validate_array, docs_dir) == {(11, "amenities"), (12, "location.coordinates")}
    assert hits(spark, P.validate_geo_point, docs_dir) == {(12, "location"), (13, "location"),
                                                           (21, "location")}


def test_user_email_and_load(spark, docs_dir, tmp_path):
    rep = [tuple(r) for r in P.check_user_email(spark, docs_dir).collect()]
    assert rep == [(20, "ama@example.test", 1)]
    out = {r.doc_seq: r for r in P.load_estate_documents(spark, docs_dir, str(tmp_path / "load")).collect()}
    assert out[1].accepted and out[1]._id is not None and out[1].rules == []
    assert out[28].accepted is False and out[28]._id is None and out[28].rules is None
    assert out[20].rules == ["check_user_email"]
    assert out[10].rules == ["validate_minimum"]
    assert out[12].rules == ["validate_array", "validate_geo_point"]
    assert out[23].rules == ["validate_types"]
    accepted = [r for r in out.values() if r.accepted]
    assert all(r._id is not None for r in accepted)
    props = spark.read.parquet(str(tmp_path / "load" / "properties"))
    p22 = props.where("doc_seq = 22").first()
    assert p22.amenities is None and p22.address.city == "Accra"
    assert props.where("doc_seq = 15").count() == 0
    rejected = spark.read.parquet(str(tmp_path / "load" / "rejected"))
    assert rejected.count() == sum(1 for r in out.values() if r.rules)


def test_document_ids_are_content_hashes(spark, docs_dir):
    import hashlib
    ids = {r.doc_seq: r._id for r in P.assign_document_ids(spark, docs_dir).collect()}
    body = json.dumps(user())
    assert ids[1] == hashlib.sha256(("users:" + body).encode()).hexdigest()[:24]
    assert ids[1] == ids[28]


def test_times_and_offsets(spark, docs_dir):
    times = {r.doc_seq: r for r in P.parse_document_times(spark, docs_dir).collect()}
    assert times[18].created_at is None
    assert times[19].scheduled_at == dt.datetime(2025, 3, 8, 19, 35, 22, 71000)
    offs = {r.doc_seq: r for r in P.viewing_offsets(spark, docs_dir).collect()}
    assert set(offs) == {17}
    assert offs[17].proposed_at - offs[17].created_at == dt.timedelta(hours=72)
