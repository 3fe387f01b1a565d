import re
from trestle.functions.documents import OBJECT_ID_PATTERN, parse
from trestle.functions.porter import porter_stem
from trestle.plans.documents import typed_collection


def test_stemming_of_a_very_long_word():
    assert re.fullmatch("y+i?", porter_stem("y" * 5000))


def test_undeclared_fields_keep_their_place_and_type(spark):
    body = ('{"title": "t", "floor": 12, "door": "12", "address": {"city": "c", "landmark": "mill"}, '
            '"location": {"type": "Point", "coordinates": [1, 2], "accuracy": 5}}')
    docs = spark.createDataFrame([("a", 1, "properties", body)], "_id string, doc_seq long, collection string, body string")
    row = typed_collection(docs.withColumn("v", parse("body")), "properties").first()
    assert row.extra == {"floor": "12", "door": '"12"', "address.landmark": '"mill"', "location.accuracy": "5"}
