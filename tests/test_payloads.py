"""Fetched documents are accepted only when strict and well typed."""

from __future__ import annotations

import datetime as dt
import json

from shelfwatch.sources import payloads

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def _doc(**over):
    # Made-up product document for the test.
    doc = {"id": "1000000001", "name": "Mug", "categoryId": "40001", "isInStock": True, "installmentCount": 3,
           "variants": [{"id": "v1", "price": 10.5, "stockCount": 4, "isInStock": True,
                         "attributes": [{"name": "Renk", "id": "8", "value": "Kırmızı"}]}],
           "images": [{"id": "i0", "url": "u", "isMain": True}], "attributes": []}
    doc.update(over)
    return json.dumps(doc)


def _pages(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), "1000000001", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "seq bigint, fetched_at timestamp, request_id string, body string")


def test_acceptance_rules(spark):
    bodies = [
        _doc(),                                             # 1 accepted
        _doc(variants=[{"id": "v1", "price": "10.5"}]),     # 2 string price: rejected
        _doc()[:-20],                                       # 3 cut off: rejected
        "{'id': 'x', 'name': 'single quotes'}",             # 4 single quotes: rejected
        _doc(id=""),                                        # 5 empty id: rejected
        None,                                               # 6 null body: rejected
        json.dumps({"id": "2", "name": "no variants"}),     # 7 accepted, no variants
        _doc(categoryId=40322),                             # 8 number for a string: accepted as text
        json.dumps({"id": "3", "Name": "other case"}),      # 9 key in another case counts as absent
        '{"id": "4", "rating": NaN}',                       # 10 NaN: rejected
        "<html><body>503</body></html>",                    # 11 error page: rejected
        _doc(isInStock="true"),                             # 12 string for a boolean: rejected
    ]
    pages = _pages(spark, bodies)
    accepted = {r.seq: r for r in payloads.parse_products(pages).collect()}
    assert sorted(accepted) == [1, 7, 8, 9]
    assert accepted[7].variant_count == 0 and accepted[7].name == "no variants"
    assert accepted[8].category_external_id == "40322"
    assert accepted[9].name == ""
    assert accepted[1].variant_count == 1 and accepted[1].image_count == 1
    rejected = {r.seq: r.reason for r in payloads.rejected_product_pages(pages).collect()}
    assert sorted(rejected) == [2, 3, 4, 5, 6, 10, 11, 12]
    assert rejected[6] == "null_body" and rejected[5] == "empty_id"


def test_bodies_are_one_object_with_strings_where_strings_belong(spark):
    # Made-up bodies: each has an object, a boolean or an array in a string field, or more than one object.
    bad = [_doc(name={"a": 1}), _doc(id=True), _doc(url=["x"]), _doc(relatedProductIds=[{"id": "x"}]), _doc(brandName=False),
           _doc(variants=[{"id": "v", "attributes": [{"name": "n", "value": {}}]}]), _doc() + " {}", _doc() + "," + _doc(),
           _doc() + '],"x":[' + _doc(), "[" + _doc() + "]", "", "7", '"text"', _doc() + "]}"]
    good = [_doc(name="{}", url="true"), _doc(name=None), _doc(extra={"name": {"id": True}}), _doc(description='"name": {"id": true}'),
            _doc(relatedProductIds=["true", 7, "{}"]), _doc(name=1.5), " " + _doc() + "\n"]
    accepted = {r.seq: r for r in payloads.parse_products(_pages(spark, bad + good)).collect()}
    assert sorted(accepted) == list(range(len(bad) + 1, len(bad) + len(good) + 1))
    assert [accepted[len(bad) + k].name for k in (1, 2, 6)] == ["{}", "", "1.5"]
    listings = [{"products": [{"id": True}]}, {"products": [{"id": {"a": 1}}]}, {"products": [{"id": "a"}]}]
    rows = [(k, T0, "u", "40001", json.dumps(body)) for k, body in enumerate(listings)]
    pages = spark.createDataFrame(rows, "seq bigint, fetched_at timestamp, request_url string, request_id string, body string")
    assert [r.seq for r in payloads.parse_listings(pages).collect()] == [2]


def test_copies_of_a_fetch_count_once(spark):
    pages = _pages(spark, [_doc()]).unionByName(_pages(spark, [_doc()]))
    assert payloads.parse_products(pages).count() == 1


def test_listings_and_trees(spark):
    # Made-up category listing and tree responses.
    rows = [(1, T0, "u", "40001", json.dumps({"products": [{"id": "a"}, {"id": 5}, {"id": "a"}, {}], "totalCount": "x"})),
            (2, T0, "u", "40002", '{"products": [{"id": "b"}'),
            (3, T0, "u", "categories", json.dumps({"categories": [{"id": 1, "name": "Root"},
                                                                  {"id": 2, "name": "Kid", "parentId": 1, "level": 2}]})),
            (4, T0, "u", "categories", json.dumps({"categories": [{"id": "1", "name": "bad id"}]}))]
    pages = spark.createDataFrame(rows, "seq bigint, fetched_at timestamp, request_url string, request_id string, "
                                        "body string")
    listed = [(r.position, r.product_external_id) for r in
              payloads.parse_listings(pages).orderBy("position").collect()]
    assert listed == [(0, "a"), (1, "5"), (2, "a"), (3, "")]
    assert [r.seq for r in payloads.rejected_listings(pages).collect()] == [2]
    tree = {r.external_id: r for r in payloads.parse_categories(pages).collect()}
    assert tree["1"].parent_external_id is None and tree["2"].parent_external_id == "1"
    assert [r.seq for r in payloads.rejected_category_trees(pages).collect()] == [4]
