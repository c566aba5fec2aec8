"""Sanctions lists delivered again.  The lists are made up for the test."""

import json
from datetime import datetime

from ledgerline.plans.list_versions import land_lists, read_deliveries, read_listed_entities

LISTS = "position int, path string, modified_at timestamp, publisher_version string, published_at timestamp, content binary"


def deliver(spark, *lists):
    at = datetime(2025, 1, 1)
    return spark.createDataFrame([
        (i, f"list-{i}", at, version, at, "".join(json.dumps({"id": e, "schema": "Person", "caption": e}) + "\n" for e in entities).encode())
        for i, (version, entities) in enumerate(lists, 1)
    ], LISTS)


def outcomes(spark, lake):
    return [(r.publisher_version, r.outcome, r.entities_landed) for r in read_deliveries(spark, lake).orderBy("delivery_number").collect()]


def test_a_version_keeps_the_content_that_came_first(spark, scratch):
    land_lists(deliver(spark, ("v1", "ab"), ("v2", "abcc"), ("v1", "abx"), ("v3", "ab")), scratch)
    first = [("v1", "new", 2), ("v2", "new", 3), ("v1", "refused", 0), ("v3", "duplicate_content", 0)]
    assert outcomes(spark, scratch) == first
    # A refused content may land under a version of its own, and a version stays free while only copies came under it.
    again = deliver(spark, ("v2", "z"), ("v4", "abx"), ("v3", "y"), ("v4", "abx"))
    land_lists(again, scratch)
    assert outcomes(spark, scratch)[4:] == [("v2", "refused", 0), ("v4", "new", 3), ("v3", "new", 1), ("v4", "duplicate_content", 0)]
    land_lists(again, scratch)
    assert not any(outcome == "new" for _, outcome, _ in outcomes(spark, scratch)[8:])
    assert [r.delivery_number for r in read_deliveries(spark, scratch).orderBy("delivery_number").collect()] == list(range(1, 13))
    stored = {(r.publisher_version, r.entity_id) for r in read_listed_entities(spark, scratch).collect()}
    assert stored == {("v1", "a"), ("v1", "b"), ("v2", "a"), ("v2", "b"), ("v2", "c"), ("v4", "a"), ("v4", "b"), ("v4", "x"), ("v3", "y")}


def test_lists_without_version_or_entities(spark, scratch):
    land_lists(deliver(spark), scratch)
    assert outcomes(spark, scratch) == []
    land_lists(deliver(spark, (None, "a"), ("v1", ""), (None, "b")), scratch)
    assert outcomes(spark, scratch) == [(None, "new", 1), ("v1", "new", 0), (None, "refused", 0)]
