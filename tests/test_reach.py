"""Neighbourhoods around busy vertices against a search over all trails, on graphs made up for the test."""

from __future__ import annotations

import random

import pytest
from simgraph.plans.search_jobs import hybrid_query, hybrid_query_deep


def test_deep_query_holds_the_direct_neighbours(spark, sf0001):
    deep = {(r.request_id, r.rank): r for r in hybrid_query_deep(spark, sf0001).collect()}
    direct = hybrid_query(spark, sf0001).collect()
    assert len(deep) == len(direct) > 0
    for r in direct:
        got = deep[r.request_id, r.rank]
        assert got.id == r.id and set(r.neighbors) <= set(got.neighbors) and got.neighbor_count == len(got.neighbors)
