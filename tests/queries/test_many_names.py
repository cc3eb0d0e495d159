"""Name tables too large to broadcast give the same results without shuffling name signatures."""

import pytest

from cleanmart.operators import candidates, length_tiles, shortlist
from cleanmart.queries.catalog import all_queries
from tests.helpers import assert_same_rows, rows


@pytest.fixture
def check_in_tiles(spark, odd_dir, monkeypatch):
    def check(query_name, use_shortlists=False):
        query = all_queries()[query_name]
        expected = rows(query(spark, odd_dir))
        if not use_shortlists:
            monkeypatch.setattr(shortlist, "MAX_SHORTLIST_BYTES", 0)
        monkeypatch.setattr(candidates, "fits_broadcast", lambda *_: False)
        monkeypatch.setattr(length_tiles, "TILE_CHARACTERS", 100)
        monkeypatch.delattr(candidates, "bucket_join")
        assert expected
        assert_same_rows(query(spark, odd_dir), expected)

    return check


def test_tiled_suggest_name_merges(check_in_tiles):
    check_in_tiles("suggest_name_merges")


def test_tiled_best_match(check_in_tiles):
    check_in_tiles("best_match")


def test_tiled_cluster_names(check_in_tiles):
    check_in_tiles("cluster_names")


def test_tiled_token_similarity_join(check_in_tiles):
    check_in_tiles("token_similarity_join")


def test_tiled_find_name_chains(check_in_tiles):
    check_in_tiles("find_name_chains")


def test_tiled_similarity_self_join(check_in_tiles):
    check_in_tiles("similarity_self_join")


def test_tiled_clean_web_orders(check_in_tiles):
    check_in_tiles("clean_web_orders", use_shortlists=True)


def test_tiled_unify_names(check_in_tiles):
    check_in_tiles("unify_names")


def test_tiled_enrich_catalog_orders(check_in_tiles):
    check_in_tiles("enrich_catalog_orders", use_shortlists=True)


def test_tiled_run_orders_etl(check_in_tiles):
    check_in_tiles("run_orders_etl", use_shortlists=True)
