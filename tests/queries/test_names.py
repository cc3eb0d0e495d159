import re
from functools import cache
from itertools import product

from cleanmart.queries import curation, names
from tests import brute_force as brute
from tests.helpers import assert_same_rows, rows

DATA_FOLDERS = ["built", "sf0.01"]


@cache
def web_names(data_dir):
    return brute.get_column(brute.table(data_dir, "web_orders"), "raw_custnum")


@cache
def true_pairs(data_dir):
    return brute.similar_names(web_names(data_dir))


@cache
def true_leaders(data_dir):
    return brute.assign_cluster_leaders(web_names(data_dir))


def test_similarity_self_join(spark, data_dir):
    assert_same_rows(names.similarity_self_join(spark, data_dir), true_pairs(data_dir))


def test_approximate_pairs_have_perfect_precision_and_high_recall(spark, data_dir):
    actual = rows(names.approx_name_pairs(spark, data_dir))
    expected = set(true_pairs(data_dir))
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= max(2, 0.1 * len(expected))
    assert all(score < 100 for _, _, score in false_negatives)


def test_token_similarity_join(spark, data_dir):
    stored_names = brute.get_column(
        brute.table(data_dir, "dw_customers"), "customer_name"
    )
    pairs = product(brute.distinct(web_names(data_dir)), brute.distinct(stored_names))
    assert_same_rows(
        names.token_similarity_join(spark, data_dir),
        brute.find_matching_pairs(pairs, 85),
    )


def test_best_match(spark, data_dir):
    ids_by_name = brute.group_values_by_key(
        brute.table(data_dir, "dw_customers"), "customer_name", "customer_id"
    )
    staged_names = brute.distinct(
        brute.get_column(brute.table(data_dir, "staged_orders"), "custnum")
    )
    new_names = [
        name
        for name in staged_names
        if name not in ids_by_name and re.search(r"[^0-9\s]", name)
    ]
    matches = brute.find_best_matches(new_names, list(ids_by_name), 80)
    expected = [
        (
            (name, ids_by_name[matches[name][0]][0], *matches[name])
            if name in matches
            else (name, None, None, None)
        )
        for name in new_names
    ]
    assert_same_rows(names.best_match(spark, data_dir), expected)


def test_suggest_name_merges(spark, data_dir):
    counts = brute.counted(web_names(data_dir))
    expected = [
        (
            rare,
            counts[rare],
            frequent,
            counts[frequent],
            brute.score_with_cutoff(rare, frequent, 80),
        )
        for rare, frequent in brute.build_frequent_label_mapping(
            web_names(data_dir), 10, 80
        ).items()
    ]
    assert_same_rows(names.suggest_name_merges(spark, data_dir), expected)


def test_cluster_names(spark, data_dir):
    assert_same_rows(
        names.cluster_names(spark, data_dir), true_leaders(data_dir).items()
    )


def test_approximate_clusters_are_valid_and_close_to_exact(spark, data_dir):
    actual = rows(names.approx_cluster_names(spark, data_dir))
    expected = true_leaders(data_dir)
    leader_by_name = dict(actual)
    assert sorted(name for name, _ in actual) == sorted(expected)
    for name, leader in actual:
        assert leader_by_name[leader] == leader and len(leader) >= len(name)
        assert brute.score_with_cutoff(name, leader, 85)
    assert sum(leader != expected[name] for name, leader in actual) <= max(
        2, 0.1 * len(expected)
    )


def test_find_name_chains(spark, data_dir):
    leader_by_name = true_leaders(data_dir)
    expected = [
        (
            name,
            min(component),
            len(component),
            sum(leader_by_name[member] == member for member in component),
        )
        for name, component in brute.components(
            leader_by_name, true_pairs(data_dir)
        ).items()
    ]
    assert_same_rows(names.find_name_chains(spark, data_dir), expected)


def test_unify_names(spark, data_dir):
    orders = [
        {
            "row_no": row["row_no"],
            "inv": brute.whole(row["raw_inv"]),
            "clustered_name": true_leaders(data_dir).get(row["raw_custnum"]),
        }
        for row in brute.table(data_dir, "web_orders")
    ]
    orders = [{**row, "unified_name": row["clustered_name"]} for row in orders]
    expected = brute.replace_values(
        orders, "unified_name", brute.build_group_mapping(orders, "unified_name")
    )
    assert_same_rows(names.unify_names(spark, data_dir), expected)


def test_unify_supplier_names(spark, data_dir):
    master = brute.table(data_dir, "product_master")
    leader_by_name = brute.assign_cluster_leaders(
        brute.get_column(master, "raw_supplier")
    )
    expected = [
        {**row, "supplier": leader_by_name.get(row["raw_supplier"])} for row in master
    ]
    assert_same_rows(names.unify_supplier_names(spark, data_dir), expected)


def test_find_duplicate_customers(spark, data_dir):
    ids_by_name = brute.group_values_by_key(
        brute.table(data_dir, "dw_customers"), "customer_name", "customer_id"
    )
    leader_by_name = brute.assign_cluster_leaders(
        name for name in ids_by_name if re.search("[^0-9]", name)
    )
    fact_counts = brute.counted(
        brute.get_column(brute.table(data_dir, "dw_facts"), "customer_id")
    )
    expected = [
        (
            customer_id,
            name,
            survivor,
            ids_by_name[survivor][0],
            fact_counts[customer_id],
        )
        for name, survivor in (
            (name, leader_by_name.get(name, name)) for name in ids_by_name
        )
        for customer_id in ids_by_name[name]
        if customer_id != ids_by_name[survivor][0]
    ]
    assert expected
    assert_same_rows(curation.find_duplicate_customers(spark, data_dir), expected)
