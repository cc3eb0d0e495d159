from cleanmart.operators import entities
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, create_indexed_df, rows

CHAINED_NAMES = ["abcdefgh", "abcdefghijkl", "abcdefghij"]


def orders(spark, data):
    return create_indexed_df(spark, data, "invoice int, who string")


def names(spark, values):
    return orders(spark, [(None, value) for value in values])


def test_ranks_names_by_length_then_first_occurrence(spark):
    ranked = entities.rank_by_length(
        names(spark, ["b", "ccc", "a", "b", None]), "who", "at"
    )
    assert_same_rows(ranked, [(1, "ccc"), (2, "b"), (3, "a")])


def test_clusters_are_not_transitive(spark, scale):
    clusters = entities.cluster_names(names(spark, CHAINED_NAMES), "who", "at")
    assert_same_rows(
        clusters, zip(CHAINED_NAMES, ["abcdefgh", "abcdefghijkl", "abcdefghijkl"])
    )


def test_name_chains_link_clusters_transitively(spark, scale):
    chains = entities.find_name_chains(
        names(spark, [*CHAINED_NAMES, "alone"]), "who", "at"
    )
    linked = [(name, "abcdefgh", 3, 2) for name in CHAINED_NAMES]
    assert_same_rows(chains, [*linked, ("alone", "alone", 1, 1)])


def test_longest_variant_of_same_tokens_is_cluster_leader(spark):
    variants = [
        " " * (i % 7) + "Hale" + " " * (1 + i // 7) + "Rowan" for i in range(70)
    ]
    clusters = entities.cluster_names(
        names(spark, ["Rowan Hale", *variants]), "who", "at"
    )
    assert {leader for _, leader in rows(clusters)} == {variants[-1]}


def test_group_corrections_apply_globally_without_chaining(spark):
    data = [
        (1, "Al"),
        (1, "Alex"),
        (2, "Alex"),
        (2, "Alexis"),
        (None, "Al"),
        (None, "Alexander"),
    ]
    unified = entities.unify_by_group(orders(spark, data), "who", "invoice", "at")
    expected = ["Alex", "Alexis", "Alexis", "Alexis", "Alex", "Alexander"]
    assert_same_rows(unified.drop("invoice"), enumerate(expected))


def test_conflicting_corrections_resolve_to_highest_group_key(spark):
    data = [(10, "Al"), (10, "Alba"), (9, "Al"), (9, "Alexis")]
    corrections = entities.group_corrections(
        orders(spark, data), "who", "invoice", "at"
    )
    assert_same_rows(corrections, [("Al", "Alba")])


def test_unify_names_uses_stored_row_order_of_arbitrary_table(spark, scale):
    data = [
        ("x", "Rowan Hale"),
        ("y", "Hale Rowan"),
        ("y", "R. H."),
        ("z", "R. H."),
        ("z", None),
    ]
    df = literal_table(spark, data, "basket string, value string")
    assert_same_rows(
        entities.unify_names(df, "value", "basket").drop("value"),
        [
            ("x", "Rowan Hale", "Rowan Hale"),
            ("y", "Rowan Hale", "Rowan Hale"),
            ("y", "R. H.", "Rowan Hale"),
            ("z", "R. H.", "Rowan Hale"),
            ("z", None, None),
        ],
    )
