"""Entity resolution for names, based on string similarity and shared group membership.

The longer of two spellings is assumed to be more complete and is always preferred; ties go to the
first seen. Similarity ignores word order and spacing, but not case or punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import MeasuredDataFrame, checkpoint, measure
from cleanmart.functions.text import sort_words
from cleanmart.operators.frequencies import distinct_values
from cleanmart.operators.graphs import connected_components, edges_from_leaders
from cleanmart.operators.joins import apply_corrections, drop_noop_corrections
from cleanmart.operators.minhash import approx_similar_rows
from cleanmart.operators.ordering import assign_ids
from cleanmart.operators.remembered import find_similar_rows_cached
from cleanmart.operators.similarity import similar_rows
from cleanmart.operators.skew import lookup


def rank_by_length(df: DataFrame, column: str, order: str) -> DataFrame:
    """Return the distinct names with their 1-based ``rank`` in clustering order."""
    names = distinct_values(df, column, order=order)
    return assign_ids(names, [_name_sort_key(column)], "rank").select("rank", column)


def cluster_names(
    df: DataFrame,
    column: str,
    order: str,
    cutoff: int = 85,
    approximate: bool = False,
    memory: str | None = None,
) -> DataFrame:
    """Build a correction table that maps every distinct name to its cluster leader.

    Clustering is greedy, longest name first: each unassigned name becomes the leader of all
    unassigned names similar to it. Clusters are not transitive: a name that is similar only to a
    follower starts its own cluster. ``approximate`` may miss a few similar pairs, but produces no
    false positives. In exact mode, a recurring job can pass a cache directory as ``memory`` so
    that only new names are compared.
    """
    spellings = _rank_spellings(df, column, order)
    return _assign_leaders(
        spellings, _build_similarity_graph(spellings, cutoff, approximate, memory)
    )


def group_corrections(df: DataFrame, column: str, group: str, order: str) -> DataFrame:
    """Build a correction table that maps the other names in each group to its longest name.

    A name that is replaced in several groups uses the replacement from the highest group key.
    """
    return _group_corrections(_group_memberships(df, column, group, order))


def unify_by_group(df: DataFrame, column: str, group: str, order: str) -> DataFrame:
    """Apply ``group_corrections`` to the whole table in a single pass, without chaining."""
    corrections = group_corrections(df, column, group, order)
    return apply_corrections(df, column, corrections, salt_by=order)


def name_corrections(
    df: DataFrame,
    column: str,
    group: str,
    order: str,
    cutoff: int = 85,
    approximate: bool = False,
    memory: str | None = None,
) -> DataFrame:
    """Build a correction table in two passes: ``cluster_names``, then ``group_corrections``.

    The table lists every distinct name, and ``leader`` holds the result of the first pass.
    """
    members = _group_memberships(df, column, group, order)
    clusters = measure(
        cluster_names(members, "value", "first_seen", cutoff, approximate, memory)
    )
    clustered_members = apply_corrections(
        _filter_multi_name_groups(members), "value", drop_noop_corrections(clusters.df)
    )
    second_pass = _group_corrections(checkpoint(clustered_members))
    first_pass = clusters.df.withColumn("leader", F.col("replacement"))
    return apply_corrections(first_pass, "replacement", second_pass)


def unify_names(
    df: DataFrame,
    column: str,
    group: str,
    order: str | None = None,
    cutoff: int = 85,
    approximate: bool = False,
) -> DataFrame:
    """Add ``clustered_name`` and ``unified_name`` from the two passes of ``name_corrections``.

    Without ``order``, ties are broken by physical row order.
    """
    if order is None:
        with_position = checkpoint(
            df.withColumn("_position", F.monotonically_increasing_id())
        )
        unified = unify_names(
            with_position, column, group, "_position", cutoff, approximate
        )
        return unified.drop("_position")
    corrections = name_corrections(df, column, group, order, cutoff, approximate)
    changed = corrections.filter("value != leader OR value != replacement")
    output_columns = ["clustered_name", "unified_name"]
    name_mapping = changed.select("value", "leader", "replacement").toDF(
        column, *output_columns
    )
    joined = lookup(df, name_mapping, column, salt_by=order)
    return joined.withColumns(
        {name: F.coalesce(name, column) for name in output_columns}
    )


def find_name_chains(
    df: DataFrame, column: str, order: str, cutoff: int = 85
) -> DataFrame:
    """Group the distinct names by connected component of the similarity graph.

    Each name gets its ``group_name`` (the smallest member), ``group_size`` and ``leader_count``.
    Multiple leaders mean that ``cluster_names`` split what may be one entity.
    """
    spellings = _rank_spellings(df, column, order)
    edges = _build_similarity_graph(spellings, cutoff, approximate=False)
    clusters = measure(_assign_leaders(spellings, edges))

    # Each cluster is already connected, so only the few edges between clusters need traversing.
    cluster_edges = edges.df.selectExpr(
        "senior_rank.name AS a", "junior_rank.name AS b"
    )
    followers = measure(drop_noop_corrections(clusters.df))
    cluster_edges = apply_corrections(
        apply_corrections(cluster_edges, "a", followers), "b", followers
    )
    names = clusters.df.selectExpr(
        "value", "value = replacement AS leads", "replacement AS chain"
    )
    names = checkpoint(
        apply_corrections(names, "chain", connected_components(cluster_edges))
    )
    component_stats = names.groupBy("chain").agg(
        F.min("value").alias("group_name"),
        F.count("*").alias("group_size"),
        F.count_if("leads").alias("leader_count"),
    )
    # An isolated name is its own group and leader, so it needs no entry in the lookup table.
    return lookup(names, component_stats.filter("group_size > 1"), "chain").select(
        F.col("value").alias(column),
        F.coalesce("group_name", "value").alias("group_name"),
        *(
            F.coalesce(name, F.lit(1)).alias(name)
            for name in ("group_size", "leader_count")
        ),
    )


def _name_sort_key(column: str) -> Column:
    """Build a struct that sorts by descending length, then ``first_seen``, and holds the name."""
    negated_length = (-F.length(column)).alias("shortness")
    return F.struct(negated_length, "first_seen", F.col(column).alias("name"))


def _group_memberships(df: DataFrame, column: str, group: str, order: str) -> DataFrame:
    """Return one row per ``group`` and name (as ``value``), including the null group."""
    rows = df.select(group, column, order).toDF("group", "value", "position")
    members = rows.dropna(subset="value").groupBy("group", "value")
    return checkpoint(members.agg(F.min("position").alias("first_seen")))


def _filter_multi_name_groups(members: DataFrame) -> DataFrame:
    """Keep the members of groups with multiple names, since only those produce corrections."""
    multi_name_groups = (
        members.groupBy("group").count().filter("count > 1").select("group")
    )
    return lookup(
        members, multi_name_groups, "group", "left_semi", salt_by="first_seen"
    )


def _group_corrections(members: DataFrame) -> DataFrame:
    group_stats = members.groupBy("group").agg(
        F.min(_name_sort_key("value"))["name"].alias("replacement"),
        (F.min("value") != F.max("value")).alias("contested"),
    )
    canonical_names = group_stats.filter("contested").drop("contested")
    corrections = lookup(members, canonical_names, "group", "inner").filter(
        "value != replacement"
    )
    return corrections.groupBy("value").agg(
        F.max_by("replacement", "group").alias("replacement")
    )


def _rank_spellings(df: DataFrame, column: str, order: str) -> DataFrame:
    """Return each distinct name's ``rank`` and the sorted ``words`` used for comparison."""
    names = distinct_values(df, column, order=order)
    return checkpoint(
        names.select(
            sort_words(column).alias("words"), _name_sort_key(column).alias("rank")
        )
    )


def _build_similarity_graph(
    spellings: DataFrame, cutoff: int, approximate: bool, memory: str | None = None
) -> MeasuredDataFrame:
    """Build the edge list of the similarity graph.

    Spellings with the same words have the same neighbours and end up in the same cluster. They are
    merged into one node with their best rank, which avoids generating pairs among them.
    """
    nodes = (
        spellings.groupBy("words")
        .agg(F.min("rank").alias("rank"))
        .select("rank", "words")
    )
    if memory and not approximate:
        pairs = find_similar_rows_cached(nodes, "words", cutoff, memory)
    else:
        find_pairs = approx_similar_rows if approximate else similar_rows
        pairs = find_pairs(nodes, "words", cutoff, compare=F.col)
    edges = pairs.selectExpr(
        "least(left, right).words AS senior",
        "least(left, right).rank AS senior_rank",
        "greatest(left, right).words AS junior",
        "greatest(left, right).rank AS junior_rank",
    )
    return measure(edges)


def _assign_leaders(spellings: DataFrame, edges: MeasuredDataFrame) -> DataFrame:
    """Map each name to its best-ranked adjacent leader, or else to the best spelling of its words.

    Most names have no adjacent leader or alternative spelling, so the lookup table omits them.
    """
    adjacent_leaders = edges_from_leaders(edges).select("junior", "senior_rank")
    candidates = spellings.union(adjacent_leaders).groupBy("words")
    leaders = candidates.agg(
        F.min("rank")["name"].alias("leader"), F.count("*").alias("offers")
    )
    joined = lookup(spellings, leaders.filter("offers > 1").drop("offers"), "words")
    return joined.selectExpr(
        "rank.name AS value", "coalesce(leader, rank.name) AS replacement"
    )
