from itertools import product

import pytest

from cleanmart.queries import codes, streams
from tests import brute_force as brute
from tests.helpers import assert_same_rows, records

CODE_FIELDS = {"catalog": "raw_pcode", "web": "raw_date"}


def load_known_codes(data_dir):
    return brute.get_master_codes(brute.table(data_dir, "product_master"))


def load_field_by_row(data_dir, feed, field, normalize):
    return {
        row["row_no"]: normalize(row[field])
        for row in brute.table(data_dir, f"{feed}_orders")
    }


def count_unknown_codes(data_dir, feed):
    counts = brute.counted(
        load_field_by_row(data_dir, feed, CODE_FIELDS[feed], brute.code).values()
    )
    known = set(load_known_codes(data_dir))
    return {code: count for code, count in counts.items() if code not in known}


def test_similarity_join(spark, data_dir):
    pairs = product(
        count_unknown_codes(data_dir, "catalog"), load_known_codes(data_dir)
    )
    assert_same_rows(
        codes.similarity_join(spark, data_dir),
        brute.find_matching_pairs(pairs, 60, str),
    )


def test_suggest_matches(spark, data_dir):
    known, expected = load_known_codes(data_dir), []
    for feed in CODE_FIELDS:
        counts = count_unknown_codes(data_dir, feed)
        best = brute.find_best_matches(counts, known, 60, str)
        for code, count in counts.items():
            match = (
                (*best[code], known.index(best[code][0]))
                if code in best
                else (None,) * 3
            )
            expected.append((feed, code, count, *match))
    assert_same_rows(codes.suggest_matches(spark, data_dir), expected)


def test_weighted_suggestions_extend_unweighted_matches(spark, data_dir):
    known = load_known_codes(data_dir)
    report = records(codes.suggest_matches_weighted(spark, data_dir))
    assert sorted(
        (row["feed"], row["code"], row["row_count"]) for row in report
    ) == sorted(
        (feed, *item)
        for feed in CODE_FIELDS
        for item in count_unknown_codes(data_dir, feed).items()
    )
    unweighted_matches = brute.find_best_matches(
        {row["code"] for row in report}, known, 60, str
    )
    for row in report:
        if row["code"] in unweighted_matches:
            assert row["score"] >= round(unweighted_matches[row["code"]][1], 9)
        if any(token in known for token in row["code"].split()):
            assert row["suggestion"] in row["code"]


@pytest.mark.parametrize(
    ("query", "feed"),
    [(codes.snap_to_master, "catalog"), (streams.stream_snap_codes, "web")],
)
def test_snap_to_master(spark, data_dir, query, feed):
    known = load_known_codes(data_dir)
    input_codes = load_field_by_row(data_dir, feed, CODE_FIELDS[feed], brute.code)
    mapping = brute.build_master_mapping(input_codes.values(), known)
    statuses = (
        {None: "missing"}
        | dict.fromkeys(known, "known")
        | dict.fromkeys(mapping, "snapped")
    )
    expected = [
        (row_no, mapping.get(code, code), statuses.get(code, "unmatched"))
        for row_no, code in input_codes.items()
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_snap_to_frequent(spark, data_dir):
    labels = load_field_by_row(data_dir, "web", "raw_pcode", brute.label)
    mapping = brute.build_frequent_label_mapping(labels.values(), 50)
    expected = [(row_no, mapping.get(label, label)) for row_no, label in labels.items()]
    assert_same_rows(codes.snap_to_frequent(spark, data_dir), expected)


def test_snap_to_frequent_cased(spark, data_dir):
    labels = load_field_by_row(data_dir, "catalog", "raw_catalog", brute.strip)
    mapping = brute.build_frequent_label_mapping(
        labels.values(), 100, capitals_first=True
    )
    expected = [(row_no, mapping.get(label, label)) for row_no, label in labels.items()]
    assert_same_rows(codes.snap_to_frequent_cased(spark, data_dir), expected)


def test_snap_to_frequent_by_share(spark, data_dir):
    labels = list(
        load_field_by_row(data_dir, "catalog", "raw_catalog", brute.label).values()
    )
    counts = brute.counted(labels)
    threshold = counts.total() // 50
    mapping = brute.build_frequent_label_mapping(labels, threshold)
    expected = [
        (label, count, count > threshold, mapping.get(label, label))
        for label, count in counts.items()
    ]
    assert_same_rows(codes.snap_to_frequent_by_share(spark, data_dir), expected)
