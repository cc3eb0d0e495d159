import random

import numpy as np
import pytest

from cleanmart.llm.decontamination import (
    BLOCK_CHARS,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows
from tests.llm.samples import (
    make_edge_case_docs,
    generate_text,
    table,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (i, generate_text(f"item {i}", num_words))
    for i, num_words in enumerate([5, 9, 16, 30, 45])
]
BENCHMARK_ITEMS += [
    (5, "ha " * 15),
    (6, "too short"),
    (7, None),
    (8, ""),
    (9, "?! " * 30),
    BENCHMARK_ITEMS[1],
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(
        literal_table(spark, items, "item_id bigint, text string")
    )


def folded(text):
    return " ".join(
        "".join(c.lower()[0] if c.isalnum() else " " for c in text or "").split()
    )


def substring_edit_distance(pattern, text):
    """Return the minimum unbanded edit distance from ``pattern`` to any substring of ``text``."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        next_costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min())


def brute_force_contamination(text, rule):
    for item_id, item in dict(BENCHMARK_ITEMS).items():
        item = folded(item)
        last_start = max(len(item) - rule.window, 0)
        windows = [
            item[start : start + rule.window]
            for start in {*range(0, last_start, rule.stride), last_start}
        ]
        edits = min(substring_edit_distance(window, folded(text)) for window in windows)
        if len(item) >= rule.min_chars and edits <= rule.budget(len(windows[0])):
            yield {"item_id": item_id, "edits": edits}


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        index = rng.randrange(len(chars))
        chars[index : index + 1] = rng.choice([[], ["q"], ["q", chars[index]]])
    return "".join(chars)


def make_contaminated_docs():
    rng = random.Random(3)
    for doc_id in range(150):
        item = BENCHMARK_ITEMS[doc_id % 6][1][rng.choice([0, 0, 3, 40]) :] or "x"
        leaked_text = apply_random_edits(
            item, int(len(item) * rng.uniform(0, 0.2)), rng
        )
        prefix, suffix = (
            generate_text(f"{side}{doc_id}", rng.choice([0, 0, 20])) for side in "ab"
        )
        yield doc_id, f"{prefix} {leaked_text.upper() if doc_id % 4 == 0 else leaked_text} {suffix}"


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(window=40, stride=7, error_rate=0.12)]
)
def test_matches_brute_force(spark, rule):
    docs = list(make_contaminated_docs())
    matches = dict(rows(find_contamination(table(spark, docs), benchmark(spark), rule)))
    assert matches == {
        doc_id: list(brute_force_contamination(text, rule)) for doc_id, text in docs
    }
    assert 40 < sum(map(bool, matches.values())) < 140


def test_benchmark_block_size_does_not_affect_matches(spark, scale):
    docs_df = table(spark, make_contaminated_docs())
    single_block_df = find_contamination(docs_df, benchmark(spark))
    multi_block_df = find_contamination(docs_df, benchmark(spark), block_chars=300)
    assert dict(rows(multi_block_df)) == dict(rows(single_block_df))


@pytest.mark.parametrize("block_chars", [BLOCK_CHARS, 700])
def test_drops_only_contaminated_rows(spark, block_chars):
    contaminated_docs = [
        (
            1,
            f"{generate_text(1, 190_000)}\n{BENCHMARK_ITEMS[3][1].replace(' ', ',\n  ')}",
        ),
        (2, "ha " * 100_000),
        (None, BENCHMARK_ITEMS[0][1]),
    ]
    docs_df = table(
        spark, [*make_edge_case_docs(), *contaminated_docs, (3, "too short")]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark), block_chars=block_chars)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [*make_edge_case_docs(), (3, "too short")]
    )


def test_matches_benchmark_item_with_null_id(spark):
    matches_df = find_contamination(
        table(spark, [BENCHMARK_ITEMS[2]]),
        benchmark(spark, [(None, BENCHMARK_ITEMS[2][1])]),
    )
    assert rows(matches_df) == [(2, [{"item_id": None, "edits": 0}])]


def test_empty_tables(spark):
    assert find_contamination(table(spark, []), benchmark(spark)).isEmpty()
    assert rows(
        find_contamination(table(spark, [(1, "ka")]), benchmark(spark, []))
    ) == [(1, [])]
    assert rows(find_contamination(table(spark, [(1, None)]), benchmark(spark))) == [
        (1, [])
    ]


def test_match_rule_rejects_excessive_error_rate():
    with pytest.raises(ValueError):
        MatchRule(error_rate=0.2)
