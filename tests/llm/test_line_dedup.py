from collections import Counter

from cleanmart.llm.line_dedup import dedup_lines, strip_common_lines
from tests.helpers import assert_same_rows
from tests.llm.samples import ascii_lower, make_edge_case_docs, generate_text, table


def brute_force_dedup(docs, min_documents, min_chars=1):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    doc_freq = Counter(
        k for k, _ in {(normalize(line), i) for i, lines in doc_lines for line in lines}
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < min_chars or doc_freq[normalize(x)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_corpus():
    variants = [
        "Accept cookies",
        " accept COOKIES\r",
        "\taccept cookies\x0b",
        "accept cookies ",
    ]
    docs = [
        (i, f"{generate_text(i, 5)}\n{variants[i % 4]}\n\n{'ÉÉé'[i % 3]}\n")
        for i in range(5)
    ]
    docs += [
        (20, "accept cookies"),
        (21, "echo\necho\necho"),
        (22, "echo"),
        (22, "echo\n!"),
    ]
    return [
        *docs,
        (None, "x\nAccept cookies"),
        (23, "a\naccept cookies\n" * 20_000),
        *make_edge_case_docs(),
    ]


def test_matches_brute_force(spark, scale):
    assert_same_rows(
        dedup_lines(table(spark, make_corpus()), 3), brute_force_dedup(make_corpus(), 3)
    )


def test_preserves_lines_shorter_than_min_chars(spark):
    assert_same_rows(
        dedup_lines(table(spark, make_corpus()), 3, 2),
        brute_force_dedup(make_corpus(), 3, 2),
    )


def test_strip_common_lines_preserves_rows_and_columns(spark):
    docs_df = table(spark, [(1, "ad\na"), (2, "AD"), (3, None), (3, None)])
    stripped_df = strip_common_lines(docs_df, 2)
    assert stripped_df.columns == docs_df.columns
    assert_same_rows(
        stripped_df.select("doc_id", "text"), [(1, "a"), (2, ""), (3, None), (3, None)]
    )


def test_plan_has_no_python_udfs(spark, capsys):
    dedup_lines(table(spark, make_corpus()[:5])).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_empty_table(spark):
    assert dedup_lines(table(spark, [])).isEmpty()
