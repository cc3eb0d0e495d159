import re
import sys
from functools import partial

from pyspark.sql import functions as F

from cleanmart.functions import delimited, text, values
from tests import brute_force as brute
from tests.helpers import evaluate


def test_handles_all_unicode_whitespace(spark):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert text.WHITE_SPACE == "".join(re.findall(brute.WHITESPACE_PATTERN, all_chars))
    padded = f"{text.WHITE_SPACE}b a{text.WHITE_SPACE}"
    assert evaluate(spark, text.strip, [padded, "\x1fa", None]) == [
        "b a",
        "\x1fa",
        None,
    ]
    assert evaluate(spark, text.is_blank, [text.WHITE_SPACE, "", padded]) == [
        True,
        True,
        False,
    ]


def test_labels_and_codes_are_normalized(spark):
    assert evaluate(spark, text.normalize_label, [" décor\t", "straße"]) == [
        "DÉCOR",
        "STRASSE",
    ]
    assert evaluate(spark, text.normalize_code, [" ty71Oo", None]) == [" TY7100", None]


def test_words_sort_by_code_point(spark):
    assert evaluate(spark, text.sort_words, [" 🌻\xa0ｚ  b\tB ", " "]) == [
        "B b ｚ 🌻",
        "",
    ]


def test_is_all_capitals_requires_a_cased_letter(spark):
    texts = ["TOYS 2", "DÉCOR", "DéCOR", "22", "雑貨"]
    assert evaluate(spark, text.is_all_capitals, texts) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_limit_length_returns_null_instead_of_truncating(spark):
    assert evaluate(
        spark, partial(text.limit_length, max_length=2), ["🌻🌻", "abc"]
    ) == ["🌻🌻", None]


def test_replacements_do_not_chain(spark):
    replace = partial(values.replace_values, mapping={"a": "b", "b": "c"})
    assert evaluate(spark, replace, ["a", "b", "ab", None]) == ["b", "c", "ab", None]


def test_unmapped_values_encode_as_default(spark):
    encode = partial(values.encode_values, mapping={"WEB": 1}, default=0)
    assert evaluate(spark, encode, ["WEB", "web", None]) == [1, 0, 0]


def test_splits_fields_and_rejects_malformed_quoting(spark):
    def parse(line):
        fields = delimited.split_fields(line, ";")
        parsed = F.array(
            *(delimited.field_value(fields, position) for position in range(3))
        )
        return F.when(delimited.is_well_quoted(line, fields, ";"), parsed)

    # Synthetic edge cases and malformed lines.
    cases = {
        'a;"b;""c"""; \\': ["a", 'b;"c"', " \\"],
        ';"";"NA"': [None, None, None],
        'na;"""";NA ': ["na", '"', "NA "],
        "short": ["short", None, None],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000, None, None],
        'a;"b;c': None,
        'a;b"c': None,
        'a; "b"': None,
        '"a"b;c': None,
    }
    assert evaluate(spark, parse, list(cases)) == list(cases.values())
