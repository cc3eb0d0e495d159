"""Pure-Python reference implementation of the cleaning rules, used to verify the Spark jobs.

This module is independent of the library. Tables are lists of dicts in feed order.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq

WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
RAW_FIELDS = [
    "raw_id",
    "raw_inv",
    "raw_date",
    "raw_catalog",
    "raw_pcode",
    "raw_qty",
    "raw_custnum",
]
CONTENT_COLUMNS = ["inv", "pcode", "order_ts", "category", "qty", "custnum"]
CATALOG_DATE_FORMATS = ["%m/%y/%d %H:%M:%S"]
WEB_DATE_FORMATS = ["%d/%m/%Y %H:%M:%S", "%d/%m/%Y", "%d/%m/%y %H:%M:%S", "%d/%m/%y"]
INFERRED_DATE_FORMATS = [
    day + time
    for time in (" %H:%M:%S", "")
    for day in ("%m/%d/%Y", "%d/%m/%Y", "%Y-%m-%d")
]
# Known catalog category typos, corrected before frequencies are counted.
TYPO_CORRECTIONS = {
    "PRTS": "PETS",
    "PATS": "PETS",
    "PEST": "PETS",
    "TOSY": "TOYS",
    "GARDNING": "GARDENING",
    "SOFTWARS": "SOFTWARE",
}


def table(data_dir, name):
    data = pq.read_table(f"{data_dir}/{name}.parquet")
    return data.sort_by(
        [(column, "ascending") for column in data.column_names[:2]]
    ).to_pylist()


def get_column(rows, name):
    return [row[name] for row in rows]


def distinct(values):
    return [value for value in dict.fromkeys(values) if value is not None]


def counted(values):
    return Counter(value for value in values if value is not None)


def replace_values(rows, name, mapping):
    return [{**row, name: mapping.get(row[name], row[name])} for row in rows]


def complete(rows, required_columns):
    return [
        row for row in rows if all(row[name] is not None for name in required_columns)
    ]


def strip(text):
    return text and re.sub(
        rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\Z", "", text
    )


def label(text):
    return text and strip(text.upper())


def code(text):
    return text and text.upper().replace("O", "0")


def numeral(text):
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return Decimal(text) if text and re.fullmatch(pattern, text, re.ASCII) else None


def whole(text):
    value = numeral(text)
    fits_int64 = value is not None and -(2**63) <= value < 2**63
    return int(value) if fits_int64 and value == int(value) else None


def money(text):
    value = numeral(text)
    if value is None or not Decimal("-99999999.995") < value < Decimal("99999999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def timestamp(text, formats):
    if text and re.fullmatch(r"[0-9/-]+( [0-9:]+)?", text):
        for fmt in formats:
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                continue
    return None


def lcs_length(left, right):
    previous = [0] * (len(right) + 1)
    for left_char in left:
        current = [0]
        for index, right_char in enumerate(right):
            match_length = previous[index] + 1 if left_char == right_char else 0
            current.append(max(match_length, previous[index + 1], current[index]))
        previous = current
    return previous[-1]


def similarity_ratio(left, right):
    return (
        200 * lcs_length(left, right) / (len(left) + len(right))
        if left or right
        else 100.0
    )


@cache
def sorted_words(text):
    return " ".join(sorted(word for word in re.split(WHITESPACE_PATTERN, text) if word))


@cache
def _char_multiset(text):
    return frozenset(
        (char, i) for char, count in Counter(text).items() for i in range(count)
    )


def score_with_cutoff(left, right, cutoff, compare=sorted_words):
    """Return the similarity score, or None if it is below the cutoff.

    Character overlap gives an upper bound on the score, which prunes most pairs.
    """
    left, right = compare(left), compare(right)
    if 200 * len(_char_multiset(left) & _char_multiset(right)) < cutoff * (
        len(left) + len(right)
    ):
        return None
    score = similarity_ratio(left, right)
    return score if score >= cutoff else None


def find_matching_pairs(pairs, cutoff, compare=sorted_words):
    scored = (
        (left, right, score_with_cutoff(left, right, cutoff, compare))
        for left, right in pairs
    )
    return [pair for pair in scored if pair[2] is not None]


def similar_names(names, cutoff=85):
    return find_matching_pairs(combinations(sorted(distinct(names)), 2), cutoff)


def find_best_matches(values, choices, cutoff, compare=sorted_words):
    """Return the best matches as ``{value: (choice, score)}``, breaking ties by earliest choice."""
    best = {}
    pairs = ((value, choice) for value in values for choice in choices)
    for value, choice, score in find_matching_pairs(pairs, cutoff, compare):
        if value not in best or score > best[value][1]:
            best[value] = (choice, score)
    return best


def get_master_codes(master):
    return distinct(map(code, get_column(master, "raw_pcode")))


def build_master_mapping(codes, master_codes):
    best = find_best_matches(
        set(distinct(codes)) - set(master_codes), master_codes, 60, compare=str
    )
    return {value: choice for value, (choice, _) in best.items()}


def build_frequent_label_mapping(labels, min_count, cutoff=60, capitals_first=False):
    counts = counted(labels)
    canonical = [value for value, count in counts.most_common() if count > min_count]
    rare = counts.keys() - canonical
    mapping = {
        value: best[0]
        for value, best in find_best_matches(rare, canonical, cutoff).items()
    }
    if capitals_first:
        by_lower = {value.lower(): value for value in reversed(canonical)}
        mapping |= {
            v: by_lower[v.lower()]
            for v in rare
            if v.isupper() and v.lower() in by_lower
        }
    return mapping


def assign_cluster_leaders(names, cutoff=85):
    leaders, leader_by_name = [], {}
    for name in sorted(distinct(names), key=lambda name: -len(name)):
        matches = (
            leader for leader in leaders if score_with_cutoff(leader, name, cutoff)
        )
        leader_by_name[name] = next(matches, name)
        if leader_by_name[name] == name:
            leaders.append(name)
    return leader_by_name


def build_group_mapping(rows, name):
    valid_rows = complete(rows, ["inv", name])
    canonical = {}
    for row in sorted(valid_rows, key=lambda row: -len(row[name])):
        canonical.setdefault(row["inv"], row[name])
    variants = [row for row in valid_rows if row[name] != canonical[row["inv"]]]
    return {
        row[name]: canonical[row["inv"]]
        for row in sorted(variants, key=lambda row: row["inv"])
    }


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right, *_ in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def group_values_by_key(rows, key, name):
    grouped = defaultdict(list)
    for row in complete(rows, [key, name]):
        grouped[row[key]].append(row[name])
    return grouped


def fill_categories(rows, choose):
    fill_values = {
        key: choose(values)
        for key, values in group_values_by_key(rows, "pcode", "category").items()
    }
    return [
        (
            {**row, "category": fill_values.get(row["pcode"])}
            if row["category"] is None
            else row
        )
        for row in rows
    ]


def build_singleton_mapping(rows, keep):
    counts = counted(get_column(rows, "custnum"))
    recurring = group_values_by_key(
        [row for row in rows if counts[row["custnum"]] > 1], "inv", "custnum"
    )
    modes = {
        invoice: Counter(values).most_common(1)[0][0]
        for invoice, values in recurring.items()
    }
    return {
        row["custnum"]: modes.get(row["inv"], row["custnum"] if keep else None)
        for row in rows
        if counts[row["custnum"]] == 1
    }


def converted(raw, origin, date_formats, normalize_category):
    is_web = origin == "WEB"
    return [
        {
            **row,
            "source_id": whole(row["raw_id"]),
            "inv": whole(row["raw_inv"]),
            "pcode": code(row["raw_date" if is_web else "raw_pcode"]),
            "order_ts": timestamp(
                row["raw_catalog" if is_web else "raw_date"], date_formats
            ),
            "category": normalize_category(
                row["raw_pcode" if is_web else "raw_catalog"]
            ),
            "qty": whole(row["raw_qty"]),
            "custnum": row["raw_custnum"] if is_web else whole(row["raw_custnum"]),
            "origen": origin,
        }
        for row in raw
    ]


def clean_web(raw, master):
    rows = converted(complete(raw, RAW_FIELDS), "WEB", WEB_DATE_FORMATS, label)
    rows = replace_values(
        rows, "custnum", assign_cluster_leaders(get_column(rows, "custnum"))
    )
    rows = replace_values(rows, "custnum", build_group_mapping(rows, "custnum"))
    rows = replace_values(
        rows, "category", build_frequent_label_mapping(get_column(rows, "category"), 50)
    )
    return replace_values(
        rows,
        "pcode",
        build_master_mapping(get_column(rows, "pcode"), get_master_codes(master)),
    )


def deduplicate_catalog(raw, master):
    rows = replace_values(
        converted(raw, "CATALOG", CATALOG_DATE_FORMATS, label),
        "category",
        TYPO_CORRECTIONS,
    )
    rows = replace_values(
        rows,
        "pcode",
        build_master_mapping(get_column(rows, "pcode"), get_master_codes(master)),
    )
    rows = replace_values(
        rows,
        "category",
        build_frequent_label_mapping(get_column(rows, "category"), 100),
    )
    rows = fill_categories(
        rows, lambda values: Counter(sorted(values)).most_common(1)[0][0]
    )
    first_row_by_key = {}
    for row in replace_values(
        rows, "custnum", build_singleton_mapping(rows, keep=True)
    ):
        first_row_by_key.setdefault(tuple(row[name] for name in CONTENT_COLUMNS), row)
    return list(first_row_by_key.values())


def clean_catalog(raw, master):
    return complete(deduplicate_catalog(raw, master), ["source_id", *CONTENT_COLUMNS])


def build_correction_mapping(corrections, feed):
    entries = complete(corrections, ["wrong_code", "right_code"])
    return {
        row["wrong_code"]: row["right_code"] for row in entries if row["feed"] == feed
    }


def clean_web_reviewed(raw, corrections):
    matching_formats = (
        [fmt]
        for row in raw
        for fmt in INFERRED_DATE_FORMATS
        if timestamp(row["raw_catalog"], [fmt])
    )
    rows = converted(raw, "WEB", next(matching_formats, []), lambda text: text)
    rows = complete(rows, ["source_id", *CONTENT_COLUMNS])
    rows = replace_values(rows, "pcode", build_correction_mapping(corrections, "web"))
    rows = replace_values(
        rows, "category", build_frequent_label_mapping(get_column(rows, "category"), 50)
    )
    return [{**row, "custname": row["custnum"], "custnum": None} for row in rows]


def clean_catalog_reviewed(raw, corrections):
    rows = converted(raw, "CATALOG", CATALOG_DATE_FORMATS, strip)
    category_mapping = build_frequent_label_mapping(
        get_column(rows, "category"), 100, capitals_first=True
    )
    rows = replace_values(rows, "category", category_mapping)
    rows = replace_values(
        rows, "pcode", build_correction_mapping(corrections, "catalog")
    )
    rows = fill_categories(rows, lambda values: values[0])
    rows = replace_values(rows, "custnum", build_singleton_mapping(rows, keep=False))
    return [
        {**row, "custname": None}
        for row in complete(rows, ["source_id", *CONTENT_COLUMNS])
    ]


def enrich_catalog(catalog, web):
    names = {
        invoice: values[0]
        for invoice, values in group_values_by_key(web, "inv", "custnum").items()
    }
    return [
        {**row, "custnum": names.get(row["custnum"], str(row["custnum"]))}
        for row in catalog
    ]


def assign_row_ids(rows):
    return [{**row, "id": row_id} for row_id, row in enumerate(rows, start=1)]


def integrate(raw_web, raw_catalog, master):
    web = clean_web(raw_web, master)
    return assign_row_ids(web + enrich_catalog(clean_catalog(raw_catalog, master), web))


def filter_loadable_orders(orders):
    max_lengths = {"pcode": 50, "category": 50, "custnum": 255}
    return [
        row
        for row in complete(orders, ["source_id", "order_ts"])
        if all(len(row[name] or "") <= limit for name, limit in max_lengths.items())
        and -(2**31) <= (row["qty"] or 0) < 2**31
    ]


def build_new_facts(orders, existing_facts=()):
    seen_keys = {(fact["sucursal_id"], fact["source_id"]) for fact in existing_facts}
    facts = []
    for row in filter_loadable_orders(orders):
        channel = {"WEB": 1, "CATALOG": 2}.get(row["origen"], 0)
        if (channel, row["source_id"]) not in seen_keys:
            seen_keys.add((channel, row["source_id"]))
            facts.append(
                {
                    "sucursal_id": channel,
                    "source_id": row["source_id"],
                    "transaction_id": row["id"],
                    "invoice_num": row["inv"],
                    "full_date": row["order_ts"].date(),
                    "date_id": int(f"{row['order_ts']:%Y%m%d}"),
                    "product_pcode": row["pcode"],
                    "quantity": row["qty"],
                    "customer_name": row["custnum"],
                }
            )
    return facts


def parse_file_records(lines, feed, repair_quotes):
    """Parse one feed's files and return the well-formed records."""
    separator = ";" if feed == "web" else ","
    field_pattern = f'"(?:[^"]|"")*"|[^"{separator}]*'
    null_tokens = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
    records = []
    for line in lines:
        text = line["line_text"]
        if line["feed"] != feed or line["line_no"] == 1 or not strip(text):
            continue
        text = (text.replace('," ,', ',"",') if repair_quotes else text) + separator
        if re.fullmatch(f"(?:(?:{field_pattern}){separator}){{1,7}}", text):
            fields = re.findall(f"({field_pattern}){separator}", text)
            values = [
                v[1:-1].replace('""', '"') if v.startswith('"') else v for v in fields
            ]
            non_null_fields = {
                n: v for n, v in zip(RAW_FIELDS, values) if v not in null_tokens
            }
            records.append(dict.fromkeys(RAW_FIELDS) | non_null_fields)
    return records
