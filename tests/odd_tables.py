"""Generate a small, complete set of input tables with many edge-case rows.

All names, orders and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import RAW_FIELDS

CODES = [
    "TY1950",
    "TY1100",
    "GD1001",
    "GD1010",
    "PT2200",
    "sp3o00",
    "LONGCODE-0000000000042",
    "X",
]
BAD_CODES = [
    "TY1900",
    "ty11oo",
    "GD10!)",
    " PT2200\t",
    "T2200",
    "",
    " ",
    "??????",
    "🌻1100",
]
BAD_CODES += ["Q" * 60, "LONGCODE-00000000042", "PT2200 - leave at the side door", "XX"]
CATEGORIES = ["Toys"] * 7 + ["Arts and Crafts"] * 5 + ["Pets"] * 5
BAD_CATEGORIES = [
    "TOYS",
    "toys ",
    "Tosy",
    "Prts",
    "\xa0Pets",
    "Crafts and Arts",
    "",
    " ",
    "雑貨",
]
BAD_CATEGORIES += ["ARTS AND CRAFT", "Pots", "Décor", "a remark that goes on " * 3]
NAMES = [
    "Rowan Hale",
    "Hale Rowan",
    "Hale, Rowan",
    " Rowan  Hale",
    "Rowan Hal",
    "R. Hale",
    "",
    " ",
]
NAMES += [
    "abcdefghijkl",
    "abcdefghij",
    "abcdefgh",
    "abcdef",
    "Zoë 𠮷田",
    "Zoe 𠮷田",
    "640",
    "Al",
]
NAMES += [
    'Sam "Bo" Ito',
    "Sam Ito\\",
    "Ito; Sam",
    "Long Name " * 30,
    "Long Name " * 29 + "Club",
]
BAD_NUMBERS = [
    "x",
    " ",
    "1.5",
    "1e2",
    " 7 ",
    "0042",
    "-3",
    "inf",
    "12345678901234567.00",
    "1,00",
]
BAD_DATES = [
    "",
    "2/99/29 00:00:00",
    "3/68/15 1:2:3",
    "3/69/15",
    "31/12/69",
    "2000-02-29",
]
BAD_DATES += [
    "6/23/2000",
    "10/99/3 00:30:00",
    "3/10/1999 00:30:00",
    " 1/1/2000",
    "1/1/0000",
]
BAD_DATES += ["1/1/2000 24:00:00"]
PRE_EPOCH_TIMESTAMPS = [datetime(1969, 12, 31, 23, 59, 59, 500), datetime(1000, 1, 5)]
FILE_NAMES = ["a.txt", "_b 100%+.txt", ".c=d:[e]*.txt", "007", "é 雑.txt", "NA"]
MALFORMED_LINES = [
    "",
    " \t",
    '"',
    '1,"a" ,2',
    '1;"a";"b',
    "1;2;3;4;5;6;7;8",
    "1,2,3,4,5,6,7,8",
    "#1",
]
MALFORMED_LINES += [
    'NA,"null",,"",None',
    'NA;"null";;"";"a""b";"""";\\',
    '1," ," ,3',
    "ID,INV,DATE",
]

_ARROW_TYPES = {
    int: pa.int64(),
    str: pa.string(),
    bool: pa.bool_(),
    datetime: pa.timestamp("us"),
}
_MASTER_FIELDS = [
    "raw_id",
    "raw_type",
    "raw_descrip",
    "raw_price",
    "raw_cost",
    "raw_pcode",
]
_RAW_ORDERS_SCHEMA = {
    "row_no": int,
    **dict.fromkeys(RAW_FIELDS, str),
    "received_at": datetime,
}
_MONEY_TYPE = pa.decimal128(10, 2)
BAD_DATE_KEYS = [19990229, -1, 101, 100000101]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases=(), null_rate=0.03):
        random_value = self.random()
        if random_value < null_rate:
            return None
        return self.choice(edge_cases) if edge_cases and random_value < 0.2 else default

    def moment(self) -> datetime:
        return datetime(1999, 10, 3, 0, 30) + timedelta(days=self.randrange(12) * 11)

    def positions(self, count: int) -> list[int]:
        return self.sample(range(-5, count * 3), count)


def write_edge_case_tables(
    output_dir: Path, seed: int = 7, empty: bool = False
) -> None:
    """Write every input table to ``output_dir`` as Parquet, with no rows if ``empty`` is set."""
    rng = _RandomDataGenerator(seed)
    for name, (columns, rows) in {
        **_make_feed_tables(rng),
        **_make_warehouse_tables(rng),
    }.items():
        schema = pa.schema(
            {field: _ARROW_TYPES.get(dtype, dtype) for field, dtype in columns.items()}
        )
        records = (
            [] if empty else [dict(zip(columns, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _make_order_fields(
    rng: _RandomDataGenerator, feed: str, count: int
) -> list[list[str | None]]:
    """Generate order fields; about a third of rows share one invoice and a tenth are duplicates."""
    orders = []
    for index in range(count):
        order_ts = rng.moment()
        invoice = rng.choice([640, rng.randrange(60), rng.randrange(200)])
        code = rng.mostly(rng.choice(CODES), BAD_CODES)
        category = rng.mostly(rng.choice(CATEGORIES), BAD_CATEGORIES)
        if feed == "web":
            raw_date = rng.mostly(
                f"{order_ts.day}/{order_ts.month}/{order_ts.year} 0:30:00", BAD_DATES
            )
            feed_fields = [code, raw_date, category]
            customer = NAMES[invoice % len(NAMES)]
            customer = rng.mostly(customer, [customer] * 60 + NAMES)
        else:
            raw_date = rng.mostly(
                f"{order_ts.month}/{order_ts:%y}/{order_ts.day} 00:30:00", BAD_DATES
            )
            feed_fields = [raw_date, category, code]
            customer = rng.choice([invoice, 640, 9000 + index])
            customer = rng.mostly(str(customer), [str(invoice)] * 30 + BAD_NUMBERS)
        fields = [
            rng.mostly(f"{invoice}.00", [str(invoice)] * 30 + BAD_NUMBERS),
            *feed_fields,
            rng.mostly("2.00", ["1"] * 30 + BAD_NUMBERS + ["4000000000"]),
            customer,
        ]
        if orders and rng.random() < 0.1:
            fields = rng.choice(orders)[1:]
        orders.append(
            [rng.mostly(str(index), ["124", "124.0", "#", str(index // 2)]), *fields]
        )
    return orders


def _make_raw_orders(rng: _RandomDataGenerator, feed: str, count: int) -> list[tuple]:
    orders = zip(
        rng.positions(count), _make_order_fields(rng, feed, count), strict=True
    )
    return [(row_no, *fields, rng.moment()) for row_no, fields in orders]


def _make_feed_lines(rng: _RandomDataGenerator) -> list[tuple]:
    def make_order_file(
        feed: str, header: str, delimiter: str, count: int
    ) -> tuple[str, list[str]]:
        def format_field(text: str | None) -> str:
            return (
                rng.choice(["", "NA", '" ']) if text is None else _quote_csv_field(text)
            )

        lines = [
            delimiter.join(map(format_field, order))
            for order in _make_order_fields(rng, feed, count)
        ]
        lines += MALFORMED_LINES
        rng.shuffle(lines)
        return feed, [header, *lines, ""]

    product_lines = [
        '1,Kites,"Box, ""XL""",24.005,-0.005,ty7100, Wind ',
        "2,,NA",
        'x,"',
        "",
    ]
    product_lines += ["3,4,5,6,7,8,9,0"]
    files = [
        make_order_file("web", "ID,INV,DATE,CATALOG,PCODE,QTY,custnum", ";", 200),
        make_order_file("web", "", ";", 60),
        make_order_file(
            "catalog", '"id", "inv";date,catalog,pcode,qty,\xa0custnum', ",", 400
        ),
        ("catalog", ["ID,INV"]),
        (
            "products",
            ['"ID","TYPE","DESCRIP","PRICE","COST","PCODE","supplier"', *product_lines],
        ),
        (
            "products",
            [
                ' "pcode" ,Bin,id,PCODE,price',
                "A,,1e1,B,99999999.995",
                "#,\\, ",
                *product_lines,
            ],
        ),
    ]
    return [
        (file_name, line_no, feed, text, received_at)
        for file_name, (feed, lines) in zip(FILE_NAMES, files, strict=True)
        for received_at in [rng.moment()]
        for line_no, text in enumerate(lines, start=1)
    ]


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _make_feed_tables(rng: _RandomDataGenerator) -> dict[str, tuple[dict, list]]:
    suppliers = [
        "Windward Trading",
        "Trading Windward",
        "Windward Trading, Inc.",
        "W" * 101,
    ]
    master_codes = [*CODES, "ty1100", "GD1001", None, "ZZ9999"]
    product_master = [
        (
            row_no,
            str(row_no),
            rng.mostly("Kites"),
            rng.mostly('Box, "XL"', ["d" * 256]),
            rng.choice(["24.00", "50.495", "1e8", "call", None]),
            rng.choice(["11.50", " .005", "-0.004"]),
            code,
            rng.mostly(rng.choice(suppliers)),
        )
        for row_no, code in zip(
            rng.positions(len(master_codes)), master_codes, strict=True
        )
    ]
    patched_line = '9;640;"TY1900";3/10/1999 0:30:00;"Toys";1;"Al"'
    patches = [
        (1, "a.txt", 2, "overruled"),
        (5, "a.txt", 2, patched_line),
        (6, "a.txt", 2, None),
        (7, "a.txt", 9999, "beyond the end"),
        (8, "missing.txt", 1, "nowhere"),
        (9, None, None, "no address"),
        (10, FILE_NAMES[2], 3, '1,"still open'),
        (11, "007", 1, "ID,INV"),
    ]
    corrections = [
        ("catalog", "TY1900", "TY1950"),
        ("catalog", "TY1900", "TY1100"),
        ("catalog", "TY1900", None),
        ("catalog", "GD10!)", "T2200"),
        ("catalog", "T2200", "PT2200"),
        ("catalog", "??????", None),
        ("web", "T2200", "pt22oo"),
        ("web", "ty11oo", "GD1001"),
        ("web", "TY1950", "TY1100"),
        ("web", None, "X"),
        (None, "XX", "X"),
    ]
    reviews = [
        (
            review_id,
            rng.mostly(rng.choice(NAMES)),
            rng.choice(NAMES),
            rng.mostly(False, [True]),
        )
        for review_id in rng.positions(150)
    ]
    return {
        "catalog_orders": (_RAW_ORDERS_SCHEMA, _make_raw_orders(rng, "catalog", 600)),
        "web_orders": (_RAW_ORDERS_SCHEMA, _make_raw_orders(rng, "web", 350)),
        "product_master": (
            {"row_no": int, **dict.fromkeys([*_MASTER_FIELDS, "raw_supplier"], str)},
            product_master,
        ),
        "feed_lines": (
            dict(
                file_name=str,
                line_no=int,
                feed=str,
                line_text=str,
                received_at=datetime,
            ),
            _make_feed_lines(rng),
        ),
        "line_patches": (
            dict(patch_id=int, file_name=str, line_no=int, new_text=str),
            patches,
        ),
        "code_corrections": (
            dict(correction_id=int, feed=str, wrong_code=str, right_code=str),
            [
                (correction_id, *entry)
                for correction_id, entry in enumerate(corrections)
            ],
        ),
        "name_reviews": (
            dict(review_id=int, name_a=str, name_b=str, same_customer=bool),
            reviews,
        ),
    }


def _make_warehouse_tables(rng: _RandomDataGenerator) -> dict[str, tuple[dict, list]]:
    staged_orders = [
        (
            row_id,
            rng.mostly(640, [-1, 2**63 - 1]),
            rng.mostly(rng.choice([*CODES, "SP3000"]), BAD_CODES),
            rng.mostly(rng.moment(), PRE_EPOCH_TIMESTAMPS),
            rng.mostly("TOYS", BAD_CATEGORIES),
            rng.mostly(2, [-1, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1]),
            rng.mostly(rng.choice(NAMES), ["two\nlines", "two\r\nlines", "🌻" * 255]),
            rng.mostly(rng.choice(["WEB", "CATALOG"]), ["web", ""]),
            rng.mostly(rng.choice([7, rng.randrange(100), rng.randrange(100)])),
        )
        for row_id in rng.positions(250)
    ]
    facts = [
        (
            row_id,
            rng.mostly(rng.randrange(200)),
            rng.mostly(rng.choice([1, 2, 9, 404])),
            rng.mostly(Decimal(640), [Decimal(10**19)]),
            rng.mostly(int(f"{rng.moment():%Y%m%d}"), [19991003, *BAD_DATE_KEYS]),
            rng.mostly(rng.choice(CODES[:3]), ["X" * 51, "NEW"]),
            rng.mostly(rng.choice([1, 2]), [0, 3]),
            rng.mostly(2, [-1, 2**31 - 1]),
            rng.mostly(rng.randrange(60)),
        )
        for row_id in rng.positions(90)
    ]
    int32 = pa.int32()
    return {
        "staged_orders": (
            dict(id=int, inv=int, pcode=str, order_ts=datetime, category=str, qty=int)
            | dict(custnum=str, origen=str, source_id=int),
            staged_orders,
        ),
        "dw_facts": (
            dict(
                id=int,
                transaction_id=int,
                customer_id=int,
                invoice_num=pa.decimal128(20, 0),
            )
            | dict(date_id=int, product_pcode=str, sucursal_id=int32, quantity=int32)
            | dict(source_id=int),
            facts,
        ),
        "dw_customers": (
            dict(customer_id=int, customer_name=str),
            [
                (9, "Rowan Hale"),
                (2, "Rowan Hale"),
                (1, None),
                (30, "abcdefghij"),
                (4, " "),
            ],
        ),
        "dw_products": (
            dict(
                product_id=str,
                category=str,
                description=str,
                price=_MONEY_TYPE,
                cost=_MONEY_TYPE,
            )
            | dict(supplier=str),
            [
                (
                    "TY1100",
                    "TOYS",
                    None,
                    Decimal("99999999.99"),
                    Decimal("0.01"),
                    "Old",
                ),
                ("GD1001", None, None, None, None, None),
                ("GONE", "PETS", "Unsold", Decimal("1.00"), None, None),
            ],
        ),
        "dw_dates": (
            dict(
                date_id=int,
                full_date=pa.date32(),
                year=int32,
                month=int32,
                month_name=str,
            )
            | dict(
                month_short=str,
                day=int32,
                day_of_week=int32,
                day_name=str,
                quarter=int32,
            )
            | dict(is_weekend=bool),
            [
                (
                    19991003,
                    date(1999, 10, 3),
                    1999,
                    10,
                    "October",
                    "oct",
                    3,
                    7,
                    "Sunday",
                    4,
                    True,
                ),
                (19991014, *[None] * 10),
            ],
        ),
    }
