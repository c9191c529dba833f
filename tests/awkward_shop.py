"""Generate a small shop dataset of edge cases that satisfies only the constraints the real tables guarantee.

All values are synthetic, including the malformed CSV records. They are sampled from short lists,
so that ties, duplicates and orphaned foreign keys are common.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from tests.support import at, write_shop

TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "null",
        "NULL",
        r"\N",
        r"\\N",
        "ends with \\",
        '"',
        'a,"b"',
        "#lead",
    ),
    *(
        "two\nlines",
        "cr\rand\r\ncrlf",
        "tab\there",
        'nul\0"',
        "\ufeffbom",
        "dulé",
        "dule\u0301",
        "ß🧦",
    ),
    *("Sale", "sale ", "SALE", "long " * 9_000),
]

# Because of DST, the first timestamp does not exist in New York local time and the second is ambiguous.
TIMES = [
    *map(
        at,
        (
            "2024-03-10 02:30:00.123456",
            "2024-11-03 01:30:00.5",
            "2024-11-03 05:30:00",
            "2024-11-03 06:30:00",
        ),
    ),
    *map(
        at,
        (
            "1969-12-31 23:59:59.999999",
            "1970-01-01",
            "2023-12-31 23:59:59.999999",
            "2024-01-01",
        ),
    ),
    *map(
        at,
        (
            "2024-02-29 12:00",
            "2024-03-04 02:30:00.123456",
            "2024-03-10",
            "2024-03-16 23:00",
            "2024-07-15",
        ),
    ),
    None,
    None,
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.005,
    -0.125,
    1.005,
    19.99,
    30.0,
    -30.0,
    120.0,
    131072.01,
    9876543.21,
    1e-9,
]
RATES = [None, 0.0, -100.0, 5.5, 20.0]
CHECKOUT_CODES = [
    None,
    "",
    "A",
    "AM",
    "AM-1",
    "PP-1",
    "PP-1 ",
    "pp-2",
    " PP-3",
    "OO-4",
    "AY-5",
    "🧦é-6",
    "a ",
]
GENDERS = [None, "", "m", "f", "M", " f ", "f\t", "female"]
SKUS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "i",
    "j",
    "～",
    "🧦",
]
STATUSES = [None, 0, 1, 2, 3]
EDGE_CASE_IDS = [-(2**62), -201, -200, -101, -100, -1, 0, 99, 100, 2**32]

VALID_FIELDS = {
    "integer": ["", r"\N", '""', "0", "-7", "+8", "007", '"12"', "2147483647"],
    "text": [
        "",
        r"\N",
        r'"\N"',
        r"\\N",
        '""',
        "x",
        " y ",
        '"a,""b"""',
        '"two\nlines"',
        '"' + 'q""' * 9_000 + '"',
    ],
    "number": ["", r"\N", "1", "-1.5", ".5", "5.", "1.0E7", '"2.5"'],
    "time": [
        "",
        r"\N",
        "2024-03-10 02:30:00",
        "2022-01-01 00:00:00.0",
        '"2024-02-29 23:59:59.999999"',
    ],
}
INVALID_FIELDS = {
    "integer": [" 1", "1 ", "1.0", "1e3", "9223372036854775808", "#1", "٣", '"1\n"'],
    "text": ['"open', 'in"side', '"a"b', "bare\nbreak", "a,b"],
    "number": ["NaN", "Infinity", "1e999", "1d", "0x10", "free", "-", "."],
    "time": [
        *(
            "0000-00-00 00:00:00",
            "2023-02-29 00:00:00",
            "2022-01-01 24:00:00",
            "2022-01-01 00:00:60",
            "2022-01-01",
        ),
        *(
            "2022-01-01T00:00:00",
            "2022-01-01 00:00:00.",
            "2022-01-01 00:00:00.1234567",
            "2022-1-1 0:0:0",
        ),
    ],
}
RECORD_FIELD_TYPES = [
    "integer",
    "integer",
    "text",
    "number",
    "text",
    "number",
    "integer",
    "text",
    "time",
    "time",
]


def write_edge_case_shop(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [*EDGE_CASE_IDS, *range(1, 30)]
    order_ids = [*EDGE_CASE_IDS, *range(1, 60), *range(300, 330, 3)]
    collection_ids = [0, 1, 2, -1]
    product_ids = [0, -5, 2**62 + 1, *range(1, 9)]

    def make_order(key: int) -> list:
        user_id = choice([None, 12345, *user_ids[:15]])
        amounts = [choice(AMOUNTS) for _ in range(4)]
        return [
            *(
                key,
                user_id,
                amounts[0],
                choice(TEXTS),
                choice(TEXTS),
                amounts[1],
                choice(CHECKOUT_CODES),
                choice(STATUSES),
            ),
            *(amounts[2], choice(RATES), amounts[3], choice(TIMES), choice(TIMES)),
        ]

    def make_snapshots(keys: list[int], make_row) -> tuple[list, list]:
        """Return snapshots before and after inserts, deletes, and updates timestamped before, at and after the watermark."""
        before = [make_row(key) for key in keys if rng.random() < 0.8]
        watermark = max(
            filter(None, (old_row[-1] for old_row in before)), default=TIMES[0]
        )
        timestamps = [
            None,
            watermark,
            *(
                watermark + timedelta(microseconds=n)
                for n in (1, -1, -72 * 3600 * 10**6, 10**12)
            ),
        ]
        after = [
            make_row(key)
            for key in keys
            if key not in {old_row[0] for old_row in before}
        ]
        for old_row in before:
            new_row = list(old_row)
            col_idx = rng.randrange(1, len(old_row))
            if rng.random() < 0.5:
                new_row[col_idx], new_row[-1] = make_row(old_row[0])[col_idx], choice(
                    [old_row[-1], *timestamps]
                )
            if rng.random() < 0.9:
                after.append(new_row)
        return before, after + [make_row(2**62 + n) for n in range(1, 8)]

    prior_users, users = make_snapshots(
        user_ids,
        lambda key: [key, choice(GENDERS), choice(TEXTS), *rng.choices(TIMES, k=3)],
    )
    prior_orders, orders = make_snapshots(order_ids, make_order)
    prior_collections, collections = make_snapshots(
        [*collection_ids[1:], 7, 8],
        lambda key: [key, choice(TEXTS), *rng.choices(TIMES, k=2)],
    )

    line_order_ids = [None, 777, *order_ids]
    order_lines = [
        (
            key,
            choice(line_order_ids),
            choice([None, 99, *product_ids]),
            choice([None, 9, *[0, 1, 2] * 3]),
            choice(AMOUNTS),
        )
        for key in [-(2**62), *range(-20, 500)]
    ]
    order_lines += [
        (
            2**62 + n,
            2**62 + n % 7 + 1,
            choice(product_ids),
            choice([0, 1, 2]),
            choice(AMOUNTS),
        )
        for n in range(60)
    ]

    extracts = []
    for extract_id in rng.sample(range(-50, 1000), 250):
        version = make_order(choice(order_ids[:20]))
        version[2], version[8] = choice([None, 0.0, -0.0, 19.99]), choice([None, 5.0])
        delay = timedelta(
            hours=choice([-1, 0, 24, 168, 2000]), microseconds=choice([0, 1])
        )
        month_boundary_times = [at("2024-12-01"), at("2024-11-30 23:59:59.999999")]
        extracted_at = choice(
            [(version[-1] or TIMES[0]) + delay] * 3 + month_boundary_times
        )
        extracts += [
            (extract_id, choice([-1, 0, 5, 6, 2**40]), extracted_at, *version)
        ] * choice([1, 1, 1, 3])
    rng.shuffle(extracts)

    return write_shop(
        output_dir,
        prior_users=prior_users,
        shop_users=users,
        prior_orders=prior_orders,
        shop_orders=orders,
        prior_collections=prior_collections,
        shop_collections=collections,
        shop_order_details=order_lines,
        shop_products=[
            (key, choice([None, *collection_ids * 2])) for key in [*product_ids, 50, 51]
        ],
        shop_product_options=[
            (choice([0, 1, 2]), choice([98, *product_ids]), choice(SKUS))
            for _ in range(45)
        ],
        shop_product_collection=[
            (choice([None, *collection_ids]), choice(SKUS), choice(AMOUNTS))
            for _ in range(110)
        ],
        order_extracts=extracts,
        staged_orders=_generate_staged_records(rng),
    )


def _generate_staged_records(rng: random.Random) -> list[tuple]:
    def make_record(**invalid: str) -> str:
        overrides = {
            rng.choice(
                [n for n, name in enumerate(RECORD_FIELD_TYPES) if name == dtype]
            ): invalid[dtype]
            for dtype in invalid
        }
        return ",".join(
            overrides.get(n, rng.choice(VALID_FIELDS[dtype]))
            for n, dtype in enumerate(RECORD_FIELD_TYPES)
        )

    malformed = [
        make_record(**{dtype: text})
        for dtype, texts in INVALID_FIELDS.items()
        for text in texts
    ]
    malformed += [
        None,
        "",
        "1,2",
        make_record() + ",",
        make_record() + "\n",
        make_record(number="x", time="y"),
        "1,1,,,,,2147483648,,,",
    ]
    extra_records_by_run = {-3: [], 0: [], 5: malformed, 6: [], 2**40: []}
    rows = [(run_id, "_SUCCESS", 0, None) for run_id in (-3, 0, 5, 2**40, 9)]
    rows += [
        (6, "_temporary/_SUCCESS", 0, None),
        (8, "_temporary/part-00000", 1, make_record()),
        (0, "other", 1, "x"),
    ]
    for run_id, extra_records in extra_records_by_run.items():
        records = [make_record() for _ in range(12)] + extra_records
        rows += [
            (run_id, f"part-0000{n % 2}", n + 1, text)
            for n, text in enumerate([*records, records[0]])
        ]
    return rows
