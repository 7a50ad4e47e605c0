"""Small synthetic test tables covering edge cases: ties, nulls, extreme ids and malformed text."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
LOWEST, HIGHEST = -(2**63), 2**63 - 1

BRANDS = {"ALDO": "001", "BREN": "002", "CYRA": "003", "ALDA": "004", "DO": "005"}

SOURCE_VALUES = {
    "mobile_name": [
        *["Aldo One 5G"] * 8,
        *(
            "aldo  Two (8GB) Plus (x)",
            "Bren",
            "Bren (2020)",
            " Bren Lead",
            "Cyra\u00a0Glued",
            "CYRA Open (bracket",
        ),
        *(
            'Cyra "Q", two\nlines',
            "Alda \x85pad\xa0",
            "Aldx Near",
            "Zzzzzz Far",
            "Brén 名前",
            "Do NA",
            "",
            "NA",
            None,
        ),
        *(
            "Aldo A (x\ry) z",
            "Aldo B (x\ny)",
            "Aldo \x00",
            "Aldo 😀 (😀)",
            "Aldo \u3000wide\u3000",
        ),
    ],
    "price": [
        *(
            "₹1,29,999",
            " ₹18,999\u00a0",
            "₹99.50",
            "₹0",
            "-5",
            "+7",
            "₹" + "9" * 20,
            "₹",
            "",
            "null",
            None,
        ),
        *(str(HIGHEST), str(HIGHEST + 1), "1 2", "1e3", "007", "5.", "\t5\n"),
    ],
    "rating": [1.0, 4.5, 5.0, 0.0, -0.0, 5.1, -1.0, 12345678.0, 0.0005, NAN, None],
    "connectivity": [
        "Dual Sim, 3G, 4G, 5G, VoLTE, Wi-Fi, NFC",
        "Triple Sim, 3G, No NFC",
        "dual sim, 5g",
        " ",
        None,
    ],
    "processor": [
        "X8, Octa Core, 3.2 GHz",
        "Octa-Core, 2ghz",
        "Óctuple\u00a0core, 1.2.5\u2009GHz",
        "Coreline",
        None,
    ],
    "storage": [
        "8 GB RAM, 128 GB inbuilt",
        "1.5 GB RAM, 1 TB inbuilt",
        "32MBRAM",
        "9" * 20 + " GB RAM",
        "",
        None,
    ],
    "battery": [
        "5,000 mAh with 22.5W Fast Charging",
        "800mAh, 2 weeks",
        "12,34,567 mAh",
        "18.5 Wh",
        "a\\b",
        None,
    ],
    "display": [
        *("6.67 inches AMOLED 2X, 1440 x 3200 px", "6inches, 720x1600px, 90Hz"),
        *("6  inches", "3inches 7 inches", None),
    ],
    "os": [
        "Android v14",
        "KaiOS",
        "No FM Radios",
        "HarmonyOS, runs Android apps",
        "Bluetooth",
        None,
    ],
    "camera": ["50 MP", "a\r\nb", None],
    "seller": ["Shop, Ltd", "shop, ltd", "#1", None],
}

STANDARD_HEADER = ",".join(SOURCE_VALUES)
NEWEST_HEADER = (
    "seller,mobile_name,Rating,rating,price,price,date,a.b,problem,line_id,storage,os"
)

# (file name, modification time, arrival delay in days, header)
FILES = [
    ("b [1].csv", "2024-03-01 08:00:00", 0, STANDARD_HEADER),
    ("a 100%.csv", "2024-03-01 08:00:00", 0, "price,mobile_name,Rating"),
    ("late {é}+#.csv", "2024-03-02 23:59:59.999999", 9, "os,rating,mobile_name,seller"),
    ("headless.csv", "2024-03-03 00:00:00", 0, None),
    ("notes.txt", "2024-03-04 12:00:00", 0, "delivery notes"),
    ("LOUD.CSV", "2024-03-05 12:00:00", 0, STANDARD_HEADER),
    ("clean.csv", "2024-03-06 12:00:00", 0, STANDARD_HEADER),
    ("no lines.csv", "2024-03-07 12:00:00", 0, "mobile_name,camera"),
    ("no lines at all.csv", "2024-03-08 12:00:00", 0, None),
    ("draft.csv", "2024-03-09 06:00:00.000100", 1, NEWEST_HEADER),
    ("final.csv", "2024-03-09 06:00:00.000200", 0, NEWEST_HEADER),
    ("old/deep/newest.csv", "2024-03-20 06:00:00", 0, STANDARD_HEADER),
]

FIELDS = [
    *("Aldo One 5G", "Bren X (a)", '"Cyra ""Q"", 2"'),
    *("4", "4.0", "06", " 4", "NA", '"N/A"', '""', "", "nan", "8GB RAM"),
    *('"a\rb"', "\\", '"\\"', "#x", "  ", "1e2", "+5"),
]
VALID_EDGE_CASE_LINES = ["", "", " ", "Aldo One 5G"]
MALFORMED_LINES = ['open,"quote', 'stray"quote', '"after"quote', "," * 20]


def write_edge_case_tables(output_dir: Path, schemas_from: str, seed: int = 7) -> None:
    """Write the eight edge-case tables as Parquet, reusing the schemas of the tables in `schemas_from`."""
    rng = random.Random(seed)
    teams = _generate_teams(rng)
    tables = {
        "brand_prefixes": list(BRANDS.items()),
        "inbound_files": _generate_files(),
        "inbound_lines": _generate_lines(rng),
        "raw_devices": _generate_raw_devices(rng),
        "standardized_devices": _generate_standardized_devices(rng),
        "teams": teams,
        "match_results": _generate_matches(rng, [team[0] for team in teams]),
        "surname_pool": list(
            enumerate(
                [None, "", " Pad", *["Common"] * 30, *(f"Name{n}" for n in range(22))]
            )
        ),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schemas_from}/{name}.parquet")
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def sparse_ids(rng: random.Random, count: int) -> list[int]:
    """Generate shuffled unique ids, including the int64 limits, clusters across block boundaries and random values."""
    ids = {LOWEST, HIGHEST}
    while len(ids) < count:
        centre = rng.choice(
            [0, 1 << 16, 1 << 40, rng.randint(LOWEST + 99, HIGHEST - 99)]
        )
        ids.add(centre + rng.randint(-60, 60))
    return rng.sample(sorted(ids), count)


def _generate_files() -> list[tuple]:
    return [
        (
            file_id,
            name,
            datetime.fromisoformat(mtime),
            datetime.fromisoformat(mtime) + timedelta(delay),
            header,
        )
        for file_id, (name, mtime, delay, header) in enumerate(FILES)
    ]


def _generate_lines(rng: random.Random) -> list[tuple]:
    lines = [(99, "of,an,unlisted,file")]
    for file_id, (name, _, _, header) in enumerate(FILES):
        if not name.startswith("no lines"):
            width = len((header or "").split(","))
            texts = [
                ",".join(rng.choices(FIELDS, k=rng.choice([width, width, width // 2])))
                for _ in range(40)
            ]
            texts += [
                *texts[:5],
                *VALID_EDGE_CASE_LINES,
                header or "x",
                *([] if name == "clean.csv" else MALFORMED_LINES),
            ]
            texts += (
                ["S,Aldo Twin,x,4", "S,Aldo Twin,x,4.0", "S,Aldo Twin,y,4"]
                if header == NEWEST_HEADER
                else []
            )
            lines += [(file_id, text) for text in texts]
    return [
        (line_id, *line) for line_id, line in zip(sparse_ids(rng, len(lines)), lines)
    ]


def _generate_raw_devices(rng: random.Random) -> list[tuple]:
    listings = [
        [rng.choice(values) for values in SOURCE_VALUES.values()] for _ in range(150)
    ]
    days = [date(2023, 12, 31), date(2024, 1, 9), date(2024, 2, 1), date(2024, 2, 29)]
    rows = [
        (rng.choice(days), rng.choice([0, 0, 0, 3]), rng.choice(listings))
        for _ in range(400)
    ]
    rows = [
        (day, 0 if day == days[1] else delay, listing) for day, delay, listing in rows
    ]
    rows += [
        (days[-1], 0, ["Aldo One 5G", "₹5", rating, *[None] * 8])
        for rating in [NAN, None] * 60
    ]
    rows += [
        (date(2024, 1, 20), 2, ["Bren Only Late", *[None] * 10]),
        (date(2024, 1, 25), 0, [None] * 11),
    ]
    return [
        (
            row_id,
            day,
            f"part {delay}.csv",
            datetime.combine(day + timedelta(delay), time(23, 59)),
            *listing,
        )
        for row_id, (day, delay, listing) in zip(sparse_ids(rng, len(rows)), rows)
    ]


def _generate_standardized_devices(rng: random.Random) -> list[tuple]:
    days = [
        date(2022, 12, 5),
        date(2022, 12, 31),
        date(2023, 1, 16),
        date(2023, 3, 31),
        date(2023, 4, 1),
    ]
    models = [
        *["Hot 1"] * 12,
        "hot1",
        "Hit 1",
        "Hits 1",
        "Hot 2",
        "",
        " ",
        "NA",
        'a "b",\nc\\',
        "É1",
        "e1",
        None,
    ]
    models += [f"Line {number}" for number in range(25)]
    flags = [True, False, None]
    attributes = [
        [
            0,
            -5,
            300,
            900,
            901,
            2700,
            9999,
            10000,
            30000,
            65535,
            65536,
            1 << 33,
            1 << 50,
            HIGHEST,
            LOWEST,
            None,
        ],
        [1.0, 4.0, 4.5, 5.5, NAN, None],
        *(flags, ["5G", "5G", "4G", None], flags, flags, flags),
        *(
            ["OCTA", "Unknown", None],
            [2.0, 3.36, NAN, None],
            [8, 8, 12, None],
            [128, 128, None],
        ),
        *(
            [0, 800, 5000, None],
            [18, None],
            ["t", "f", None],
            [7, 67, None],
            [60, 120, None],
        ),
        *([2, 1080, None], [320, 2400, None], ["ANDROID", "IOS", "Other", None]),
    ]
    rows = []
    for _ in range(700):
        day = rng.choice([*days, days[-1]])
        brand = rng.choice([*BRANDS, "ALDO", "ALDO", "aldo", None])
        number = rng.choice([rng.randint(0, 30), rng.randint(65530, 65540), 10**17])
        code = f"{BRANDS.get(brand, '009')}{day:%y%m%d}{number:03d}"
        code = rng.choice(
            [
                *[code] * 8,
                code.lstrip("0"),
                "001221205001",
                code + "\n",
                "1" * 30,
                "",
                None,
            ]
        )
        rows.append(
            (day, code, brand, rng.choice(models), *map(rng.choice, attributes))
        )
    rows += [*rows[:40], (date(2023, 1, 30), *[None] * 22)]
    return [(row_id, *row) for row_id, row in zip(sparse_ids(rng, len(rows)), rows)]


def _generate_teams(rng: random.Random) -> list[tuple]:
    leagues = [
        league
        for league, size in {LOWEST: 1, -1: 2, 0: 3, 7: 8, HIGHEST: 21}.items()
        for _ in range(size)
    ]
    names = ["Team A", "Team A", ' Team "B", Jr ', "", None]
    return [
        (team_id, rng.choice(names), league)
        for team_id, league in zip(sparse_ids(rng, len(leagues)), leagues)
    ]


def _generate_matches(rng: random.Random, team_ids: list[int]) -> list[tuple]:
    candidates = [*team_ids[6:], None, 123456789]
    results = [
        (
            rng.choice([team_ids[-1], *rng.choices(candidates, k=2)]),
            rng.choice(candidates),
        )
        for _ in range(600)
    ]
    results += [(team_ids[1], team_ids[2])] * 3
    matches = [
        (number, *result)
        for number, result in zip(sparse_ids(rng, len(results)), results)
    ]
    return matches + matches[:20] + matches[:1] * 50
