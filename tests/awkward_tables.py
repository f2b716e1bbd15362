"""Small product tables with a high rate of dirty data, ties and hot keys.

All rows, including the deliberately malformed CSV lines, are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from larder.queries.dataset import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

SOURCE_HEADER = (
    ",packaging,fat_100g,carbohydrates_100g,proteins_100g,"
    "nutrition-score-fr_100g,first_packaging_code_geo"
)
STORED_HEADER = (
    "packaging,fat_100g,carbohydrates_100g,proteins_100g,"
    "nutrition_score_fr_100g,first_packaging_code_geo,id"
)

TEXTS = [
    *[
        "",
        " ",
        ",",
        "Glass",
        "glass",
        "GLASS ",
        "Glass,glass",
        " tin , Can,",
        "null",
        "NaN",
        "#1",
    ],
    *[
        '7" tray',
        '""',
        '"a",b',
        "back\\slash\\",
        '\\"',
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
    ],
    # The last two sort in opposite orders by code point and by UTF-16 code unit.
    *["Étui", "E\u0301tui", "ЁЖ", "\u00a0box", "wrap," * 1500, "\uff5e", "📦"],
]
SITES = [
    *[
        "",
        ",",
        "1,2,3",
        "48.5",
        "x,2",
        "1, 2.5",
        " 1.015 , 8.345 ",
        "0.125,-0.125",
        "5.,.5",
    ],
    *[
        "nan,nan",
        "inf,1",
        "1d,2f",
        "0x1p3,1",
        "+4.6e1,-5E-1",
        "47,5,3,4",
        "1,\t2",
        "1,2\n",
    ],
    *["146.5,-200", "-0.001,0", "٣,4"],
]
NUMBERS = [None, NAN, INF, -INF, -0.0, -2.75, 950.0]
LINES = [
    *[
        "",
        " ",
        ",,,,,,",
        "1,a,1,2,3",
        "1,a,1,2,3,4,5,6",
        '2,"open,1,2,3,4,',
        '3,7" tray,1,2,3,4,',
    ],
    *[
        '4,"a"b,1,2,3,4,',
        '5, "a",1,2,3,4,',
        "x,a,1,2,3,4,",
        "6.0,a,1,2,3,4,",
        " 7,a,1,2,3,4,",
    ],
    *[
        "9223372036854775808,a,1,2,3,4,",
        "-9223372036854775808,a,1,2,3,4,",
        "+008,a,+.5,5e-02,5.,,",
    ],
    *[
        "9,a,inf,2,3,4,",
        "9,a,NaN,2,3,4,",
        "9,a,1, 2,3,4,",
        '9,a,"1,5",2,3,4,',
        "9,a,1f,2,3,4,",
    ],
    *[
        '"10","","1","","3","4",""',
        '11,"""q"" , \\",1,2,3,4,"1,2"',
        '12,"""",1,2,3,3000000000,',
    ],
    '13,"' + 'long "" text, ' * 2000 + '",1,2,3,4,',
    SOURCE_HEADER,
]
HEADERS = [
    SOURCE_HEADER,
    STORED_HEADER,
    '""' + SOURCE_HEADER.replace("packaging,", '"packaging",', 1),
    "id" + SOURCE_HEADER,
    SOURCE_HEADER.replace("-", "_"),
    SOURCE_HEADER[1:] + ",",
    STORED_HEADER + ",id",
    '"broken,header',
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def choose_value(common_values, edge_cases):
        return rng.choice(common_values if rng.random() < 0.6 else edge_cases)

    def generate_number():
        return rng.choice(NUMBERS) if rng.random() < 0.1 else rng.randrange(0, 160) / 4

    def generate_values():
        score = (
            rng.choice([3e9, -2147483648.0])
            if rng.random() < 0.02
            else generate_number()
        )
        packaging = choose_value([None, None, "Film,Pouch"], TEXTS)
        return (
            packaging,
            generate_number(),
            generate_number(),
            generate_number(),
            score,
            choose_value([None, "48.5,2.25"], SITES),
        )

    raw = [(key, *generate_values()) for key in [-5, 2**40, *range(0, 600, 2)]]

    updates = []
    for update_id in range(500):
        key = rng.choice([0, 0, 0, None, *rng.sample(range(120), 5)])
        written_at = datetime(2024, 2, 27) + timedelta(
            hours=12 * rng.randrange(9), microseconds=-1
        )
        payload = (
            raw[key // 2 + 2][1:]
            if key is not None and rng.random() < 0.3
            else generate_values()
        )
        updates.append(
            (update_id, key, [1, 2, 3, 5, 9][update_id // 100], written_at, *payload)
        )
    updates.append((500, None, 10, datetime(2024, 5, 1), *[None] * 6))
    updates += rng.choices(updates, k=60)

    def generate_valid_line(header):
        key = str(rng.choice([0, *range(20, 90)]))
        numbers = [str(rng.randrange(50)) for _ in range(4)]
        fields = [
            rng.choice(["", "Can", '"Film,Pouch"']),
            *numbers,
            rng.choice(["", '"4,5"']),
        ]
        return ",".join([*fields, key] if header == STORED_HEADER else [key, *fields])

    data_lines = [
        (file_id, text)
        for file_id, header in enumerate(HEADERS)
        for text in [*LINES, *(generate_valid_line(header) for _ in range(40))]
    ]
    data_lines += [
        (20, text) for text in ("1,3000000000,1e3,,99999999999999999999", "-2,+4,5,,1")
    ]
    rng.shuffle(data_lines)
    headers = [*enumerate(HEADERS), (20, "a,,c,d,e"), (21, SOURCE_HEADER)]
    lines = [(3 * index, *line) for index, line in enumerate(headers + data_lines)]

    dump = []
    for row_no in range(5, 900, 3):
        packaging, *numbers, site = generate_values()
        name, brand, category = (
            choose_value(["Tea", "tea", None, "Jam"], TEXTS) for _ in range(3)
        )
        texts = name, brand, packaging, category, rng.choice(TEXTS), site
        dump.append(
            (row_no, rng.choice([None, "1"]), None, *texts, *numbers, None, NAN, 1.0)
        )

    def generate_point():
        base_values = [
            rng.choice(NUMBERS[1:]) if rng.random() < 0.02 else 0.0 for _ in range(6)
        ]
        return [
            value + rng.choice([0, 0.125, 10, 30, 100]) for value in base_values
        ] + [rng.randrange(3)]

    repeated_point = [10.0, 10.0, 10.0, 0.0, 30.0, 0.125, 0]
    features = [
        (key - 9, *(generate_point() if key % 3 else repeated_point))
        for key in range(900)
    ]

    centres = []
    for k in range(2, 11):
        points = [[float(rng.choice([0, 20, 60])) for _ in range(7)] for _ in range(k)]
        points[-1] = {9: points[0], 10: [-5000.0] * 7, 2: [9000.0] * 7}.get(
            k, points[-1]
        )
        centres += [
            (100 * k + cluster_id, k, cluster_id, *coords)
            for cluster_id, coords in enumerate(points)
        ]

    tables = dict(
        zip(TABLE_SCHEMAS, [raw, updates, lines, dump, features, centres], strict=True)
    )
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(
    data_dir: Path, tables: dict[str, list[tuple]], n_files: int = 3
) -> str:
    """Write each table to ``data_dir`` as ``n_files`` Parquet files. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(n_files):
            table = pa.Table.from_pylist(
                records[part::n_files], to_arrow_schema(schema)
            )
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)
