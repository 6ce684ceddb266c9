"""Build small test extracts. All names, dates and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardline.feeds import CATEGORY_TYPES, DIAGNOSIS, FEEDS, HOSPITAL, PATIENT, VISIT

_INGESTION_FIELDS = [
    ("file_id", pa.int64()),
    ("line_no", pa.int32()),
    ("landed_at", pa.timestamp("us", "UTC")),
]


def _string_fields(names):
    return [(name, pa.string()) for name in names]


SCHEMAS = {
    **{
        feed.raw_table: pa.schema(_string_fields(feed.columns) + _INGESTION_FIELDS)
        for feed in FEEDS
    },
    **{
        f"{feed.name}_csv": pa.schema(_string_fields(["line_text"]) + _INGESTION_FIELDS)
        for feed in FEEDS
    },
    "diagnosis_categories": pa.schema(_string_fields(CATEGORY_TYPES)),
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def add_ingestion_metadata(rows, file_id=1, landed_at=None, first_line=2):
    """Append the file id, a consecutive line number and the landing time to each row."""
    landed_at = landed_at or utc(2024, 1, 1)
    return [
        (*row, file_id, line_no, landed_at)
        for line_no, row in enumerate(rows, first_line)
    ]


def write_extract(extract_dir: Path, files_per_table=1, **tables) -> str:
    """Write `tables` (lists of tuples) as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        (extract_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files_per_table):
            table = pa.Table.from_pylist(rows[part::files_per_table], schema)
            pq.write_table(
                table, extract_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(extract_dir)


EDGE_CASE_DATES = (
    None,
    "",
    "unknown",
    "31/01/2024",
    "2024-02-30",
    "2024",
    "2024-3",
    "+2024-01-05",
)
EDGE_CASE_DATES += (
    "\t2024-2-29 ",
    "2024-05-06T23:59",
    "2099-12-31",
    "12024-01-01",
    "2024-07 x",
)
EDGE_CASE_COSTS = (
    None,
    "",
    "n/a",
    "1,200.00",
    "0",
    "-5.005",
    " 1e3 ",
    ".5",
    "7.",
    "1e16",
    "NaN",
    "+9",
)
EDGE_CASE_COSTS += ("9999999999999999.99", "\N{ARABIC-INDIC DIGIT THREE}")
NAMES = (
    None,
    "",
    " ",
    "Ana",
    "ANA ",
    "Åsa",
    "A\N{COMBINING RING ABOVE}sa",
    'Bo "B"',
    "Li, Jr",
)
NAMES += (
    "a|b",
    "Юля",
    "юля",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
)
TOWNS = (None, "", "Oakby", "OAKBY", " Oakby", "Elmstead", "Fernvale")
DESCRIPTIONS = (None, "Ache", "ache", "Ache ", "Burn", "Cough", "Dizziness", "Eczema")


def generate_edge_case_tables(seed=0):
    """Generate tables with nulls, ties, duplicates, malformed text and hot keys (a third of rows)."""
    rng = random.Random(seed)

    def make_skewed_key(prefix, cardinality):
        uniform_key = f"{prefix}{rng.randrange(cardinality)}"
        choices = [
            f"{prefix}0",
            uniform_key,
            None,
            uniform_key.lower(),
            f" {uniform_key}",
            "",
        ]
        return rng.choices(choices, [33, 55, 7, 2, 2, 1])[0]

    def maybe_corrupt(value, edge_cases):
        return str(value) if rng.random() < 0.85 else rng.choice(edge_cases)

    def make_visit():
        admitted = date(2023, 1, 1) + timedelta(days=5 * rng.randrange(140))
        discharged = admitted + timedelta(days=rng.choice([-1, 0, 0, 4, 5, 5, 9, 40]))
        return (
            (
                make_skewed_key("V", 900)
                if rng.random() < 0.5
                else f"V{rng.randrange(900)}"
            ),
            make_skewed_key("P", 60),
            make_skewed_key("H", 9),
            maybe_corrupt(admitted, EDGE_CASE_DATES),
            maybe_corrupt(discharged, (None, None, None, *EDGE_CASE_DATES)),
            make_skewed_key("D", 10),
            maybe_corrupt(
                rng.choice([100, 100, rng.randrange(50_000) / 100]), EDGE_CASE_COSTS
            ),
        )

    def make_patient():
        birth_date = rng.choice(
            ["1900-01-01", "1964-02-29", "1984-03-01", "2031-01-01", "1500-06-01"]
        )
        names = rng.choice(NAMES), rng.choice(NAMES)
        gender = rng.choice(["F", "M", "m", None])
        return (
            make_skewed_key("P", 70),
            *names,
            gender,
            maybe_corrupt(birth_date, EDGE_CASE_DATES),
            rng.choice(TOWNS),
        )

    def make_hospital():
        beds = rng.choice(["12", " +7 ", "0", "-3", "1,150", "2147483648", "4.0", None])
        return make_skewed_key("H", 10), rng.choice(NAMES), rng.choice(TOWNS), beds

    def make_diagnosis():
        return make_skewed_key("D", 11), rng.choice(DESCRIPTIONS)

    row_factories = {
        VISIT: (make_visit, 90),
        PATIENT: (make_patient, 25),
        HOSPITAL: (make_hospital, 2),
    }
    row_factories[DIAGNOSIS] = (make_diagnosis, 3)
    categories = ["Cardiology", "cardiology", None, "Cardiology", "Lungs", "Nerves"]
    tables = {"diagnosis_categories": list(zip(DESCRIPTIONS[1:], categories))}
    for feed, (make_row, rows_per_file) in row_factories.items():
        tables[feed.raw_table] = _generate_raw_rows(rng, make_row, rows_per_file)
        tables[f"{feed.name}_csv"] = _generate_csv_lines(
            rng, feed, make_row, rows_per_file // 2 + 2
        )

    duplicate_row = (
        None,
        "P0",
        "H0",
        "2024-03-03",
        "2024-03-04",
        "D0",
        "1",
        99,
        2,
        utc(2024, 3, 9),
    )
    tables["visit_raw"] += [duplicate_row] * 120
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


# Landing times by file id: out of id order, tied, a microsecond apart, and at the default cutoff.
_FILE_LANDING_TIMES = {
    7: utc(2023, 2, 1),
    -20: utc(2024, 3, 2, 23, 30),
    -3: utc(2024, 3, 2, 23, 30),
    100: utc(2024, 3, 2, 23, 30),
    9: utc(2024, 4, 1, 23, 30),
    5: utc(2024, 6, 30, 23, 59, 59, 999_999),
    4: utc(2024, 7, 1),
    3: utc(2024, 7, 1, 0, 0, 0, 1),
    2**62: utc(2024, 11, 3, 9),
}


def _generate_raw_rows(rng, make_row, rows_per_file):
    rows = []
    for file_id, landed_at in _FILE_LANDING_TIMES.items():
        rows += add_ingestion_metadata(
            [make_row() for _ in range(rows_per_file)], file_id, landed_at
        )
    redelivered_rows = [row[:-3] for row in rng.sample(rows, rows_per_file)]
    return (
        rows
        + add_ingestion_metadata(redelivered_rows, 50, utc(2024, 9, 9))
        + rng.sample(rows, len(rows) // 10)
    )


def _generate_csv_lines(rng, feed, make_row, rows_per_file):
    def format_field(value):
        text = value or ""
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def make_line():
        fields = [format_field(value) for value in make_row()]
        line = ",".join(fields)
        malformed_lines = [
            "",
            "  ",
            "\t",
            ",",
            fields[0],
            f"{line},",
            f'{line},"a,b",c',
            f"{line}\r",
        ]
        malformed_lines += [
            f'"{line}',
            f'x"y,{line}',
            f"#{line}",
            f"\\,{line}",
            feed.header,
        ]
        return line if rng.random() < 0.7 else rng.choice(malformed_lines)

    headers = dict.fromkeys(_FILE_LANDING_TIMES, feed.header)
    drifted_headers = [
        ",".join(reversed(feed.columns)),
        f"{feed.header},{feed.key}",
        f"{feed.header},x,x",
    ]
    drifted_headers += [
        f"\N{BYTE ORDER MARK}{feed.header}",
        feed.header.upper(),
        "",
        feed.key,
    ]
    headers.update(enumerate(drifted_headers, start=200))
    lines = []
    for file_id, header in headers.items():
        file_lines = [(header,)] + [(make_line(),) for _ in range(rows_per_file)]
        lines += add_ingestion_metadata(
            file_lines,
            file_id,
            _FILE_LANDING_TIMES.get(file_id, utc(2025, 1, 1)),
            first_line=1,
        )
    header_only = add_ingestion_metadata(
        [(feed.header,)], 300, utc(2025, 1, 2), first_line=1
    )
    missing_first_line = add_ingestion_metadata(
        [(feed.header,), (make_line(),)], 301, utc(2022, 1, 1)
    )
    return lines + header_only + missing_first_line
