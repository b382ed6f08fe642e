"""Generate small tables of allowed but unusual values. All names and malformed text are synthetic test data.

IDs are negative, very large and sparse. Foreign keys lack dimension rows, codes and names are duplicated, a third of
the rows share one skewed key, numbers reach the limits of their type, and text contains quotes, line breaks and
characters outside the Basic Multilingual Plane.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

from skymart.schemas import FLIGHT
from tests.support import write_tables

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
AIRLINES = ["AA", "BB", "CC", "aa", "É1"]
AIRPORTS = ["HUB", "P1", "P2", "P3", "p1", "P1 ", "𝔸1", "ﬁ", "a:b", "1:"]
NAMES = [
    "Same",
    "Same",
    "same",
    "Same ",
    'The "Old", One',
    "Zürich",
    "two\nlines",
    None,
]
DATES = [(2023, 1, day) for day in (1, 2, 3, 4, 9, 11)] + [
    (2022, 1, 1),
    (2022, 1, 2),
    (2022, 12, 31),
    (2020, 1, 5),
]
EDGE_CASE_DATES = [
    (2023, 2, 30),
    (2020, 2, 29),
    (1900, 2, 29),
    (0, 1, 1),
    (1, 1, 9),
    (9999, 12, 1),
    (1969, 12, 31),
]
EDGE_CASE_DATES += [(1582, 10, 10), (2023, 13, 1), (2023, 0, 99)]
INVALID_DATES = [
    (None, 1, 1),
    (2023, None, 1),
    (2023, 1, -1),
    (2023, 1, 100),
    (10000, 1, 1),
    (INT_MAX, 1, INT_MIN),
]
VALID_TIMES = [
    "00:00:00",
    "00:10:00",
    "00:30:00",
    "00:30:01",
    "03:00:00",
    "06:30:01",
    "12:30:02",
    "23:40:00",
    "23:59:59",
]
EDGE_CASE_TIMES = [
    None,
    "",
    " ",
    "NA",
    " NuLl\t",
    "930",
    "8:15:30",
    " 08:15:30",
    "08:15:30\n",
    "24:00:00",
    "12:60:00",
]
EDGE_CASE_TIMES += [
    "08:15:30.",
    "08:15:30.5",
    "08:15:30.1239999",
    "08:15:30.12345678",
    "０８:１５:００",
    "ab:cd:ef",
    "\x0b",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NA",
    "NaN",
    "null",
    "Null",
    "12.0",
    "-12.9",
    "+7",
    "-0.5",
    "007",
    "12.",
    ".5",
    "1e3",
    " 1",
]
EDGE_CASE_NUMBERS += [
    "1\n",
    "1,204",
    "١٢",
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "9" * 50,
    "0." + "9" * 30,
]
EDGE_CASE_FLAGS = [
    None,
    "N/A",
    "1.0",
    "0.9",
    "2",
    "TRUE",
    "False",
    "t",
    "yes",
    " true",
    "falſe",
    "4294967296",
]
REASONS = [
    "weather",
    "Weather ",
    " WEATHER",
    "\tweather",
    "Ébauche",
    "",
    " ",
    "NA",
    'a "b", c\\',
    "𝔸" * 50,
    "x" * 51,
]


class _RandomDataGenerator(Random):
    def mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.1
    ):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def ids(self, count: int) -> list[int]:
        """Generate ascending IDs in runs separated by gaps of widely varying size."""
        ids = [-70_000]
        while len(ids) < count:
            ids.append(ids[-1] + self.mostly([1, 1, 2], [65_535, 2**20, 2**41], 0.03))
        return ids

    def delay(self) -> int | None:
        return self.mostly(
            [-4, -3, 0, 5, 14, 15, 16, 40],
            [None, None, None, 900, -300, INT_MAX, INT_MIN],
            0.08,
        )

    def airport(self, code: str | None) -> dict:
        location = {
            "city": self.choice(["Town", "town", None]),
            "state": self.choice(["North", "North ", "South", None]),
        }
        return {"iata_code": code, "airport": self.choice(NAMES), **location}

    def flight(self) -> dict:
        year, month, day = self.mostly(DATES, EDGE_CASE_DATES + INVALID_DATES)
        return {
            "year": year,
            "month": month,
            "day": day,
            "airline": self.mostly(AIRLINES, [None, "ZZ", "NEW", " bb", ""]),
            "tail_number": self.mostly(["HOT", "HOT", "T1", "T2", "t1", ""], [None]),
            "origin_airport": self.mostly(
                ["HUB"] * 12 + AIRPORTS, [None, "NEW1", "NEW2", "hub", "X" * 11]
            ),
            "destination_airport": self.mostly(
                ["HUB", "P2"] * 8 + AIRPORTS, [None, "NEW1", "NA"]
            ),
            "distance": self.mostly([100, 250], [None, 0, -5, INT_MAX]),
            "arrival_delay": self.delay(),
            "departure_delay": self.delay(),
            "departure_time": self.mostly(VALID_TIMES, EDGE_CASE_TIMES, 0.2),
            "cancelled": self.mostly([False], [True, None], 0.2),
            "cancellation_reason": self.mostly([None], REASONS),
        }

    def feed_row(self) -> dict:
        row = {
            name: value if value is None else str(value)
            for name, value in self.flight().items()
        }
        for name in ("year", "day", "distance", "arrival_delay"):
            row[name] = self.mostly([row[name]], EDGE_CASE_NUMBERS, 0.06)
        row["cancelled"] = self.mostly([row["cancelled"], "0"], EDGE_CASE_FLAGS)
        row["tail_number"] = self.mostly(
            [row["tail_number"]], ["T" * 20, "T" * 21], 0.03
        )
        return row

    def fact(self) -> dict:
        flight = self.flight()
        year, month, day = self.mostly(DATES, EDGE_CASE_DATES)
        return {
            **flight,
            "date_key": self.mostly([year * 10000 + month * 100 + day], [7, 8], 0.05),
            "airline_key": self.mostly([1, 1, 2, 3], [0, 4, 5, 77]),
            "origin_airport_key": self.mostly([0], list(range(-1, 9)), 0.5),
            "dest_airport_key": self.mostly([1, 2], list(range(-1, 9)), 0.4),
            "cancelled_flag": bool(flight["cancelled"]),
            "departure_time": self.mostly(
                [f"{time}.{ms}" for time in VALID_TIMES for ms in ("000", "999")],
                EDGE_CASE_TIMES,
            ),
            "cancel_reason": self.mostly(
                [None], REASONS, 0.5 if flight["cancelled"] else 0.02
            ),
            "source_year": self.choice([2015, 2022, 2023, 2024]),
        }

    def with_repeats(self, records: list[dict], id_column: str) -> list[dict]:
        """Duplicate single rows and row ranges at later positions, then assign IDs and shuffle the row order."""
        for length in (1, 2, 3, 3, 10, 60):
            start = self.randrange(len(records) // 2)
            insert_at = self.randrange(start + length, len(records) + 1)
            records[insert_at:insert_at] = records[start : start + length]
        records += [records[0]] * 40
        with_ids = [
            {**record, id_column: record_id}
            for record, record_id in zip(records, self.ids(len(records)))
        ]
        return self.sample(with_ids, len(with_ids))


def _generate_csv_lines(generator: _RandomDataGenerator) -> list[dict]:
    def format_field(value: str | None) -> str:
        value = (value or "").replace("\n", " ")
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set('",') or generator.random() < 0.1
            else value
        )

    columns = [name.upper() for name in FLIGHT.columns]
    headers = {
        "2023/plain.csv": columns,
        "2022/shuffled.csv": [
            "REMARKS",
            *generator.sample(columns, len(columns)),
            "YEAR",
            "",
        ],
        "lacking.csv": columns[2:],
        "lower.csv": [name.lower() for name in columns],
    }
    files = {
        "empty_header.csv": ["", "1,2"],
        "broken_header.csv": ['"YEAR,' + ",".join(columns), "1"],
    }
    files["header_only.csv"] = [",".join(columns)]
    for file_name, header in headers.items():
        rows = [generator.feed_row() for _ in range(40)]
        files[file_name] = [",".join(map(format_field, header))]
        files[file_name] += [
            ",".join(format_field(row.get(name.lower(), "x")) for name in header)
            for row in rows
        ]
        files[file_name] += [
            "",
            " ",
            ",",
            '""',
            '"',
            '"a"b',
            'a"b',
            '"a" ,b',
            '"""",""',
            '"NA",null',
            "," * 40,
        ]
        files[file_name] += [",".join(header), '"' + 'x"",' * 20_000 + '",1']
    return [
        {"file_name": file_name, "line_no": 3 * index - 5, "line": line}
        for file_name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    generator = _RandomDataGenerator(seed)

    def make_airlines(year: int, *extra_codes: str | None) -> list[dict]:
        return [
            {"source_year": year, "iata_code": code, "airline": generator.choice(NAMES)}
            for code in (*AIRLINES, *extra_codes)
        ]

    def make_airports(year: int, *extra_codes: str | None) -> list[dict]:
        return [
            {"source_year": year, **generator.airport(code)}
            for code in (*AIRPORTS, *extra_codes)
        ]

    def make_flights(make_row, id_column: str, years: list[int]) -> list[dict]:
        yearly_rows = (
            [{**make_row(), "source_year": year} for _ in range(220)] for year in years
        )
        return [
            row
            for rows in yearly_rows
            for row in generator.with_repeats(rows, id_column)
        ]

    dates = [
        {"date_key": y * 10000 + m * 100 + d, "year": y, "month": m, "day": d}
        for y, m, d in DATES + EDGE_CASE_DATES
    ]
    overlong_city_row = {"source_year": 2026, "iata_code": "LONG", "city": "c" * 51}
    return write_tables(
        folder,
        flight_csv_lines=_generate_csv_lines(generator),
        feed_flights=make_flights(
            generator.feed_row, "row_id", [2015, 2022, 2023, 2025]
        ),
        feed_airlines=make_airlines(2015)
        + make_airlines(2022, "NEW")
        + make_airlines(2023)
        + make_airlines(2024, "AA", "NA", None),
        feed_airports=make_airports(2015, "HUB")
        + make_airports(2022, "NEW1")
        + make_airports(2023)
        + make_airports(2024)
        + [overlong_city_row],
        staged_flights=make_flights(
            generator.flight, "flight_id", [2015, 2022, 2023, 2024]
        ),
        staged_airlines=make_airlines(2015)
        + make_airlines(2022, "NEW")
        + make_airlines(2023, "NEW", "")
        + make_airlines(2030, "ZZ"),
        staged_airports=make_airports(2015)
        + make_airports(2022, "NEW1")
        + make_airports(2023, "NEW2", "NEW1", ""),
        fact_flight=generator.with_repeats(
            [generator.fact() for _ in range(2500)], "flight_id"
        ),
        dim_date=[*dates, {**dates[0], "date_key": 7}, {**dates[0], "date_key": 9}],
        dim_airline=[
            {**row, "airline_key": key}
            for key, row in enumerate(make_airlines(0, "BB", "IDLE"))
        ],
        dim_airport=[
            {**row, "airport_key": key}
            for key, row in enumerate(make_airports(0, "P2"))
        ],
    )
