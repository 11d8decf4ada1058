"""Generate a small version of every input table, filled with edge cases.

All names and values are synthetic test data, and the malformed payloads and lines are
intentional.
"""

import csv
import io
import json
from pathlib import Path
from random import Random

from epitally.schemas import COUNTY_DAILY, INPUT_TABLES, MEASURES, STATE_DAILY
from tests.building import at, day, append_parquet_file, encode

STATES = [
    "Alder",
    "Alder ",
    " Birch",
    "BIRCH",
    "Côte",
    "CÔTE",
    "Elm, Isle of",
    'The "Ship"',
    "𝔉ir",
]
AREAS = [
    ("Alder", 50),
    ("Alder", 50),
    ("Birch  ", 20),
    ("Birch", 30),
    ("côte", 7),
    ("Elm, Isle of", None),
    ('The "Ship"', 0),
    ("𝔉ir", -3),
    ("Unused", 9),
]
POPULATIONS = [None, 0, -5, 2000, 2000, 2000, 2000, 30_000, 30_000, 30_000]
EDGE_CASE_NUMBERS = [None, "", "12", "-3", "007", 12.0, 12_000_000.0, "600.00"]
NON_INTEGER_VALUES = [12.7, "1,204", "<5", "pending", " 4", "+4", "4.", True, "9" * 19]
INVALID_DATES = [
    None,
    "",
    "unknown",
    "2021-02-30",
    "2021-1-5",
    "20211105",
    "0000-01-01",
]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "<html>Bad gateway</html>",
    '{"date": "2021-11-01"}',
    '[{"date": "2021-11-01"',
    '[{"date": "2021-11-01"}] trailing',
    '[{"date": "2021-11-01"}]]',
    '[{"date": "2021-11-01"}],[{}]',
    '[{"date": "2021-11-01"}, 3]',
    '[{"date": "2021-11-01"}, null]',
    '[[{"date": "2021-11-01"}]]',
    "[{'date': '2021-11-01'}]",
]
# Payloads that try to break out of any JSON wrapper a parser puts around them.
JSON_INJECTION_PAYLOADS = [
    '[{"date": "2021-11-03", "state": "A"}]],"x":[',
    '[{"date": "2021-11-03"}]],"closed":true} and more',
    '[]],"values":[[{"date": "x"}],[{"date": "2021-11-03"}]',
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write every input table to a folder and return the folder path."""
    for name, rows in EdgeCaseRowGenerator(seed).tables().items():
        append_parquet_file(folder / f"{name}.parquet", INPUT_TABLES[name], rows)
    return str(folder)


class EdgeCaseRowGenerator:
    """Generates seeded random rows for each input table."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def tables(self) -> dict[str, list]:
        return {name: getattr(self, name)() for name in INPUT_TABLES}

    def county_daily(self) -> list[dict]:
        rows = []
        for uid in range(1, 13):
            for day_number in self._reporting_days(-12, 22):
                state = self._mostly(STATES[uid % len(STATES)], [*STATES, ""])
                name_fields = {
                    "county": f'"{uid}",\\',
                    "state": state,
                    "combined_name": f" \n{state}",
                }
                rows.append(
                    {
                        "uid": 2**33 + uid,
                        "fips": uid,
                        "date": day(day_number),
                        **name_fields,
                    }
                )
        return self._with_figures(rows)

    def state_daily(self) -> list[dict]:
        rows = [
            {"date": day(n), "state": s}
            for s in STATES
            for n in self._reporting_days(-24, 9)
        ]
        return [*self._with_figures(rows), {"date": day(-22)}]

    def state_geo(self) -> list[tuple]:
        return AREAS

    def feed_responses(self) -> list[tuple]:
        rows = []
        for day_number in (63, 64, 65, 79, 80):
            for state in STATES[:5]:
                minutes = 0.0
                for _ in range(self.random.randint(1, 6)):
                    minutes += self.random.choice([0, 30, 60.001, 90, 90.00001, 400])
                    unusable_bodies = [
                        "[]",
                        "[ ]\n",
                        None,
                        self.random.choice(MALFORMED_JSON),
                    ]
                    body = self._mostly(
                        self._payload(day_number), unusable_bodies, chance=0.5
                    )
                    rows.append((at(minutes), day(day_number), state, body))
        return self._with_ids(rows)

    def messages(self) -> list[tuple]:
        valid_payload = encode(self._payload(45))
        payloads = [
            None,
            "",
            "not base64!",
            encode(b'[{"date": "\xff"}]'),
            encode("[]"),
        ]
        payloads += [
            f" {valid_payload[:8]}\r\n{valid_payload[8:]}\n",
            *map(encode, MALFORMED_JSON),
        ]
        payloads += [
            encode(self._payload(self.random.randint(45, 62))) for _ in range(130)
        ]
        versions = [None, 0, 0, 1, 1, 2]
        chunks = [None, 0, 1, 2]
        publish_times = [at(600 * n) for n in range(6)]
        choice = self.random.choice
        rows = self._with_ids(
            [
                (choice(publish_times), payload, choice(versions), choice(chunks))
                for payload in payloads
            ]
        )
        return rows + self.random.sample(rows, 30)

    def raw_files(self) -> list[tuple]:
        contents = ["", "\n", "uid,state,date\r\n"]
        for day_number in range(27, 40):
            records = [
                self._record(day_number) for _ in range(self.random.randint(0, 9))
            ]
            contents.append(self._csv([*COUNTY_DAILY.names, "loc", "Note"], records))
        return self._with_ids([(at(0), "cases.csv", content) for content in contents])

    def staged_files(self) -> list[tuple]:
        rows = []
        for day_number in (-30, -20, -11, 2, 8, 10, 11, 13, 14):
            for version in self.random.sample([1, 2, 3], 2):
                for _ in range(self.random.randint(1, 2)):
                    records = [
                        self._record(day_number)
                        for _ in range(self.random.randint(1, 8))
                    ]
                    content = self._csv(STATE_DAILY.names, records)
                    rows.append(
                        (
                            at(self.random.randint(0, 9)),
                            day(day_number),
                            version,
                            content,
                        )
                    )
        # These uploads have no valid lines, so loading them deletes their dates from history.
        rows += [
            (at(3), day(5), 1, "date,state\n"),
            (at(5), day(11), 4, "date,state\nunknown,A\n"),
        ]
        return self._with_ids(rows)

    def fetched_rows(self) -> list[tuple]:
        rows = []
        for _ in range(80):
            record = self._record(self.random.randint(-100, -95))
            cells = [record.get(name) for name in [*STATE_DAILY.names, "uid"]]
            string_cells = [None if cell is None else str(cell) for cell in cells]
            rows.append((string_cells[: self._mostly(7, [0, 6, 8])],))
        return self._with_ids(rows + rows[:5])

    def feed_files(self) -> list[tuple]:
        rows = []
        for day_number in (-9, -8, -7, 0, 3, 7, 9, 10):
            for state in STATES:
                for _ in range(self.random.randint(0, 3)):
                    hours = self.random.choice(
                        [-600, -600, -516, -507, -504, -502.5, -492, -400]
                    )
                    unusable_bodies = ["[]", None, self.random.choice(MALFORMED_JSON)]
                    state_payload = json.dumps(
                        [self._record(day_number) | {"state": state} for _ in range(2)]
                    )
                    body = self._mostly(
                        state_payload,
                        [self._payload(day_number), *unusable_bodies],
                        chance=0.6,
                    )
                    rows.append((at(60 * hours), day(day_number), state, body))
        return self._with_ids(rows)

    def _mostly(
        self, default: object, alternatives: list, chance: float = 0.08
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def _reporting_days(self, first_day: int, last_day: int) -> list[int]:
        """Return day numbers, omitting some for all locations and adding random gaps per location."""
        gap_start = self.random.randint(first_day, last_day)
        gap_days = range(gap_start, gap_start + self.random.choice([1, 3, 14, 20]))
        days = [
            n for n in range(first_day, last_day + 1) if n % 11 and n not in gap_days
        ]
        return [n for n in days if self.random.random() > 0.1]

    def _with_figures(self, keys: list[dict]) -> list[dict]:
        """Generate measures for each key, injecting duplicate keys, exact duplicates and nulls."""
        rows = []
        for key in keys + self.random.sample(keys, len(keys) // 4):
            measures = {
                "population": self._mostly(2000 * len(key["state"]), POPULATIONS),
                "confirmed": self.random.randint(100, 102),
                "deaths": self.random.randint(0, 1),
                "confirmed_daily": self._mostly(
                    self.random.randint(0, 9), [-60, -4, 80], 0.2
                ),
                "deaths_daily": self.random.randint(-1, 2),
            }
            row = key | measures
            rows.append({name: self._mostly(row[name], [None], 0.04) for name in row})
        return rows + self.random.sample(rows, len(rows) // 8)

    def _record(self, day_number: int) -> dict:
        date_string = self.random.choice(
            [f"{day(day_number)}T00:00:00.000Z", str(day(day_number))]
        )
        record = {
            "uid": self._mostly(
                self.random.randint(1, 6), [90_100_001_205.0, "2", "x", None]
            ),
            "fips": self._mostly(1001, EDGE_CASE_NUMBERS + NON_INTEGER_VALUES),
            "county": self._mostly(
                "North", ["", " N ", 'N "Old", \\', "#N", None], 0.3
            ),
            "state": self._mostly(self.random.choice(STATES), ["", None]),
            "date": self._mostly(
                date_string, [*INVALID_DATES, *[str(day(day_number - 1))] * 7], 0.15
            ),
        }
        for name in MEASURES:
            value = self._mostly(self.random.randint(-2, 50), EDGE_CASE_NUMBERS)
            record[name] = self._mostly(value, NON_INTEGER_VALUES, 0.02)
        extra_fields = [
            {"loc": {"at": [1.5, 2]}},
            {"Note": "a, b"},
            {"loc": [], "State": None},
        ]
        record |= self._mostly({}, extra_fields, 0.2)
        return {
            name: value for name, value in record.items() if self.random.random() > 0.02
        }

    def _payload(self, day_number: int) -> str:
        records = [self._record(day_number) for _ in range(self.random.randint(1, 4))]
        records_with_duplicates = records + records[: self._mostly(0, [1])]
        return json.dumps(
            records_with_duplicates, ensure_ascii=self.random.random() < 0.5
        )

    def _csv(self, columns: list[str], records: list[dict]) -> str:
        header = self.random.sample(columns, len(columns) - self._mostly(0, [1], 0.2))
        header = self._mostly(header, [["", *header]], 0.4)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.random.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for index, record in enumerate(records + records[:1]):
            cells = [({"": index} | record).get(name) for name in header]
            writer.writerow(self._mostly(cells, [cells[:-1], [*cells, ""], []]))
        return buffer.getvalue()

    def _with_ids(self, rows: list[tuple]) -> list[tuple]:
        ids = self.random.sample(range(len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]
