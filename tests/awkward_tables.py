"""Generate small versions of all tables with a high density of edge cases that are rare in real data.

All names, titles and malformed values are synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalogkit.sources.tables import SCHEMAS
from catalogkit.spec import TITLE_CATALOG

TITLES = [
    *(
        "Red River",
        "red river",
        "Réd Rivér",
        "Réd Rivers",
        "Red Rover",
        "The Lighthouse of Red",
        "Él y RED",
        "r\nd",
    ),
    *(
        "100% Wolf",
        "1000 Days",
        "13 Days",
        "100%",
        "a_b",
        "back\\slash",
        "(.*)",
        "🎬 r🎬d",
        "Ωμέγα",
        "Тал",
        "Metal",
    ),
    *(
        " padded ",
        " ",
        "x",
        "xy",
        'say "hi", twice',
        "Unpronounceablesupercalifragilistic",
        "a" * 60,
        "red " * 63,
    ),
]
PEOPLE = [
    *(
        "Ana Ruiz",
        "ANA RUIZ",
        "Ána Ruiz",
        "Ána Ruiz",
        "Ana Ruis",
        "Ana Luis",
        "Bo Chen",
        "Bo  Chen",
        "Jr.",
        "NA",
    ),
    *(
        'Cy "Ace" Tal',
        "Di\\Eve",
        "\tTab Lee",
        "Øre Åse",
        "Ore Ase",
        "李",
        "🎬",
        "X",
        "Y",
        "Natal Roe",
        "Eli Fox",
    ),
]
COUNTRIES = ["", "Spain", "SPAIN", "España", "France", "Italy", "Peru", "(none)"]
CATEGORIES = ["", "Dramas", "dramas", "Comédies", "Docs", "Tales", "Noir"]
DATES = [
    *(
        "March 4, 2020",
        " march 04, 2020 ",
        "SEP 25, 2021",
        "May 1, 1999",
        "2020-3-4",
        "2020-03-04 9:05:00",
    ),
    *(
        "2024-03-10T2:30:00",
        "2020-03-04 24:00:00",
        "3/4/2020",
        "24/3/2020",
        "13/13/2020",
        "2020/3/4",
        "4 March 2020",
    ),
    *(
        "4-mar-2020",
        "20200304",
        "20201304",
        "February 30, 2021",
        "2020-3-4\n",
        "3/4/20",
        "1500-3-1",
        "soon",
        None,
    ),
]
YEARS = ["2020", "2020", "1999", " 2001 ", "+7", "-0", "0", "2147483647", "NaN", None]
DURATIONS = [
    "90 min",
    "91 min",
    " 007 MIN ",
    "1 Season",
    "2 séasons",
    "12345 min",
    "90  min",
    "90 min\n",
    "",
    None,
]
DESCRIPTIONS = [
    "red red river",
    "Two\r\nlines\n",
    'A "tale", of\\',
    " ",
    "lighthouse, Lighthouse!",
    "NA",
    "",
    None,
]
FAULTS = {
    "show_id": [None, "", "NULL", "s0123456789"],
    "title": [None, "None", "é" * 256],
    "type": ["Documentary"],
    "release_year": ["2147483648", "20.0", "\t2020", "２０２０"],
    "director": ["Bo Chen," + "n" * 256],
    "country": [" " + "c" * 101],
    "description": ["é" * 32768],
}
TERMS = [
    *(
        None,
        "",
        " ",
        "red",
        "RÉD",
        " red ",
        "r_d",
        "%",
        "%%",
        "_",
        "__",
        "_%_%_",
        "_" * 40,
    ),
    *("\\", "100\\", "\\\\", "\\_"),
    *(
        "100%",
        "100\\%",
        "\\red",
        "(",
        ".*",
        "e%e%e",
        "red river",
        "a" * 9,
        "a" * 61,
        "r🎬",
        "lighthose",
        "rivr rovers",
    ),
    *(
        "ωμεγ",
        "unpronounceablesupercalifragilistik",
        "xnpronounceablesuprcalifragilistic",
        "zzzzzz",
        "A",
        "O",
    ),
]

# Just before the spring daylight saving time transition in New York.
START = datetime(2024, 3, 10, 1, 30)


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values):
        return self.random.choice(values)

    def cell(self, names):
        joined_names = self.pick([",", ", ", " , "]).join(
            self.random.choices([*names, ""], k=self.random.randint(0, 5))
        )
        return self.pick([joined_names] * 7 + [None, "N/A", " "])

    def raw_row(self, n_keys):
        row = {
            "show_id": self.pick(["s{}"] * 6 + ["S{}", "s{} ", "š{}"]).format(
                self.random.randrange(n_keys)
            ),
            "type": self.pick(["Movie", "movie", "TV Show", "", None]),
            "title": self.pick(TITLES),
            "director": self.cell([*PEOPLE[:12], "New Face", "NÉW FACE"]),
            "cast_names": self.cell(PEOPLE[4:]),
            "country": self.cell(COUNTRIES),
            "date_added": self.pick(DATES),
            "release_year": self.pick(YEARS),
            "rating": self.pick(["PG", "1234567890", "NA", None]),
            "duration": self.pick(DURATIONS),
            "listed_in": self.cell(CATEGORIES),
            "description": self.pick(DESCRIPTIONS),
        }
        return row | {
            column: self.pick(invalid_values)
            for column, invalid_values in FAULTS.items()
            if self.random.random() < 0.03
        }

    def with_repeats(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def export(self):
        rows = [self.raw_row(150) for _ in range(160)]
        chain_rows = [
            {
                "show_id": f"c{n}",
                "title": "Chain",
                "cast_names": f"Link {n}, Link {n + 1}",
            }
            for n in range(5)
        ]
        edge_case_rows = [
            {
                "show_id": "c9",
                "title": "Chain",
                "director": "Link 0",
                "cast_names": "Eli Fox",
            },
            {
                "show_id": "alone",
                "title": "Alone",
                "director": "Hermit",
                "cast_names": "hermit",
            },
            {"show_id": "swap", "title": "Swap", "director": "Z"},
            {"show_id": "swap", "title": "Swap", "cast_names": "Z"},
            {"show_id": "same", "title": "Same", "rating": "NA"},
            {"show_id": "same", "title": "Same", "rating": ""},
            {},
            {},
        ]
        return self.with_repeats(rows) + chain_rows + edge_case_rows

    def csv_text(self):
        header = [
            name
            for name in [*TITLE_CATALOG.headers.values(), "score"]
            if self.random.random() > 0.02
        ]
        self.random.shuffle(header)
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, lineterminator=self.pick(["\n", "\r\n", "\n\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(self.random.randint(0, 9)):
            row = self.raw_row(150) | {
                "score": self.pick(["1", "1", " -2.5e3", ".5", "9" * 20, "nan"])
            }
            fields = [row.get(name, row["cast_names"]) for name in header]
            writer.writerow(
                self.pick(
                    [fields] * 6
                    + [fields[:5], [*fields, ""], [*fields, "a", "b"], [" "]]
                )
            )
        prefix = self.pick(["", "\ufeff", "\ufeff\r\n", "\n"])
        return prefix + self.pick([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])

    def files(self):
        csv_by_key = {f"day {n % 3}/part+{n}%.csv": self.csv_text() for n in range(14)}
        csv_by_key |= {
            "_hidden/.é:[1]*.csv": self.csv_text(),
            "copy.csv.gz": csv_by_key["day 0/part+0%.csv"],
        }
        csv_by_key |= {
            "zero.csv": "",
            "blank.csv": "\r\n\n",
            "mark.csv": "\ufeff",
            "lost.csv": None,
        }
        objects = [
            {"object_key": key, "csv_text": text} for key, text in csv_by_key.items()
        ]
        for error_code in ("NoSuchKey", "404", "403", "x"):
            objects.append(
                {"object_key": error_code, "error_code": error_code, "csv_text": "a\n1"}
            )
        return [
            obj | {"fetched_at": START + timedelta(minutes=7 * n)}
            for n, obj in enumerate(objects)
        ]

    def stored_catalog(self):
        keys = [f"s{n}" for n in range(70)] + ["s1 ", "S70"]
        tables = {
            "titles": [
                {
                    "show_id": key,
                    "title": self.pick([*TITLES, "", "NA"]),
                    "type": self.pick(["Movie", "movie", "", "(none)", None]),
                    "release_year": self.pick([2020, 2020, 2020, 0, -1, None]),
                    "rating": self.pick(["PG", " ", None]),
                    "duration": self.pick(DURATIONS),
                    "date_added": self.pick(
                        [date(2019, 12, 31), date(2020, 3, 1), date(2021, 1, 15), None]
                    ),
                    "description": self.pick(DESCRIPTIONS),
                }
                for key in keys
            ]
        }
        name_lists = (
            ["", "ANA RUIZ", *PEOPLE[4:14], *PEOPLE[15:]],
            ["", *COUNTRIES[2:6], "(none)"],
            ["", *CATEGORIES[2:6]],
        )
        for list_spec, names in zip(TITLE_CATALOG.lists, name_lists):
            ids = [3 * n + 1 for n in range(len(names) + 3)]
            tables[list_spec.dimension] = [
                {"id": n, "name": name}
                for n, name in zip(ids, [*names, " Unused", "Orphan"])
            ]
            links = {
                (
                    self.pick([*keys, "S2", "s80"]),
                    self.pick([*ids[:5], *ids[:-3], ids[-1]]),
                )
                for _ in range(130)
            }
            tables[list_spec.link_table] = [
                {"show_id": k, list_spec.id_column: n}
                for k, n in [*sorted(links), ("s81", ids[-2])]
            ]
        return tables

    def feed(self, id_col, time_col, n_rows, gaps, make_row):
        delays = [0, 0, 1, 1, 45, 599, 600, 601, 200_000, -30]
        rows, event_time = [], START
        for event_id in self.random.sample(range(n_rows), n_rows):
            event_time += timedelta(seconds=self.pick(gaps))
            received_at = event_time + timedelta(seconds=self.pick(delays))
            rows.append(
                {
                    id_col: event_id,
                    time_col: event_time,
                    "received_at": received_at,
                    **make_row(),
                }
            )
        rows[5][time_col] += timedelta(days=9)
        return self.with_repeats(rows)

    def update(self):
        change_kind = self.pick(["upsert"] * 6 + ["delete", "delete", "UPSERT"])
        hot_key_row = {
            "show_id": self.pick(["s3", "S3"]),
            "title": self.pick(["One", "Two"]),
        }
        hot_key_row["listed_in"] = self.cell(CATEGORIES)
        row = self.pick([self.raw_row(90), self.raw_row(90), hot_key_row])
        return {
            "change_kind": change_kind,
            **({"show_id": row["show_id"]} if change_kind == "delete" else row),
        }

    def user(self):
        return self.pick([1, 1, 1, 1, 2, None, self.random.randrange(40)])

    def request(self):
        return {"visitor_id": self.user(), "term": self.pick(TERMS)}

    def keystroke(self):
        return {"session_id": self.user(), "term": self.pick(TERMS)}

    def tables(self):
        return {
            "catalog_export": self.export(),
            "export_files": self.files(),
            **self.stored_catalog(),
            "catalog_updates": self.feed(
                "update_id", "changed_at", 130, [0, 0, 1, 400], self.update
            ),
            "search_requests": self.feed(
                "request_id", "requested_at", 300, [0, 1, 900, 1800], self.request
            ),
            "search_keystrokes": self.feed(
                "keystroke_id",
                "typed_at",
                300,
                [0, 0.001, 0.999, 1, 90],
                self.keystroke,
            ),
            "part": [
                {"p_partkey": n, "p_name": name}
                for n, name in enumerate(["a  b a", " A\tb,", "NA é", "", None])
            ],
        }


def write_tables(tables, output_dir):
    """Write lists of row dicts as Parquet tables with their declared schemas. Requires an active SparkSession."""
    schemas = {**SCHEMAS, "part": "p_partkey bigint, p_name string"}
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(schemas[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
