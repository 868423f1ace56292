"""Generate a small edge-case dataset: nulls, ties, hot keys, Unicode variants and malformed files.

All data is synthetic test data, including the deliberately corrupted files.
"""

import json
import math
import pickle
import random
from datetime import UTC, date, datetime, timedelta

from tallyhouse.sources.product_csv import HEADER

UNICODE_VARIANTS = ["Café", "Café", "CAFÉ", " café ", "ΟΔΟΣ", "οδος", "İz", "Ａ", "😀"]
EDGE_CASE_STRINGS = [
    "",
    " ",
    'say "hi"',
    "a;b",
    "back\\slash",
    "null",
    "x::y",
    "a====b",
]
METHODS = [
    "available",
    "price_abs",
    *["price_percent", "quantity_add", "quantity_sub"] * 3,
]
START = datetime(2024, 3, 2, 20, tzinfo=UTC)


def generate_edge_case_tables(seed):
    """Return all twelve dataset tables as lists of rows in shuffled order."""
    generator = _DatasetGenerator(seed)
    tables = {
        "stored_properties": [
            generator.listing(id) for id in generator.sample(range(-20, 300), 90)
        ],
        "stored_reviews": [{"id": 3 * n, **generator.review()} for n in range(200)],
        "stored_tracks": generator.stored_tracks(),
        "stored_products": [
            generator.product(id) for id in generator.sample(range(1, 400), 100)
        ],
        "incoming_tracks": [
            generator.offer(seq) for seq in generator.sample(range(-50, 900), 200)
        ],
        "change_log": generator.feed(),
        "property_files": generator.files(
            generator.property_file, ["", "[]", "{}", "[1]", "[] []", "null"]
        ),
        "review_files": generator.files(
            generator.review_file, ["", "name;rating\nx;1\n"]
        ),
        "track_text_files": generator.files(
            generator.text_file, ["", "=====\n", "year::2011.0", "tempo::"]
        ),
        "product_files": generator.files(
            generator.product_file, ["", "\r\n", HEADER, "a;1;1;x;y;True;1"]
        ),
        "track_pickle_files": generator.files(generator.track_pickle, _BAD_PICKLES),
        "change_log_files": generator.files(generator.log_pickle, _BAD_PICKLES),
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


_BAD_PICKLES = [
    b"",
    pickle.dumps([]),
    pickle.dumps({"method": "hidden"}),
    pickle.dumps([{"method": "hidden"}, ["no", "dict"]]),
    pickle.dumps([{"method": "hidden", "year": date(2020, 1, 1)}]),
    pickle.dumps([{"method": "hidden", "tags": ["nested"]}]),
    pickle.dumps([{"method": "hidden"}])[:-1],
    pickle.dumps([{"method": "without a name", 7: "number as key"}, {}]),
]


class _DatasetGenerator(random.Random):
    def mostly(self, default, *edge_cases, rate=0.15):
        return self.choice(edge_cases) if self.random() < rate else default

    def name(self):
        if self.random() < 0.3:
            return "hot"
        return self.mostly(
            f"n{self.randrange(45)}",
            None,
            None,
            *UNICODE_VARIANTS,
            *EDGE_CASE_STRINGS,
            rate=0.25,
        )

    def files(self, make_content, fixed_contents):
        contents = [make_content() for _ in range(24)]
        contents += [*fixed_contents, *self.sample(contents, 3)]
        file_numbers = self.sample(range(-5, 500), len(contents))
        return [
            (n, self.choice(["_a", "b", f"f{n}"]), c)
            for n, c in zip(file_numbers, contents)
        ]

    def some(self, make_record):
        return [make_record() for _ in range(self.choice([1, 2, 3, 5, 8, 20]))]

    def listing(self, id):
        return {
            "id": id,
            "name": self.name(),
            "street": self.mostly(
                f"улица {self.randrange(6)}", None, "", "two\nlines "
            ),
            "city": self.mostly(
                self.choice(["Осло", "Oslo"]), None, "", *UNICODE_VARIANTS, rate=0.3
            ),
            "zipcode": self.mostly(self.randrange(3), None),
            "floors": self.mostly(self.randrange(1, 9), None, 0, -1),
            "year": self.mostly(self.randrange(1900, 2020), None),
            "parking": self.randrange(2),
            "prob_price": self.mostly(
                1000 * self.randrange(1, 30), None, 0, -5, 2**53 + 1
            ),
            "views": self.mostly(self.randrange(10), None),
        }

    def property_file(self):
        records = []
        for id in self.choices(range(280, 420), k=self.randrange(1, 7)):
            fields = {
                **self.listing(id),
                "parking": self.random() < 0.5,
                "more": {"id": ["}", {}]},
            }
            invalid_overrides = (
                {"id": None},
                {"year": 1.0},
                {"name": 5},
                {"parking": 1},
                {"views": 2**63},
            )
            fields.update(self.mostly({}, *invalid_overrides, rate=0.04))
            records.append(dict(self.sample(sorted(fields.items()), len(fields))))
        json_options = {
            "indent": self.choice([None, 2]),
            "ensure_ascii": self.random() < 0.5,
        }
        return json.dumps(records, **json_options)

    def review(self):
        return {
            "property_name": self.mostly(self.name(), "nowhere"),
            "rating": self.mostly(self.randrange(10, 51) / 10, None, 4.0),
            **{
                score: self.randint(1, 5)
                for score in ("convenience", "security", "functionality")
            },
            "comment": self.mostly(
                "fine", None, "one\r\n\r\ntwo", *EDGE_CASE_STRINGS, rate=0.5
            ),
        }

    def field(self, text):
        needs_quoting = any(
            character in text for character in ";\n"
        ) or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quoting or self.random() < 0.1
            else text
        )

    def review_file(self):
        header = self.sample(
            ["name", "rating", "convenience", "security", "functionality", "x"], 6
        )
        lines = [[*header, "comment"]]
        for review in self.some(self.review):
            rating = self.mostly(
                review["rating"] or " +.5e1 ", "4,5", "NaN", "", "1d", rate=0.02
            )
            fields = {
                **review,
                "name": review["property_name"] or "",
                "rating": rating,
                "x": "-",
            }
            trailing_fields = self.mostly(
                [review["comment"] or ""], [], ["one", "too many"]
            )
            lines += [
                [*(str(fields[column]) for column in header), *trailing_fields],
                *self.mostly([], [[]]),
            ]
        newline = self.choice(["\n", "\r\n"])
        return newline.join(
            ";".join(map(self.field, line)) for line in lines
        ) + self.choice(["", newline])

    def track(self):
        is_hot_key = self.random() < 0.3
        return {
            "artist": (
                "hot"
                if is_hot_key
                else self.mostly(f"a{self.randrange(4)}", *UNICODE_VARIANTS, rate=0.4)
            ),
            "song": (
                "hot"
                if is_hot_key
                else self.mostly(
                    f"s{self.randrange(3)}", *EDGE_CASE_STRINGS, "S1", "s1\t"
                )
            ),
            "duration_ms": self.mostly(1000 * self.randrange(9), None),
            "year": (
                2015 if is_hot_key else self.mostly(self.randrange(2009, 2013), 0, -1)
            ),
            "tempo": self.mostly(self.randrange(600, 610) / 7, None, 0.0),
            "genre": self.mostly(
                "pop", None, "", "(none)", "pop, rock", *UNICODE_VARIANTS, rate=0.5
            ),
        }

    def stored_tracks(self):
        tracks = (self.track() for _ in range(110))
        tracks_by_key = {
            (t["artist"], t["song"], t["year"]): t
            for t in tracks
            if t["artist"] != "hot"
        }
        return [
            {"id": 2 * n, **track} for n, track in enumerate(tracks_by_key.values())
        ]

    def offer(self, seq):
        overrides = self.mostly(
            {}, {"artist": None}, {"year": None}, {"tempo": math.nan}
        )
        received_at = START + timedelta(hours=seq + self.mostly(0, 700))
        return {"seq": seq, **self.track(), **overrides, "received_at": received_at}

    def text_file(self):
        lines = []
        for track in self.some(self.track):
            pad = self.choice(["", " ", "\t", " "])
            lines += self.mostly(
                [], ["tempo::slow", "tempo::1"], ["note"], ["::x"], ["a:::b"]
            )
            lines += [
                f"{pad}{k}{pad}::{pad}{v}{pad}"
                for k, v in track.items()
                if v is not None
            ]
            lines += self.mostly(
                [], ["year::soon"], ["Year::x"], [" ====::y"], rate=0.05
            )
            lines += self.mostly(
                ["====="], ["====", "=====::z"], ["======", "", "====="]
            )
        return self.choice(["\n", "\r\n"]).join(lines[: self.choice([None, -1])])

    def track_pickle(self):
        def make_record():
            edge_cases = (
                None,
                "1.9",
                1.9,
                -1.9,
                " 7 ",
                True,
                "",
                "1_0",
                math.inf,
                math.nan,
                10**30,
            )
            overrides = {
                self.choice(["duration_ms", "year", "tempo"]): self.choice(edge_cases)
            }
            fields = {
                **self.track(),
                **self.mostly({}, overrides, rate=0.3),
                "plays": 1,
            }
            return {key: value for key, value in fields.items() if self.random() < 0.93}

        return pickle.dumps(self.some(make_record), self.randint(2, 5))

    def product(self, id):
        return {
            "id": id,
            "name": self.name(),
            "price": self.mostly(
                self.randrange(1, 9000) / 70, None, None, 0.25, 0.0, -8.0
            ),
            "quantity": self.mostly(self.randrange(40), None, -3, rate=0.08),
            "category": self.choice(
                ["Unknown", "fruit", "tools", "посуда", "ａ", "😀"]
            ),
            "from_city": self.mostly("Осло", None),
            "is_available": self.mostly(self.randrange(2), None),
            "views": self.mostly(self.randrange(99), None),
            "update_count": self.randrange(4),
        }

    def product_file(self):
        def make_line():
            fields = [
                self.name() or "",
                self.mostly(
                    str(self.randrange(999) / 8), "", "12,50", " 3 ", "inf", "1e999"
                ),
                self.mostly(
                    str(self.randrange(50)), "", "2.0", "+4", "-1", "9" * 20, "٣"
                ),
                *self.mostly(
                    ["fruit"], [], [], [""], ["Tools"], ["a b"], ["посуда"], rate=0.5
                ),
                self.mostly("Осло", "осло", ""),
                self.mostly("True", "False", "true", "True ", "", rate=0.5),
                self.mostly("7", "7k", ""),
            ]
            fields = self.mostly(
                fields, fields[:1], fields[:3], [*fields, ""], rate=0.06
            )
            return ";".join(map(self.field, fields))

        newline = self.choice(["\n", "\r\n", "\r\r\n", "\r"])
        return (
            self.mostly("", newline)
            + newline.join([HEADER, *self.some(make_line)])
            + self.choice(["", newline])
        )

    def command(self):
        name = self.name()
        rare_methods = (
            "restock",
            "Price_Abs",
            "remove ",
            None,
            *(["remove"] * 3 if name != "hot" else []),
        )
        method = self.mostly(self.choice(METHODS), *rare_methods, rate=0.1)
        if method == "available":
            param = self.choice([True, False, 2])
        elif method == "price_percent":
            param = self.mostly(self.randint(-40, 60) / 100, -1, -1.5)
        else:
            param = self.randint(-20, 30) / (4 if method == "price_abs" else 1)
        param = self.mostly(param, None, math.nan, math.inf, 0.5, rate=0.02)
        return {
            "name": name,
            "method": method,
            "param": None if method == "remove" else param,
        }

    def log_pickle(self):
        commands = self.some(self.command)
        commands[0].update(
            self.mostly({}, {"param": "3"}, {"name": 5}, {"method": 1.5})
        )
        return pickle.dumps(commands, self.randint(2, 5))

    def feed(self):
        rows = []
        for seq in self.sample(range(3000), 500):
            log_no = seq // 40 + self.mostly(0, 2)
            command = self.command()
            issued_at = START + timedelta(minutes=4 * seq)
            delay = timedelta(days=5) if log_no % 6 == 0 else timedelta(hours=1)
            row = {
                **command,
                "seq": seq,
                "log_no": log_no,
                "param": None if command["param"] is None else float(command["param"]),
                "issued_at": issued_at,
                "received_at": issued_at
                + delay
                + timedelta(microseconds=self.randint(-1, 1)),
            }
            rows += [row] * self.mostly(1, 2, 2, 20, rate=0.05)
        return rows
