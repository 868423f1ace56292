"""Reference readers. Each parses one file's content into records or raises ``ValueError``.

An individually rejected record is returned as ``None`` to preserve record positions.
"""

import csv
import io
import json
import math
import pickle
import pickletools
import re

from tallyhouse.schemas import PROPERTIES, REVIEW_SCORES, TRACK_FIELDS
from tallyhouse.sources.product_csv import FIELDS, HEADER

PRICE_METHODS = {"price_abs", "price_percent"}
UPDATE_METHODS = {"available", "quantity_add", "quantity_sub", *PRICE_METHODS}


def require(condition):
    if not condition:
        raise ValueError


def integer(value):
    require(value is not None and value not in (math.inf, -math.inf))
    require(not isinstance(value, str) or re.fullmatch(r" *[+-]?[0-9]+ *", value))
    require(-(2**63) <= int(value) < 2**63)
    return int(value)


def decimal(value):
    require(value is not None)
    require(not isinstance(value, str) or set(value) <= set("0123456789+-.eE "))
    require(math.isfinite(float(value)))
    return float(value)


def convert_or_none(converter, value):
    try:
        return converter(value)
    except ValueError:
        return None


def property_files(content):
    items = json.loads(content)
    require(type(items) is list and all(type(item) is dict for item in items))
    for item in items:
        require(set(PROPERTIES.schema.names) <= set(item))
        require(type(item["parking"]) is bool and item["id"] is not None)
        item["parking"] = 1 if item["parking"] else 0
        for name in PROPERTIES.schema.names:
            expected_type = str if name in ("name", "street", "city") else int
            require(item[name] is None or type(item[name]) is expected_type)
            require(
                type(item[name]) is not int
                or convert_or_none(integer, item[name]) is not None
            )
    return [{name: item[name] for name in PROPERTIES.schema.names} for item in items]


def review_files(content):
    header, *lines = list(
        csv.reader(io.StringIO(content, newline=""), delimiter=";")
    ) or [[]]
    require({"name", "rating", "comment", *REVIEW_SCORES} <= set(header))
    return [
        {
            "property_name": row.get("name"),
            "rating": decimal(row.get("rating")),
            **{score: integer(row.get(score)) for score in REVIEW_SCORES},
            "comment": row.get("comment"),
        }
        for row in (dict(zip(header, line)) for line in lines if line)
    ]


def parse_text_records(content):
    """Parse each record into a list of (key, value) pairs, keeping duplicate keys."""
    blocks = [[]]
    for line in content.split("\n"):
        key, separator, value = line.partition("::")
        if line.startswith("===="):
            blocks.append([])
        elif separator:
            blocks[-1].append((key.strip(), value.strip()))
    return [block for block in blocks if block]


def track_text_files(content):
    converters = {"duration_ms": integer, "year": integer, "tempo": decimal}
    return [
        {
            key: converters.get(key, str)(block[key]) if key in block else None
            for key in TRACK_FIELDS
        }
        for block in map(dict, parse_text_records(content))
    ]


def product_files(content):
    lines = re.findall(r"[^\r\n]+", content)
    require(lines[:1] == [HEADER])
    rows = [next(csv.reader([line], delimiter=";")) for line in lines[1:]]
    require(all(len(row) <= len(FIELDS) for row in rows))
    return [
        {
            "field_count": len(row),
            **{f: v or None for f, v in zip(FIELDS, row + [""] * 7)},
        }
        for row in rows
    ]


def repair_product_line(line):
    category = line["category"]
    is_shifted = not (
        category and all(char.islower() and char.isalpha() for char in category)
    )
    trailing_values = [line[field] for field in FIELDS[3:]]
    category, city, availability, views = (
        ["Unknown", *trailing_values[:3]] if is_shifted else trailing_values
    )
    return {
        **{key: line[key] for key in ("file_no", "pos", "name")},
        "price": convert_or_none(decimal, line["price"]),
        "quantity": convert_or_none(integer, line["quantity"]),
        "category": category,
        "from_city": city,
        "is_available": 1 if availability == "True" else 0,
        "views": convert_or_none(integer, views),
        "shifted": is_shifted,
    }


def flat_dicts(content):
    require(not any("GLOBAL" in op.name for op, _, _ in pickletools.genops(content)))
    items = pickle.loads(content)
    require(type(items) is list and all(type(item) is dict for item in items))
    require(
        all(
            isinstance(v, str | int | float | None)
            for item in items
            for v in item.values()
        )
    )
    return items


def track_pickle_files(content):
    def normalize_track(item):
        defaults = {
            **dict.fromkeys(TRACK_FIELDS, 0),
            "artist": None,
            "song": None,
            "genre": "",
        }
        track = {key: item.get(key, default) for key, default in defaults.items()}
        int_fields = {key: integer(track[key]) for key in ("duration_ms", "year")}
        return {**track, **int_fields, "tempo": decimal(track["tempo"])}

    return [convert_or_none(normalize_track, item) for item in flat_dicts(content)]


def is_invalid(command):
    method = command["method"]
    param = command["param"]
    if method not in UPDATE_METHODS:
        return False
    if param is None or not math.isfinite(param):
        return True
    return method not in PRICE_METHODS and not param.is_integer()


def change_log_files(content):
    items = flat_dicts(content)
    require(all({"name", "method", "param"} <= set(item) for item in items))
    commands = [
        {
            **{
                key: item[key] if type(item[key]) is str else None
                for key in ("name", "method")
            },
            "param": (
                None if isinstance(item["param"], str | None) else float(item["param"])
            ),
        }
        for item in items
    ]
    require(not any(map(is_invalid, commands)))
    return commands


READERS = {
    reader.__name__: reader
    for reader in (
        property_files,
        review_files,
        track_text_files,
        track_pickle_files,
        product_files,
        change_log_files,
    )
}
