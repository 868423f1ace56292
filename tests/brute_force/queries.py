"""Reference implementations of queries not expressible in SQL. Each maps a dataset to expected rows."""

import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

from tallyhouse.schemas import PRODUCTS, PROPERTIES, REVIEWS, TRACK_FIELDS, TRACK_KEY
from tests.brute_force.readers import (
    READERS,
    flat_dicts,
    convert_or_none,
    repair_product_line,
    parse_text_records,
)
from tests.brute_force.shop import Shop
from tests.support import read_rows

TYPE_LABELS = {
    "str": "text",
    "int": "integer",
    "float": "float",
    "bool": "boolean",
    "NoneType": "none",
}


def files(data_dir, source):
    return sorted(read_rows(data_dir, source), key=itemgetter("file_no"))


def records(data_dir, source):
    return [
        {"file_no": file["file_no"], "pos": pos, **record}
        for file in files(data_dir, source)
        for pos, record in enumerate(
            convert_or_none(READERS[source], file["content"]) or [], 1
        )
        if record is not None
    ]


def group_by_file(rows):
    return [list(group) for _, group in groupby(rows, itemgetter("file_no"))]


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_columns(row, columns):
    return {name: row[name] for name in columns}


def nulls_first(value):
    return (value is not None, value)


def get_max_id(rows):
    return max((row["id"] for row in rows), default=0)


def assign_ids(rows, last_id, definition):
    defaults = {"update_count": 0}
    numbered = (
        {**defaults, **row, "id": id} for id, row in enumerate(rows, last_id + 1)
    )
    return [select_columns(row, definition.schema.names) for row in numbered]


def figures(rows, field):
    values = [row[field] for row in rows if row[field] is not None]
    if not values:
        return [None] * 4
    return [
        float(v)
        for v in (sum(values), min(values), max(values), sum(values) / len(values))
    ]


def text_block_fields(data_dir):
    return [
        {
            "file_no": file["file_no"],
            "pos": pos,
            "field": key,
            "value": value,
            "occurrences": [k for k, _ in block].count(key),
        }
        for file in files(data_dir, "track_text_files")
        for pos, block in enumerate(parse_text_records(file["content"]), 1)
        for key, value in dict(block).items()
    ]


def pickle_key_profile(data_dir):
    file_nos_by_field = defaultdict(list)
    for source in ("track_pickle_files", "change_log_files"):
        for file in files(data_dir, source):
            for item in convert_or_none(flat_dicts, file["content"]) or []:
                for key in (key for key in item if isinstance(key, str)):
                    file_nos_by_field[
                        source, key, TYPE_LABELS[type(item[key]).__name__]
                    ].append(file["file_no"])
    return [
        {
            "source": source,
            "field": key,
            "kind": kind,
            "records": len(file_nos),
            "files": len(set(file_nos)),
        }
        for (source, key, kind), file_nos in file_nos_by_field.items()
    ]


def file_verdicts(data_dir):
    return [
        {
            "source": source,
            **select_columns(file, ["file_no", "file_name"]),
            "accepted": (parsed := convert_or_none(reader, file["content"]))
            is not None,
            "records": sum(record is not None for record in parsed or []),
        }
        for source, reader in READERS.items()
        for file in files(data_dir, source)
    ]


def log_methods(data_dir):
    logs = (
        convert_or_none(flat_dicts, file["content"]) or []
        for file in files(data_dir, "change_log_files")
    )
    methods = {item.get("method") for log in logs for item in log}
    method_names = sorted(method for method in methods if isinstance(method, str))
    return [
        {"pos": pos, "method": method} for pos, method in enumerate(method_names, 1)
    ]


def repaired_products(data_dir):
    return [repair_product_line(line) for line in records(data_dir, "product_files")]


def iter_accepted_property_files(data_dir):
    seen_ids = {row["id"] for row in read_rows(data_dir, "stored_properties")}
    for rows in group_by_file(records(data_dir, "property_files")):
        ids = {row["id"] for row in rows}
        if len(ids) == len(rows) and not ids & seen_ids:
            seen_ids |= ids
            yield rows


def loaded_properties(data_dir):
    new_rows = (row for rows in iter_accepted_property_files(data_dir) for row in rows)
    return read_rows(data_dir, "stored_properties") + [
        select_columns(r, PROPERTIES.schema.names) for r in new_rows
    ]


def property_file_outcomes(data_dir):
    loaded_file_nos = {
        rows[0]["file_no"] for rows in iter_accepted_property_files(data_dir)
    }
    parse_results = (
        row for row in file_verdicts(data_dir) if row.pop("source") == "property_files"
    )
    conflict_outcome = {"accepted": False, "records": 0}
    return [
        (
            row | conflict_outcome
            if row["records"] and row["file_no"] not in loaded_file_nos
            else row
        )
        for row in parse_results
    ]


def repeated_property_ids(data_dir):
    rows_by_id = group_by_key(
        read_rows(data_dir, "stored_properties") + records(data_dir, "property_files"),
        itemgetter("id"),
    )
    return [
        {
            "id": id,
            "occurrences": len(rows),
            "is_stored": "file_no" not in rows[0],
            "first_file_no": min(row["file_no"] for row in rows if "file_no" in row),
            "last_file_no": rows[-1]["file_no"],
        }
        for id, rows in rows_by_id.items()
        if len(rows) > 1
    ]


def build_profile(table, label_field, top_n_specs, stats_field, count_field):
    sections = {}
    for title, (field, limit, predicate) in top_n_specs.items():
        ranked = sorted(
            (nulls_first(r[field]), r["id"], r[label_field])
            for r in table
            if predicate(r)
        )
        sections[title] = [
            (id, text, float(value) if has_value else None)
            for (has_value, value), id, text in ranked[:limit]
        ]
    stat_names = ("sum", "min", "max", "avg")
    sections[stats_field] = [
        (None, *pair) for pair in zip(stat_names, figures(table, stats_field))
    ]
    counts = Counter(row[count_field] for row in table)
    sections[count_field] = [
        (None, key, float(counts[key])) for key in sorted(counts, key=nulls_first)
    ]
    return [
        dict(zip(("section", "pos", "id", "label", "value"), (title, pos, *entry)))
        for title, entries in sections.items()
        for pos, entry in enumerate(entries, 1)
    ]


def property_profile(data_dir):
    top_n_specs = {
        "cheapest": ("prob_price", 26, bool),
        "parking": ("views", 26, itemgetter("parking")),
    }
    return build_profile(
        loaded_properties(data_dir), "name", top_n_specs, "views", "city"
    )


def duplicate_groups(data_dir):
    listings = read_rows(data_dir, "stored_properties")
    address_key = itemgetter("city", "street", "zipcode")
    match_groups = [
        *group_by_key((r for r in listings if r["name"]), itemgetter("name")).values(),
        *group_by_key(
            (r for r in listings if not {None, ""} & set(address_key(r))), address_key
        ).values(),
    ]
    components = {row["id"]: {row["id"]} for row in listings}
    for group in match_groups:
        merged = set().union(*(components[row["id"]] for row in group))
        components.update(dict.fromkeys(merged, merged))
    return [
        {"id": id, "group_id": min(ids), "group_size": len(ids)}
        for id, ids in components.items()
    ]


def loaded_reviews(data_dir):
    stored = read_rows(data_dir, "stored_reviews")
    return stored + assign_ids(
        records(data_dir, "review_files"), get_max_id(stored), REVIEWS
    )


def aggregate_ratings(properties, reviews):
    reviews_by_name = group_by_key(reviews, itemgetter("property_name"))
    joined_reviews = (
        r
        for p in properties
        if p["name"] is not None
        for r in reviews_by_name.get(p["name"], [])
    )
    return [
        {
            "name": name,
            "avg_rating": figures(rows, "rating")[3],
            "review_count": len(rows),
            "high_rated_count": sum((row["rating"] or 0) > 4 for row in rows),
        }
        for name, rows in group_by_key(
            joined_reviews, itemgetter("property_name")
        ).items()
    ]


def loaded_ratings(data_dir):
    return aggregate_ratings(
        read_rows(data_dir, "stored_properties"), loaded_reviews(data_dir)
    )


def arriving_tracks(data_dir):
    rows = (
        {"source": source, **row}
        for source in ("text", "pickle")
        for row in records(data_dir, f"track_{source}_files")
    )
    return [{"arrival": arrival, **row} for arrival, row in enumerate(rows, 1)]


def tracks_by_run(data_dir):
    key = itemgetter(*TRACK_KEY)
    table = {
        key(row): {**row, "run_no": 0} for row in read_rows(data_dir, "stored_tracks")
    }
    id_offset = get_max_id(table.values()) - len(table)
    for row in arriving_tracks(data_dir):
        if all(key(row)):
            run_no = 1 if row["source"] == "text" else 2
            new_row = {
                "id": id_offset + len(table) + 1,
                **select_columns(row, TRACK_FIELDS),
                "run_no": run_no,
            }
            table.setdefault(key(row), new_row)
    return list(table.values())


def loaded_tracks(data_dir):
    return [
        select_columns(row, ["id", *TRACK_FIELDS]) for row in tracks_by_run(data_dir)
    ]


def track_profile(data_dir):
    top_n_specs = {
        "shortest": ("duration_ms", 26, bool),
        "recent": ("duration_ms", 31, lambda row: row["year"] > 2010),
    }
    return build_profile(loaded_tracks(data_dir), "song", top_n_specs, "tempo", "genre")


def folded(text):
    return unicodedata.normalize("NFC", text).strip().lower()


def track_twins(data_dir):
    def get_normalized_key(row):
        return (folded(row["artist"]), folded(row["song"]), row["year"])

    return [
        {
            **select_columns(row, ["id", *TRACK_KEY]),
            "first_id": min(duplicate["id"] for duplicate in duplicates),
            "group_size": len(duplicates),
        }
        for duplicates in group_by_key(
            read_rows(data_dir, "stored_tracks"), get_normalized_key
        ).values()
        for row in duplicates
        if len(duplicates) > 1
    ]


def loaded_products(data_dir):
    stored = read_rows(data_dir, "stored_products")
    return stored + assign_ids(
        repaired_products(data_dir), get_max_id(stored), PRODUCTS
    )


def products_after_logs(data_dir, products=None):
    shop = Shop(
        read_rows(data_dir, "stored_products") if products is None else products
    )
    return shop.apply_all(records(data_dir, "change_log_files")).rows()


def products_after_one_run(data_dir):
    return products_after_logs(data_dir, loaded_products(data_dir))


def products_after_two_runs(data_dir):
    second_run_rows = assign_ids(
        repaired_products(data_dir), get_max_id(loaded_products(data_dir)), PRODUCTS
    )
    return products_after_logs(
        data_dir, products_after_one_run(data_dir) + second_run_rows
    )


def products_after_backlog(data_dir):
    stored = read_rows(data_dir, "stored_products")
    lines = repaired_products(data_dir)
    numbered = zip(lines, assign_ids(lines, get_max_id(stored), PRODUCTS))
    appends = group_by_key(numbered, lambda pair: pair[0]["file_no"])
    logs = group_by_key(records(data_dir, "change_log_files"), itemgetter("file_no"))
    shop = Shop(stored)
    for file_no in sorted({*appends, *logs}):
        shop.append(row for _, row in appends[file_no])
        shop.apply_all(logs[file_no])
    return shop.rows()


def resent_files(data_dir):
    duplicates = []
    for source in READERS:
        is_non_idempotent = source in (
            "review_files",
            "product_files",
            "change_log_files",
        )
        counts = Counter(
            record["file_no"]
            for record in records(data_dir, source)
            if is_non_idempotent
        )
        for original, *copies in group_by_key(
            files(data_dir, source), itemgetter("content")
        ).values():
            duplicates += [
                {
                    "source": source,
                    **select_columns(file, ["file_no", "file_name"]),
                    "first_file_no": original["file_no"],
                    "copies": 1 + len(copies),
                    "repeated_records": counts[file["file_no"]],
                }
                for file in copies
            ]
    return duplicates


def run_strict_replay(data_dir):
    shop = Shop(read_rows(data_dir, "stored_products"))
    failures = [
        shop.apply_or_roll_back(log)
        for log in group_by_file(records(data_dir, "change_log_files"))
    ]
    return shop.rows(), [failure for failure in failures if failure]


def product_report(data_dir):
    table = sorted(
        products_after_one_run(data_dir), key=lambda r: (-r["update_count"], r["id"])
    )
    avg_price = figures(table, "price")[3]
    name_count_pairs = dict.fromkeys(
        (row["name"], row["update_count"]) for row in table
    )
    above_avg_rows = [
        row for row in table if row["price"] is not None and row["price"] > avg_price
    ]
    stat_names = ("total", "minimum", "maximum", "mean")
    sections = {
        "top_updated": [{"label": name, "n": n} for name, n in name_count_pairs][:10],
        "avg_price": [{"mean": avg_price}],
        "high_price": [
            {"label": row["name"], "n": row["update_count"], "price": row["price"]}
            for row in above_avg_rows
        ][:10],
    }
    for field in ("price", "quantity"):
        sections[field] = [
            {
                "label": category,
                "n": len(rows),
                **dict(zip(stat_names, figures(rows, field))),
            }
            for category, rows in sorted(
                group_by_key(table, itemgetter("category")).items()
            )
        ]
    null_defaults = dict.fromkeys(("label", "n", *stat_names, "price"))
    return [
        {"section": title, "pos": pos, **null_defaults, **entry}
        for title, entries in sections.items()
        for pos, entry in enumerate(entries, 1)
    ]


def price_tiers(data_dir):
    products = read_rows(data_dir, "stored_products")
    prices = [Fraction(row["price"]) for row in products if row["price"] is not None]
    tiers = []
    while prices:
        avg_price = sum(prices) / len(prices)
        price_stats = {
            "min_price": min(prices),
            "avg_price": avg_price,
            "max_price": max(prices),
        }
        counts = {"tier": len(tiers), "product_count": len(prices)}
        tiers.append(
            {**counts, **{name: float(value) for name, value in price_stats.items()}}
        )
        prices = [price for price in prices if price > avg_price]
    return tiers


def misspelt(data_dir, children, column, parents):
    parent_names = {row["name"] for row in read_rows(data_dir, f"stored_{parents}")} - {
        None
    }
    spellings = group_by_key(parent_names, folded)
    reference_counts = Counter(row[column] for row in read_rows(data_dir, children))
    return [
        {
            "name": name,
            "occurrences": count,
            "candidates": len(candidates),
            "suggestion": min(candidates),
        }
        for name, count in reference_counts.items()
        if name is not None
        and name not in parent_names
        and (candidates := spellings[folded(name)])
    ]
