"""Schemas for the stored tables, feeds and input files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, defaults for columns a load may omit, and whether its ids are generated."""

    name: str
    schema: StructType
    defaults: Mapping[str, object] = field(default_factory=dict)
    generated_ids: bool = False


PROPERTIES = TableDefinition(
    "properties",
    columns(
        id=BIGINT,
        name=STRING,
        street=STRING,
        city=STRING,
        zipcode=BIGINT,
        floors=BIGINT,
        year=BIGINT,
        parking=BIGINT,
        prob_price=BIGINT,
        views=BIGINT,
    ),
)

REVIEWS = TableDefinition(
    "reviews",
    columns(
        id=BIGINT,
        property_name=STRING,
        rating=DOUBLE,
        convenience=BIGINT,
        security=BIGINT,
        functionality=BIGINT,
        comment=STRING,
    ),
    generated_ids=True,
)
REVIEW_SCORES = ("convenience", "security", "functionality")

TRACKS = TableDefinition(
    "tracks",
    columns(
        id=BIGINT,
        artist=STRING,
        song=STRING,
        duration_ms=BIGINT,
        year=BIGINT,
        tempo=DOUBLE,
        genre=STRING,
    ),
    generated_ids=True,
)
TRACK_FIELDS = tuple(name for name in TRACKS.schema.names if name != "id")
TRACK_KEY = ("artist", "song", "year")

PRODUCTS = TableDefinition(
    "products",
    columns(
        id=BIGINT,
        name=STRING,
        price=DOUBLE,
        quantity=BIGINT,
        category=STRING,
        from_city=STRING,
        is_available=BIGINT,
        views=BIGINT,
        update_count=BIGINT,
    ),
    defaults={"is_available": 0, "views": 0, "update_count": 0},
    generated_ids=True,
)
# Default category for products ingested without one.
UNKNOWN_CATEGORY = "Unknown"

TABLES = {table.name: table for table in (PROPERTIES, REVIEWS, TRACKS, PRODUCTS)}

INCOMING_TRACKS = columns(
    seq=BIGINT,
    **{name: TRACKS.schema[name].dataType for name in TRACK_FIELDS},
    received_at=TIMESTAMP,
)

CHANGE_LOG = columns(
    seq=BIGINT,
    log_no=BIGINT,
    name=STRING,
    method=STRING,
    param=DOUBLE,
    issued_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

TEXT_FILES = columns(file_no=BIGINT, file_name=STRING, content=STRING)
BINARY_FILES = columns(file_no=BIGINT, file_name=STRING, content=BinaryType())
