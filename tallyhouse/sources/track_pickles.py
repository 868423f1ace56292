"""Parse track pickles: lists of dicts in which every key is optional and numbers may be strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform, when

from tallyhouse.functions.numbers import parse_decimal, parse_integer
from tallyhouse.sources.formats import FileFormat, build_struct
from tallyhouse.sources.pickles import PickleListSplitter, decode_pickles


def parse_pickled_tracks(chunks_df: DataFrame) -> DataFrame:
    """Parse typed track records, defaulting missing numbers to 0 and a missing genre to ''.

    A number that is None or cannot be converted drops its record, but does not reject the file.
    """
    tracks = transform(transform("dicts", _parse_track), _with_keep_flag)
    return decode_pickles(chunks_df).withColumn("records", tracks)


def _parse_track(entries: Column) -> Column:
    duration, year, tempo, genre = (
        entries[k] for k in ("duration_ms", "year", "tempo", "genre")
    )
    return build_struct(
        {
            "artist": _parse_key_text(entries["artist"]),
            "song": _parse_key_text(entries["song"]),
            "duration_ms": when(duration.isNull(), 0).otherwise(
                _coerce_integer(duration)
            ),
            "year": when(year.isNull(), 0).otherwise(_coerce_integer(year)),
            "tempo": when(tempo.isNull(), 0.0).otherwise(parse_decimal(tempo.text)),
            "genre": when(genre.isNull(), "").otherwise(genre.text),
        }
    )


def _parse_key_text(value: Column) -> Column:
    """Return a key field as text, or null for numeric 0 and False. The string '0' is valid."""
    return when(
        (value.kind == "text") | ~value.text.isin("0", "0.0", "-0.0"), value.text
    )


def _coerce_integer(value: Column) -> Column:
    """Truncate floats toward zero and parse strings as integers: 1.9 is valid, '1.9' is not."""
    number = value.text.try_cast("double")
    truncated = when(number < 2.0**63, number.try_cast("bigint"))
    return when(value.kind == "float", truncated).otherwise(parse_integer(value.text))


def _with_keep_flag(track: Column) -> Column:
    is_valid = (
        track.duration_ms.isNotNull() & track.year.isNotNull() & track.tempo.isNotNull()
    )
    return track.withField("kept", is_valid)


TRACK_PICKLE_FILES = FileFormat(
    "track_pickle_files", parse_pickled_tracks, PickleListSplitter()
)
