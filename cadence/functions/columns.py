"""Column expressions: week labels, source classification, region keys and safe arithmetic.

Every function returns a built-in Spark ``Column`` so that it stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date | Column
TimestampLike = str | dt.datetime | Column


def as_date(value: DateLike) -> Column:
    """A date literal (ISO string or ``date``) or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def as_timestamp(value: TimestampLike) -> Column:
    """A timestamp literal (ISO string, read in the session zone) or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(value))


def week_label(day: Column, report_date: DateLike) -> Column:
    """'LW' for D-13..D-7, 'TW' for D-6..D (both inclusive), NULL otherwise."""
    d = as_date(report_date)
    return (
        F.when(day.between(F.date_sub(d, 13), F.date_sub(d, 7)), F.lit("LW"))
        .when(day.between(F.date_sub(d, 6), d), F.lit("TW"))
    )


def split_playlist_source(stream_source: Column, source_uri: Column) -> Column:
    """'others_playlist' becomes 'playlist' with a non-empty URI and 'undeveloped_playlist' with ''.

    A NULL URI leaves the source unchanged, as does every other source.
    """
    is_playlist = stream_source == "others_playlist"
    return (
        F.when(is_playlist & (source_uri != ""), F.lit("playlist"))
        .when(is_playlist & (source_uri == ""), F.lit("undeveloped_playlist"))
        .otherwise(stream_source)
    )


def region_key(dma_number: Column, region_code: Column) -> Column:
    """Main-feed market key: the DMA number followed by the region code, NULL if either is NULL."""
    return F.concat(dma_number, region_code)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL for a zero or NULL divisor; never negative zero."""
    return F.when(denominator != 0, numerator.cast("double") / denominator + F.lit(0.0))


def damped(x: Column) -> Column:
    """asinh(x) computed symmetrically, so that asinh(-x) == -asinh(x) exactly."""
    x = x.cast("double")
    return F.signum(x) * F.asinh(F.abs(x))


Predicate = Callable[[Column, Column], Column]


def _source_is(word: str) -> Predicate:
    return lambda source, uri: source == word


def _playlist_with_uri(source: Column, uri: Column) -> Column:
    return (source == "others_playlist") & (uri != "")


def _playlist_without_uri(source: Column, uri: Column) -> Column:
    return (source == "others_playlist") & (uri == "")


def _any_others_playlist(source: Column, uri: Column) -> Column:
    return source == "others_playlist"


@dataclass(frozen=True)
class Feed:
    """How one play feed maps its sources to the chart measures.

    ``predicates`` decides which plays a ``streams_<measure>`` column counts; ``streams`` itself
    counts every play. ``base_order`` is the measure order of the stored velocity base,
    ``count_order`` that of the daily and rollup counts and ``chart_order`` that of the chart.
    ``has_uri`` says whether the feed carries ``source_uri``.
    """

    name: str
    predicates: dict[str, Predicate]
    base_order: tuple[str, ...]
    count_order: tuple[str, ...]
    chart_order: tuple[str, ...]
    has_uri: bool

    def counts(self, source: Column, uri: Column | None) -> list[Column]:
        """``streams`` plus one conditional count per measure, in ``count_order``."""
        uri = uri if uri is not None else F.lit(None).cast("string")
        cols = [F.count(F.lit(1)).alias("streams")]
        for m in self.count_order:
            cols.append(F.count_if(self.predicates[m](source, uri)).alias(f"streams_{m}"))
        return cols

    @property
    def measures(self) -> tuple[str, ...]:
        """All count columns, ``streams`` first, in ``count_order``."""
        return ("streams",) + tuple(f"streams_{m}" for m in self.count_order)

    @property
    def base_measures(self) -> tuple[str, ...]:
        return ("streams",) + tuple(f"streams_{m}" for m in self.base_order)


# Main feed: exact source words plus the playlist split by URI.
MAIN_FEED = Feed(
    name="main",
    predicates={
        "collection": _source_is("collection"),
        "other": _source_is("other"),
        "artist": _source_is("artist"),
        "album": _source_is("album"),
        "search": _source_is("search"),
        "playlist": _playlist_with_uri,
        "undeveloped_playlist": _playlist_without_uri,
    },
    base_order=("collection", "playlist", "undeveloped_playlist", "other", "artist", "album", "search"),
    count_order=("collection", "other", "artist", "album", "search", "playlist", "undeveloped_playlist"),
    chart_order=("collection", "other", "artist", "album", "search", "playlist", "undeveloped_playlist"),
    has_uri=True,
)

# Postcode feed: radio replaces artist, playlist is a native source, every others_playlist is
# undeveloped.
POSTAL_FEED = Feed(
    name="postal",
    predicates={
        "collection": _source_is("collection"),
        "other": _source_is("other"),
        "album": _source_is("album"),
        "search": _source_is("search"),
        "playlist": _source_is("playlist"),
        "radio": _source_is("radio"),
        "undeveloped_playlist": _any_others_playlist,
    },
    base_order=("collection", "playlist", "undeveloped_playlist", "other", "album", "search", "radio"),
    count_order=("collection", "other", "album", "search", "playlist", "undeveloped_playlist", "radio"),
    chart_order=("collection", "other", "radio", "album", "search", "playlist", "undeveloped_playlist"),
    has_uri=False,
)
