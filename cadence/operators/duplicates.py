"""Catalogue tracks that are one recording under several codes and spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadence.operators.graphs import connected_groups
from cadence.sources.storage import stored

#: Forms of at least this length (by which they may differ in a tenth of it) and the length of the pieces that stand for
#: them. Any two forms that match share a stretch of a piece and one character more, since so few edits leave one.
PIECES = ((100, 8), (40, 7), (20, 5), (10, 4))


def letters_and_digits(title: str | None) -> str | None:
    """The title without case, accents, punctuation and white space; null if nothing is left."""
    if title is None:
        return None
    plain = unicodedata.normalize("NFKD", title).lower()
    return "".join(c for c in plain if unicodedata.category(c)[0] in "LN") or None


@F.pandas_udf(StringType())
def title_form(titles: pd.Series) -> pd.Series:
    return titles.map(letters_and_digits)


def _piece_size(longer: Column) -> Column:
    """Length of the pieces by which two forms are looked up if the longer has ``longer`` characters; 0: the whole form."""
    out = F.lit(0)
    for least, size in reversed(PIECES):
        out = F.when(longer >= least, size).otherwise(out)
    return out


def _pieces(form: Column, size: Column) -> Column:
    """Hashes of the pieces a form is looked up by: of every two neighbouring ones the lesser, whichever form they stand in."""
    last = F.length(form) - size + 1
    piece = lambda i: F.xxhash64(F.substring(form, i, size))
    triples = F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
        piece(i).alias("piece"), F.when(i > 1, piece(i - 1)).alias("before"), F.when(i < last, piece(i + 1)).alias("after")))
    chosen = F.filter(triples, lambda t: (t["piece"] <= t["before"]) | (t["piece"] <= t["after"]))
    return F.when(size == 0, F.array(F.xxhash64(form))).otherwise(F.array_distinct(chosen["piece"]))


def similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of ids of ``forms`` (``id``, ``artist_id``, ``form``) of one artist that differ by at most a
    tenth of the longer form, in characters inserted, deleted or replaced.

    Only forms of one artist that have a piece in common are compared.
    """
    length = F.length("form")
    # a partner may be longer by a ninth, and so be looked up by longer pieces
    longest = F.floor(length * 10 / 9).cast("int")
    sized = forms.select("*", F.explode(F.array_distinct(F.array(_piece_size(length), _piece_size(longest)))).alias("size"))
    keyed = stored(sized.select("id", "artist_id", "form", "size", F.explode(_pieces(F.col("form"), F.col("size"))).alias("piece")), "title_pieces")
    a, b = (keyed.select("artist_id", "size", "piece", F.col("id").alias(s), F.col("form").alias(f"form_{s}")) for s in "ab")
    longer, shorter = F.greatest(F.length("form_a"), F.length("form_b")), F.least(F.length("form_a"), F.length("form_b"))
    pairs = a.join(b, ["artist_id", "size", "piece"]).where((F.col("form_a") < F.col("form_b")) & (longer - shorter <= F.floor(longer / 10)))
    return pairs.select("a", "b", "form_a", "form_b").distinct().where(F.levenshtein("form_a", "form_b") <= F.floor(longer / 10)).select("a", "b")


def catalogue_duplicates(resources: DataFrame) -> DataFrame:
    """``isrc`` of every track with others of the same recording, its group's least ``isrc`` and the group's size.

    Two tracks match if an artist has nearly the same title on both; matches chain. Entries without artist or
    title match nothing.
    """
    titles = resources.where("isrc IS NOT NULL AND artist_id IS NOT NULL AND formatted_title IS NOT NULL").select("isrc", "artist_id", "formatted_title").distinct()
    entries = stored(titles.select("isrc", "artist_id", title_form("formatted_title").alias("form")).where("form IS NOT NULL").distinct(), "titles")
    # the tracks of one form are linked to the least of them, so only distinct forms are compared
    forms = stored(entries.groupBy("artist_id", "form").agg(F.min("isrc").alias("id")), "forms")
    same = entries.join(forms, ["artist_id", "form"]).select(F.col("isrc").alias("a"), F.col("id").alias("b"))
    groups = connected_groups(similar_forms(forms).unionByName(same))
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group").select(F.col("node").alias("isrc"), F.col("group").alias("group_isrc"), "group_size")
