"""Language identification with labelled spans of mixed-language text.

A word's script leaves only the languages written in it. Letter triples give each word a score per
language, and a Viterbi pass with a penalty for every switch chooses the languages of the spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.frames import add_columns, free_name, map_batches, text_steps
from cadence.sources.tables import read_table

#: First code point of each script range; the number of the last start not above it names the script.
SCRIPT_STARTS = np.array([
    0x0000,  # Latin and common signs
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Indic scripts
    0x0E00,  # Thai and Lao
    0x0F00,  # other scripts of Asia and Africa
    0x1E00,  # Latin and Greek with more marks, punctuation, symbols
    0x3040,  # kana
    0x3400,  # Han
    0xAC00,  # Hangul
    0xD7B0,  # the rest
])
LATIN_TOO = 9  # the additional marks count as Latin
#: A letter, or another sign that counts as one in words, such as a fraction.
LETTER_LIKE = re.compile(r"[^\W\d_]")
BUCKETS = 1 << 16
UNKNOWN = "und"
IMPOSSIBLE = np.float32(-60)


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # log-probability of each triple's bucket (rows) in each language
    scripts: np.ndarray  # whether each script (rows) is used in each language


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER_LIKE.finditer(text))


def _triples(points: np.ndarray) -> np.ndarray:
    """Bucket of each code point with the one before and the one after it."""
    p = np.concatenate([[32], points, [32]]).astype(np.uint32)
    mixed = p[:-2] * np.uint32(0x9E3779B1) + p[1:-1] * np.uint32(0x85EBCA77) + p[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def _points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts, one newline after each, and where each text begins."""
    lowered = [t.decode("utf-8", "replace").lower() for t in texts]
    points = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])])


def _scripts(points: np.ndarray) -> np.ndarray:
    out = np.zeros(len(points), np.uint8)
    far = np.flatnonzero(points >= SCRIPT_STARTS[1])
    out[far] = np.searchsorted(SCRIPT_STARTS, points[far], "right") - 1
    out[out == LATIN_TOO] = 0
    return out


def train_languages(labelled: DataFrame, sample_docs: int = 3000) -> LanguageModel:
    """Learns letter triples and scripts per language from rows with ``text`` and ``lang``.

    About ``sample_docs`` texts of each language are read, chosen by a hash of the text; rows without
    text or language teach nothing. The tables brought to the driver have a fixed size per language.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_STARTS), 0), bool))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / counts[k]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, texts in text_steps(batch.column("text")):
                for name in set(names[first:first + len(texts)]):
                    points, _ = _points([t for t, n in zip(texts, names[first:]) if n == name])
                    total = totals.setdefault(name, np.zeros(BUCKETS + len(SCRIPT_STARTS), np.int64))
                    total[:BUCKETS] += np.bincount(_triples(points), minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(_scripts(points), minlength=len(SCRIPT_STARTS))
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "bucket": at, "n": total[at]})

    found = (map_batches(chosen, count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(languages)))
    table[found["bucket"], np.searchsorted(languages, found["lang"])] = found["n"]
    seen, scripts = table[:BUCKETS], table[BUCKETS:]
    scores = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS))
    used = scripts >= 0.02 * np.maximum(1, scripts.sum(0))
    return LanguageModel(languages, scores.astype(np.float32), used)


def word_scores(points: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First code point of each word, its length, and its score in each language."""
    space = (points == 32) | ((points >= 9) & (points <= 13))
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts) or not model.languages:
        return starts, np.ones_like(starts), np.zeros((0, len(model.languages)), np.float32)
    lengths = np.flatnonzero(space & ~np.concatenate([[True], space[:-1]])) - starts
    triples = _triples(points)
    scores = np.stack([np.add.reduceat(np.where(space, np.float32(0), column[triples]), starts)
                       for column in np.ascontiguousarray(model.scores.T)], axis=1)
    scripts = _scripts(points)
    if scripts.any():
        word = np.maximum.reduceat(scripts, starts)
        allowed = model.scripts[word] | ~model.scripts[word].any(axis=1, keepdims=True)
        scores = np.where(allowed, scores, scores.max(axis=1, keepdims=True) + IMPOSSIBLE)
    return starts, lengths, scores


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of each word with the greatest sum of scores less ``penalty`` per switch.

    Two or more stretches in other languages than the main one cost at least half a ``penalty`` each, as they
    may adjoin. So a text in which no stretch gains more than that keeps one language throughout; others
    go through the Viterbi recursion.
    """
    count, languages = scores.shape
    main = int(np.argmax(scores.sum(axis=0)))
    gains = np.zeros((count + 1, languages))
    np.cumsum(scores - scores[:, main:main + 1], axis=0, out=gains[1:])
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
        return np.full(count, main)
    came_from = np.empty((count, languages), np.int64)
    same = list(range(languages))
    total = [0.0] * languages
    for i, row in enumerate(scores.tolist()):
        top = max(same, key=total.__getitem__)
        switched = total[top] - penalty
        came_from[i] = [k if total[k] >= switched else top for k in same]
        total = [max(t, switched) + s for t, s in zip(total, row)]
    path = np.empty(count, np.int64)
    at = max(same, key=total.__getitem__)
    for i in range(count - 1, -1, -1):
        path[i] = at
        at = came_from[i, at]
    return path


def _labels(spark: SparkSession, model: LanguageModel, penalty: float) -> Callable[[pa.RecordBatch], dict[str, list]]:
    """What makes the results of identify_languages from a batch of texts."""
    model = spark.sparkContext.broadcast(model)

    def label(batch: pa.RecordBatch) -> dict[str, list]:
        known = model.value
        preds, shares, spans = [], [], []
        for _, texts in text_steps(batch.column("text")):
            points, begins = _points(texts)
            starts, lengths, scores = word_scores(points, known)
            first = np.searchsorted(starts, begins)
            for i, text in enumerate(texts):
                a, b = first[i], first[i + 1]
                if a == b or not known.languages or not has_letter(text.decode("utf-8", "replace")):
                    preds.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                path = best_path(scores[a:b], penalty)
                covered = np.bincount(path, weights=lengths[a:b], minlength=len(known.languages))
                main = int(np.argmax(covered))
                edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), int(b - a)]
                preds.append(known.languages[main])
                shares.append(float(covered[main] / covered.sum()))
                spans.append([{"first": x, "end": y, "lang": known.languages[path[x]]}
                              for x, y in zip(edges, edges[1:])])
        return {"lang_pred": preds, "score": shares, "lang_spans": spans}

    return label


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 20.0,
                       keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``lang_spans`` to rows with a ``text``.

    ``lang_pred`` covers most of the text's characters (ties: the first by name), ``score`` is the share
    it covers, and ``lang_spans`` lists the spans as (first word, end word, language). A null text, an
    empty one or one without a letter gets ``und``, score 0 and no spans, as does every text if no
    language was learned. Rows are judged one by one, so repeated rows get the same result; input
    columns named like a result are replaced.
    """
    return add_columns(docs, _labels(docs.sparkSession, model, penalty), "lang_pred string, score double, "
                       "lang_spans array<struct<first:int,end:int,lang:string>>", keep)


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, penalty: float = 20.0) -> DataFrame:
    """``docs`` as they are, without rows whose ``text`` is null or has no letter."""
    found = free_name(docs, "language")
    judge, learned = _labels(docs.sparkSession, model, penalty), bool(model.languages)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        if learned:
            return {found: judge(batch)["lang_pred"]}
        return {found: [None if has_letter(t.as_py() or "") else UNKNOWN for t in batch.column("text")]}

    return add_columns(docs, run, f"{found} string").where(~F.col(found).eqNullSafe(UNKNOWN)).select(docs.columns)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by the checksum of its id: one third are."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = train_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_spans")
