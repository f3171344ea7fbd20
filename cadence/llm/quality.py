"""Text quality: exact repetition counts, and a trained classifier that judges what they let pass.

The classifier is a logistic regression over hashed words, word pairs and byte triples, calibrated to
probabilities on rows it wasn't fitted to, and applied in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.frames import add_columns, text_steps
from cadence.llm.words import Words, find_words, mix, word_hashes
from cadence.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WORD_BITS, BYTE_BITS = 16, 15
FEATURES = (1 << WORD_BITS) + (1 << BYTE_BITS)


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _sum_by_text(values: np.ndarray, words: Words) -> np.ndarray:
    return np.add.reduceat(values, words.text_starts[:-1], dtype=np.int64)


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in a three-word window that the text holds twice or more."""
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    windows = np.flatnonzero(text[:-2] == text[2:]) if len(text) > 2 else np.zeros(0, np.int64)
    keys = mix(hashes[windows] + mix(hashes[windows + 1] + mix(hashes[windows + 2] + text[windows].astype(np.uint64))))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = windows[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else windows
    covered = np.zeros(len(text), bool)
    for step in range(3):
        covered[repeated + step] = True
    return np.bincount(text[covered], minlength=len(counts))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _features(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its pair with the next one; bucket of each byte's triple."""
    pairs = mix(hashes + mix(np.roll(hashes, -1)))
    shift = np.uint64(64 - WORD_BITS)
    data = words.data.astype(np.uint32)
    triples = data * np.uint32(0x9E3779B1) + np.roll(data, -1) * np.uint32(0x85EBCA77) + np.roll(data, -2) * np.uint32(0xC2B2AE3D)
    triples = (triples ^ (triples >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BYTE_BITS)
    return np.stack([hashes >> shift, pairs >> shift], axis=1).astype(np.int64), triples + np.uint32(1 << WORD_BITS)


def _logits(words: Words, hashes: np.ndarray, model: QualityModel) -> np.ndarray:
    """Bias plus the mean weight of the text's word features and of its byte triples."""
    in_words, in_bytes = _features(words, hashes)
    sums = np.concatenate([[0.0], np.cumsum(model.weights[in_words].sum(axis=1))])
    counts = np.maximum(1, np.diff(words.first))
    by_word = (sums[words.first[1:]] - sums[words.first[:-1]]) / (2 * counts)
    by_byte = np.add.reduceat(model.weights[in_bytes], words.text_starts[:-1]) / np.diff(words.text_starts)
    return model.bias + by_word + by_byte


def train_quality(labelled: DataFrame, rounds: int = 120) -> QualityModel | None:
    """Fits and calibrates the classifier on rows with ``text`` and ``quality`` (1 good, 0 bad).

    The rows come to the driver as sparse feature counts, so pass a bounded sample. None if it lacks
    good or bad rows.
    """

    def count(batch):
        buckets, shares = [], []
        for _, texts in text_steps(batch.column("text")):
            words = find_words(texts)
            in_words, in_bytes = _features(words, word_hashes(words))
            for i in range(len(texts)):
                found = [np.unique(x, return_counts=True) for x in
                         (in_words[words.first[i]:words.first[i + 1]], in_bytes[words.text_starts[i]:words.text_starts[i + 1]])]
                buckets.append(np.concatenate([x for x, _ in found]).astype(np.int32))
                shares.append(np.concatenate([n / max(1, n.sum()) for _, n in found]).astype(np.float32))
        return {"buckets": buckets, "shares": shares}

    rows = add_columns(labelled.select("text", "quality").where("quality IS NOT NULL"), count,
                       "buckets array<int>, shares array<float>", keep=["quality"]).toPandas()
    good = rows["quality"].to_numpy(float) > 0
    if good.all() or not good.any():
        return None
    sizes = rows["buckets"].map(len).to_numpy()
    row = np.repeat(np.arange(len(rows)), sizes)
    bucket, share = np.concatenate(rows["buckets"].tolist()), np.concatenate(rows["shares"].tolist()).astype(float)
    fitted = np.arange(len(rows)) % 5 != 0  # the others calibrate
    weight = np.where(good, 0.5 / max(1, good[fitted].sum()), 0.5 / max(1, (~good[fitted]).sum())) * fitted
    weights, bias = np.zeros(FEATURES), 0.0
    speed, moved = np.zeros(FEATURES), np.zeros(FEATURES)
    for step in range(1, rounds + 1):
        logits = bias + np.bincount(row, weights[bucket] * share, len(rows))
        error = weight * (1 / (1 + np.exp(-logits)) - good)
        slope = np.bincount(bucket, error[row] * share, FEATURES) + 1e-7 * weights
        moved = 0.9 * moved + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        weights -= 0.5 * (moved / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-6)
        bias -= error.sum()
    logits = np.bincount(row, weights[bucket] * share, len(rows)) + bias
    held = ~fitted if good[~fitted].any() and not good[~fitted].all() else np.full(len(rows), True)
    scale, offset = _calibrate(logits[held], good[held])
    return QualityModel((weights * scale).astype(np.float32), float(bias * scale + offset))


def _calibrate(logits: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and offset that turn logits into those of true probabilities, by Newton's method."""
    spread = logits.std() or 1.0
    inputs = np.stack([logits / spread, np.ones(len(logits))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    found = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(found @ inputs, -30, 30)))
        curve = (inputs * (p * (1 - p))) @ inputs.T + 1e-3 * np.eye(2)
        found = found - np.linalg.solve(curve, inputs @ (p - target) + 1e-3 * found)
    return max(found[0], 0.0) / spread, found[1]


def rate_quality(docs: DataFrame, model: QualityModel | None, keep_from: float = 0.5,
                 keep: list[str] | None = None) -> DataFrame:
    """Adds counts, ``base_failed``, ``p_good`` and ``kept`` to rows with a ``text``.

    A text fails outright with fewer than 50 words or more than half of them in repeated three-word
    windows; of the others, those are kept whose probability of being good is ``keep_from`` or more.
    Without a model all of them are, with a null probability. A null or empty text has no words and
    fails. Repeated rows get the same result; input columns named like a result are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batch):
        out = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "p_good")}
        for _, texts in text_steps(batch.column("text")):
            words = find_words(texts)
            hashes = word_hashes(words)
            out["n_words"].append(np.diff(words.first))
            out["word_chars"].append(_sum_by_text(((words.data & 0xC0) != 0x80) & ~_spaces(words.data), words))
            out["n_symbols"].append(_sum_by_text(IS_SYMBOL[words.data], words))
            out["n_dup_lines"].append(np.array([_repeated_lines(t) for t in texts]))
            out["n_repeat_words"].append(_repeated_words(words, hashes))
            if model.value:
                out["p_good"].append(1 / (1 + np.exp(-np.clip(_logits(words, hashes, model.value), -30, 30))))
        out = {k: np.concatenate(v) if v else np.zeros(0) for k, v in out.items()}
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        good = out["p_good"] >= keep_from if model.value else np.full(len(failed), True)
        return out | {"p_good": out["p_good"] if model.value else [None] * len(failed),
                      "base_failed": failed, "kept": good & ~failed}

    return add_columns(docs, rate, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, base_failed boolean, kept boolean, p_good double", keep)


def _spaces(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts with their ``quality`` label for about ``rows`` labelled documents, chosen by hash of the id.

    The chosen labels are few by that bound, so they are broadcast and the texts stay where they are.
    """
    labels = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, tables: str, sample_rows: int = 2500) -> DataFrame:
    """Quality counts and verdict of every document, by a classifier fitted to labelled documents."""
    docs = read_table(spark, tables, "documents")
    model = train_quality(labelled_sample(docs, read_table(spark, tables, "labels"), sample_rows))
    return rate_quality(docs.select("doc_id", "text"), model, keep=["doc_id"])
