"""Personal data in text: exact patterns, and a semi-Markov conditional random field for what they miss.

The field cuts a line's words into segments. Each candidate segment of up to MOST_WORDS words is scored
as a whole (its shape, its digits, the word before it), and dynamic programming over segments chooses
boundaries and kinds together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.frames import add_columns
from cadence.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
Span = tuple[str, int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits either starts an address at its first digit or nowhere.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
#: Possessive, as a long line of numbers would otherwise fill the memory with ways back.
CARD = re.compile(r"[0-9](?:[\x20-]?+[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, every second one doubled from the right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def find_patterns(text: str) -> list[Span]:
    """Spans (kind, start, end) of the exact patterns, by kind and start, in code points.

    Matches of a kind are leftmost and don't overlap; one that fails its check is dropped for good.
    """
    spans = list(find_emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return spans
    if text.count(".") > 2:
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = DIGITS.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.sub("", m[0])) <= 15]
    return spans


#: Words of a line near one that may hold personal data make a chain for the field.
TELLING = re.compile(r"[0-9@=:]|password|passwd|secret|token|api_?key", re.I)
WORD = re.compile(r"\S+")
MOST_WORDS = 4
REACH = 3
OTHER = len(KINDS)
#: Words that the field judges at once. Longer stretches are judged in parts that share SHARED_WORDS words.
CHAIN_WORDS = 2000
SHARED_WORDS = 40
#: Credentials written as such teach the field what a secret looks like.
CREDENTIAL = re.compile(r"\b(?:password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?[A-Za-z0-9/+_-]{8,}[\"']?|\bAKIA[A-Z0-9]{12,}\b", re.I)
#: A credential's name and the first character of its value, which may be of letters alone.
ASSIGNED = re.compile(r"(?:password|passwd|secret|token|api_?key)\s*[=:]\s*[^\s=:]", re.I)
RUN = re.compile(r"[A-Za-z0-9]+")
EDGE = "\"'.,;:!?()[]{}<>"


class Chain:
    """Successive words of a text, by where they start and end.

    ``own`` is the range of characters in which its segments begin; those beyond belong to the chains beside it.
    """

    def __init__(self, text: str, words: list[tuple[int, int]], own: tuple[int, int]):
        self.text, self.words, self.own = text, words, own
        self._before = ["" if i == 0 else text[slice(*words[i - 1])].strip(EDGE).lower()[:20] for i in range(len(words))]

    def features(self, first: int, end: int) -> list[str]:
        """What the field sees of words first to end as one segment."""
        text = self.text[self.words[first][0]:self.words[end - 1][1]].strip(EDGE)
        digits = DIGITS.sub("", text)
        count = len(digits)
        out = [f"words {end - first}", f"before {self._before[first]}" if count else "before",
               "digits " + ("0" if not count else "1-3" if count < 4 else "4-7" if count < 8 else "8-12" if count < 13 else "13-15" if count < 16 else "16-19" if count < 20 else "20+"),
               "letters " + ("none" if not any(c.isalpha() for c in text) else "upper" if text.isupper() else "some")]
        run = max(map(len, RUN.findall(text)), default=0)
        out.append("run " + ("short" if run < 8 else "8-15" if run < 16 else "16+") + (" with digits" if count else ""))
        out.append("no at sign" if "@" not in text else "mail" if MAIL_HOST.search(text, text.find("@") + 1) else "at sign")
        if re.search(r"[=:]", text):
            out.append("assignment")
        if ASSIGNED.search(text):
            out.append("credential")
        if text.startswith("+") or self.text[self.words[first][0]] == "+":
            out.append("plus")
        if count and re.fullmatch(r"[\s().+0-9-]+", text):
            out.append(f"numeric with {min(text.count('.'), 4)} dots" + (", checked" if count >= 13 and passes_luhn(digits) else ""))
        return out


def line_chains(text: str, start: int, end: int) -> Iterator[Chain]:
    """The stretches of a line's words within REACH words of a telling one, in chains of up to CHAIN_WORDS."""
    words, follow, between, begin = [], 0, [], start
    for match in WORD.finditer(text, start, end):
        if TELLING.search(text, *match.span()):
            words += [*between, match.span()]
            follow, between = REACH, []
        elif follow:
            words.append(match.span())
            follow -= 1
        else:
            between.append(match.span())
            if len(between) > REACH:
                if words:
                    yield Chain(text, words, (begin, end))
                    words, begin = [], start
                del between[0]
        if len(words) >= CHAIN_WORDS:
            middle = words[-SHARED_WORDS // 2][0]
            yield Chain(text, words, (begin, middle))
            words, begin = words[-SHARED_WORDS:], middle
    if words:
        yield Chain(text, words, (begin, end))


def chains(text: str) -> Iterator[Chain]:
    """The words that the field judges, line by line."""
    start = 0 if TELLING.search(text) else len(text)
    while start < len(text):
        end = text.find("\n", start)
        end = len(text) if end < 0 else end
        if TELLING.search(text, start, end):
            yield from line_chains(text, start, end)
        start = end + 1


class SegmentField:
    """Weights of segment features and of successive kinds; kind OTHER is a single word of no interest."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.follows = np.zeros((OTHER + 1, OTHER + 1))

    def _scores(self, chain: Chain) -> dict[tuple[int, int], np.ndarray]:
        """Score of each kind for each candidate segment; only OTHER may lack a telling character."""
        out, none = {}, np.zeros(OTHER + 1)
        for first in range(len(chain.words)):
            for end in range(first + 1, min(len(chain.words), first + MOST_WORDS) + 1):
                scores = sum((self.weights.get(f, none) for f in chain.features(first, end)), np.zeros(OTHER + 1))
                if end > first + 1:
                    scores[OTHER] = -np.inf
                out[first, end] = scores
        return out

    def segments(self, chain: Chain) -> list[tuple[int, int, int]]:
        """The best segmentation, as (first word, end word, kind)."""
        count = len(chain.words)
        best = np.full((count + 1, OTHER + 1), -np.inf)
        best[0, OTHER] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for (first, end), scores in sorted(self._scores(chain).items()):
            ways = best[first][:, None] + self.follows
            before = ways.argmax(axis=0)
            totals = ways.max(axis=0) + scores
            for kind in np.flatnonzero(totals > best[end]):
                best[end, kind] = totals[kind]
                back[end, kind] = first, int(before[kind])
        out, end, kind = [], count, int(best[count].argmax())
        while end > 0:
            first, before = back[end, kind]
            out.append((first, end, kind))
            end, kind = first, before
        return out[::-1]

    def learn(self, chain: Chain, truth: list[tuple[int, int, int]], rate: float) -> None:
        """One step up the log-likelihood of the true segmentation, by sums over all segmentations."""
        count, scores = len(chain.words), self._scores(chain)
        ahead = np.full((count + 1, OTHER + 1), -np.inf)
        ahead[0, OTHER] = 0
        behind = np.full((count + 1, OTHER + 1), -np.inf)
        behind[count] = 0
        entered = {}
        for first, end in sorted(scores):
            if first not in entered:
                entered[first] = np.logaddexp.reduce(ahead[first][:, None] + self.follows, axis=0)
            ahead[end] = np.logaddexp(ahead[end], entered[first] + scores[first, end])
        for first, end in sorted(scores, reverse=True):
            behind[first] = np.logaddexp(behind[first], np.logaddexp.reduce(self.follows + scores[first, end] + behind[end], axis=1))
        total = np.logaddexp.reduce(ahead[count])
        change: dict[str, np.ndarray] = {}
        true = {(first, end): kind for first, end, kind in truth}
        for (first, end), score in scores.items():
            slope = -np.exp(entered[first] + score + behind[end] - total)
            if (first, end) in true:
                slope[true[first, end]] += 1
            if np.abs(slope).max() > 1e-4:
                for f in chain.features(first, end):
                    change[f] = change.get(f, 0) + slope
        for f, slope in change.items():
            self.weights[f] = self.weights.get(f, np.zeros(OTHER + 1)) * (1 - 0.01 * rate) + rate * slope

    def find(self, text: str) -> list[Span]:
        """Spans of the kinds found, without quotes and stops at their edges."""
        out, done = [], 0
        for chain in chains(text):
            for first, end, kind in self.segments(chain):
                start, stop = chain.words[first][0], chain.words[end - 1][1]
                if kind != OTHER and max(done, chain.own[0]) <= start < chain.own[1]:
                    done = stop
                    body = text[start:stop]
                    start += len(body) - len(body.lstrip(EDGE))
                    stop -= len(body) - len(body.rstrip(EDGE))
                    if start < stop:
                        out.append((KINDS[kind], start, stop))
        return out


def known_segments(chain: Chain, spans: Iterable[Span]) -> list[tuple[int, int, int]] | None:
    """The chain cut at the given spans; None if one is longer than a segment may be."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        inside = [i for i, (a, b) in enumerate(chain.words) if a < end and b > start]
        if not inside or inside[0] < at:
            continue
        if len(inside) > MOST_WORDS:
            return None
        out += [(i, i + 1, OTHER) for i in range(at, inside[0])] + [(inside[0], inside[-1] + 1, KINDS.index(kind))]
        at = inside[-1] + 1
    return out + [(i, i + 1, OTHER) for i in range(at, len(chain.words))]


def train_field(docs: DataFrame, lines: int = 1500, rounds: int = 4, most_chars: int = 400, most_words: int = 60) -> SegmentField:
    """A field fitted to ``lines`` stretches of ``text`` that may hold personal data, the first by hash.

    Each is cut to ``most_chars`` characters and left out if it has over ``most_words`` words.

    The exact patterns and plainly written credentials serve as labels; the features don't hold them, so
    that the field also finds what is written otherwise.
    """

    def telling(batch):
        return {"stretches": [[t[c.words[0][0]:c.words[-1][1]][:most_chars] for c in chains(t)] if t else []
                              for t in batch.column("text").to_pylist()]}

    found = add_columns(docs.select("text"), telling, "stretches array<string>", keep=[])
    stretches = (found.select(F.explode("stretches").alias("line"))
                 .orderBy(F.xxhash64("line"), "line").limit(lines).collect())
    field = SegmentField()
    examples = []
    for line in dict.fromkeys(r["line"] for r in stretches):
        secrets = [("secret", *m.span()) for m in CREDENTIAL.finditer(line)]
        spans = secrets + [s for s in find_patterns(line) if not any(s[1] < e and s[2] > b for _, b, e in secrets)]
        for chain in chains(line):
            truth = known_segments(chain, spans)
            if truth and len(chain.words) <= most_words:
                examples.append((chain, truth))
    for step in range(rounds):
        for chain, truth in examples:
            field.learn(chain, truth, 0.3 / (1 + step))
    return field


def find_personal_data(text: str, field: SegmentField | None) -> tuple[list[Span], list[Span]]:
    """The exact patterns' spans, and all spans: those and the field's where it adds to them."""
    base = find_patterns(text)
    added = [s for s in (field.find(text) if field else []) if not any(s[1] < e and s[2] > b for _, b, e in base)]
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def with_personal_data(docs: DataFrame, field: SegmentField | None, describe: Callable[[str, list[Span], list[Span]], dict],
                       ddl: str, keep: list[str] | None = None) -> DataFrame:
    """Adds what ``describe(text, base spans, all spans)`` makes of each row's ``text``.

    A null or empty text has no spans. Rows are judged one by one, so repeated rows get the same result;
    an input column named like a result is replaced. Of a very long line the field judges CHAIN_WORDS words at
    once, so that its memory doesn't grow with the line.
    """
    field = docs.sparkSession.sparkContext.broadcast(field)

    def run(batch):
        rows = [describe(text, *find_personal_data(text or "", field.value)) for text in (t.as_py() for t in batch.column("text"))]
        return {name: [r[name] for r in rows] for name in (rows[0] if rows else ())}

    return add_columns(docs, run, ddl, keep)


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span, or run of overlapping ones, replaced by its kind in brackets."""
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, field: SegmentField | None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[email]``, ``[phone]`` and so on."""
    return with_personal_data(docs, field, lambda text, _, spans: {"text": masked(text, spans)}, "text string").select(docs.columns)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document."""

    def describe(text, base, spans):
        counts = {f"n_{kind}": sum(s[0] == kind for s in base) for kind in BASE_KINDS}
        return counts | {"base_sha256": hashlib.sha256(listed(base).encode()).hexdigest(), "spans": listed(spans)}

    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_personal_data(docs, train_field(docs), describe, "n_email long, n_ip long, n_card long, n_phone long, "
                              "base_sha256 string, spans string", keep=["doc_id"])
