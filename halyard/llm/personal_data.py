"""Find and mask personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, payment cards (Luhn) and phone numbers.
Other stretches of text that hold many digits or an ``@`` are open mentions:
a phone number without its country code, a card number with a typing error.

The mentions of a document, in order, are the nodes of a random field.  Nodes
found by a pattern have a fixed label.  Neighbouring mentions share a chain
potential, and mentions that repeat the same last digits or the same name
share a skip potential with the first of them that a pattern found, however far
apart they are, so that a value is labelled alike throughout its document.  Loopy belief propagation passes messages along
both kinds of edges; an open mention whose label becomes likely is added, also
one that stands alone, if its look and the text before it speak for it.

The node and chain potentials are smoothed counts over all documents, made by
grouped aggregation; features are hashed, so the counts are bounded.  Each
repeated value adds at most one skip edge per occurrence, so the work is linear in the
length of a text.  NULL and empty texts hold no personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import saved, table

KINDS = ("email", "ip", "card", "phone")
OPEN = len(KINDS)  # label of a mention that is no personal data, or not known to be
NAME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it: a later start would fail like the first.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPACE = re.compile(r"\s")
HINT = re.compile(r"[0-9@]")
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
BUCKETS = 4096  # of hashed features
SKIP = 5.0  # log potential of equal labels along a skip edge
ROUNDS = 20  # of message passing
SURE = 0.9  # marginal probability from which an open mention is added


class Mention(NamedTuple):
    label: int
    start: int
    end: int
    value: int  # equal for mentions that repeat or resemble each other
    shape: int  # hashed look of the mention
    cue: int  # hashed text before it


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of name@domain, found from each ``@`` so that long words cost no extra time."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = at - free - len(text[free:at].rstrip(NAME_CHARS))
        domain = DOMAIN.match(text, at)
        if name and domain:
            yield at - name, domain.end()
        free = domain.end() if name and domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the patterns find, by kind and place."""
    if not HINT.search(text):
        return []
    spans = [(0, start, end) for start, end in _emails(text)]
    spans += [(1, *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m.group()) <= 15]
    return spans


def _open_spans(text: str) -> Iterator[tuple[int, int]]:
    for m in NUMBER.finditer(text):
        yield m.span()
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at if before[-1:].isspace() else at - len(before.rsplit(None, 1)[-1]) if before else at
        space = SPACE.search(text, at + 1)
        free = space.start() if space else len(text)
        if start < at and free > at + 1:
            yield start, free
        at = text.find("@", max(free, at + 1))


def mentions(text: str) -> list[Mention]:
    """The text's mentions in order, those of the patterns first where two start together."""
    found = pattern_spans(text)
    if not HINT.search(text):
        return []
    taken = sorted((start, end) for _, start, end in found)
    starts = np.array([start for start, _ in taken], int)
    reach = np.maximum.accumulate(np.array([end for _, end in taken], int)) if taken else starts
    for start, end in _open_spans(text):
        last = int(np.searchsorted(starts, end)) - 1  # the last pattern span that starts before the end
        if last < 0 or reach[last] <= start:
            found.append((OPEN, start, end))
    result = []
    for kind, start, end in sorted(found, key=lambda s: (s[1], s[0])):
        own = text[start:end]
        digits = re.sub("[^0-9]", "", own)
        value = own.split("@")[0].lower() if "@" in own else digits[-7:]
        shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", own))[:40]
        cue = text[max(0, start - 24):start].split(" ")[-2:]
        result.append(Mention(kind, start, end, crc32(value.encode()), crc32(shape.encode()) % BUCKETS,
                              crc32(" ".join(cue).lower().encode()) % BUCKETS))
    return result


@dataclass(frozen=True)
class Field:
    """Log potentials: of a label with each shape and cue, and of neighbouring labels."""

    shape: np.ndarray
    cue: np.ndarray
    chain: np.ndarray

    def label(self, nodes: Sequence[Mention]) -> list[int]:
        """A label per mention: the pattern's, or what message passing makes of an open one."""
        labels = np.array([n.label for n in nodes])
        values = [n.value for n in nodes]
        if not (labels == OPEN).any():
            return labels.tolist()
        known = labels != OPEN
        # One occurrence stands for all of a value: the first that a pattern found, else the first.
        first: dict[int, int] = {}
        for k in [*np.flatnonzero(known).tolist(), *np.flatnonzero(~known).tolist()]:
            first.setdefault(values[k], k)
        centre = np.array([first[value] for value in values])
        skips = [(centre[k], k) for k in np.flatnonzero(~known & (centre != np.arange(len(nodes)))).tolist()]
        shape, cue = self.shape[[n.shape for n in nodes]], self.cue[[n.cue for n in nodes]]
        tied = known[centre]
        # The look of a value is evidence once, however often it is repeated.
        shape[~tied] /= np.bincount(centre)[centre[~tied], None]
        # Beside a value that a pattern found, text that often precedes harmless numbers says little.
        cue[tied, OPEN] = np.minimum(cue[tied, OPEN], np.logaddexp.reduce(cue[tied, :OPEN], axis=1) - np.log(OPEN))
        unary = shape + cue
        unary[known] = -50.0
        unary[known, labels[known]] = 0.0
        edges = np.array([(k, k + 1) for k in range(len(nodes) - 1)] + skips, int).reshape(-1, 2)
        one = np.concatenate([np.repeat(self.chain[None], len(nodes) - 1, 0), np.repeat(SKIP * np.eye(OPEN + 1)[None], len(skips), 0)])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        potential = np.concatenate([one, one.transpose(0, 2, 1)])
        reverse = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
        messages = np.zeros((len(source), OPEN + 1))
        for _ in range(ROUNDS):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[reverse])[:, :, None] + potential
            sent = np.logaddexp.reduce(sent, axis=1)
            messages = 0.5 * messages + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
        belief = unary.copy()
        np.add.at(belief, target, messages)
        belief = np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))
        best = belief.argmax(axis=1)
        return np.where(known, labels, np.where(belief.max(axis=1) >= SURE, best, OPEN)).tolist()


MENTION = T.StructType([T.StructField(f, T.LongType()) for f in Mention._fields])


def find_mentions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``mentions`` (array of :class:`Mention`) of every row of ``docs``."""
    source = docs.select(F.col(key), F.col(text).alias("text"))
    kind = pa.list_(pa.struct([(f, pa.int64()) for f in Mention._fields]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[m._asdict() for m in mentions(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=[key, "mentions"])

    return source.mapInArrow(run, T.StructType([source.schema[0], T.StructField("mentions", T.ArrayType(MENTION))]))


def fit(found: DataFrame) -> Field:
    """Potentials from the mentions of all documents (:func:`find_mentions`)."""
    size = OPEN + 1
    one = found.select(F.explode("mentions").alias("m"))
    counted = {}
    # A few chance meetings of a text and a kind of data prove nothing.
    for feature, prior in (("shape", 0.1), ("cue", 5.0)):
        table_ = np.full((BUCKETS, size), prior)
        for r in one.groupBy(f"m.{feature}", "m.label").count().collect():
            table_[r[0], r[1]] += r["count"]
        if feature == "shape":
            # An open mention's label is unknown rather than none, so that it weighs little against its likes.
            # The text before it does tell harmless numbers, few of which pass for cards by chance.
            table_[:, OPEN] = np.minimum(table_[:, OPEN], table_[:, :OPEN].mean(axis=1))
        counted[feature] = np.log(table_ / table_.sum(axis=1, keepdims=True))
    pairs = F.arrays_zip(F.expr("slice(mentions.label, 1, greatest(size(mentions) - 1, 0))").alias("a"),
                         F.expr("slice(mentions.label, 2, greatest(size(mentions) - 1, 0))").alias("b"))
    chain = np.ones((size, size))
    for r in found.select(F.explode(pairs).alias("p")).groupBy("p.a", "p.b").count().collect():
        chain[r[0], r[1]] += r["count"]
    chain = chain / chain.sum()
    return Field(counted["shape"], counted["cue"], 0.5 * np.log(chain / np.outer(chain.sum(axis=1), chain.sum(axis=0))))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every row of ``docs``.

    Returns ``key``, the number of pattern spans per kind, the SHA-256 of their
    list, and ``spans``: all spans as ``kind:start:end`` in code points, by kind and start.
    """
    found = saved(find_mentions(docs, key, text), "personal-data-mentions")
    field = fit(found)
    shared = docs.sparkSession.sparkContext.broadcast((field.shape, field.cue, field.chain))
    schema = T.StructType([found.schema[0], *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field(*shared.value)
        for batch in batches:
            counts, digests, lists = [], [], []
            for row in batch.column(1):
                nodes = [Mention(**m) for m in row.as_py()]
                base = [(n.label, n.start, n.end) for n in nodes if n.label != OPEN]
                every = [(label, n.start, n.end) for label, n in zip(field.label(nodes), nodes) if label != OPEN]
                counts.append([sum(kind == k for kind, *_ in base) for k in range(len(KINDS))])
                digests.append(sha256(_listed(base).encode()).hexdigest())
                lists.append(_listed(every))
            columns = list(zip(*counts)) or [[]] * len(KINDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns),
                                              pa.array(digests, pa.string()), pa.array(lists, pa.string())], names=schema.names)

    return found.mapInArrow(run, schema)


def mask_text(text: str, field: Field) -> str:
    """The text with each span of personal data replaced by its kind in brackets; overlapping spans become one."""
    nodes = mentions(text)
    parts, at = [], 0
    for label, node in zip(field.label(nodes), nodes) if nodes else ():
        if label == OPEN or node.end <= at:
            continue
        if node.start >= at:
            parts += [text[at:node.start], f"[{KINDS[label].upper()}]"]
        at = node.end
    return "".join([*parts, text[at:]])


def mask(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text``, all other columns unchanged; a NULL text stays NULL."""
    field = fit(saved(find_mentions(docs, key, text), "personal-data-mentions"))
    shared = docs.sparkSession.sparkContext.broadcast((field.shape, field.cue, field.chain))
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field(*shared.value)
        for batch in batches:
            texts = [None if t.as_py() is None else mask_text(t.as_py(), field) for t in batch.column(place)]
            columns = [pa.array(texts, pa.string()) if k == place else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(table(spark, folder, "documents"))
