"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Every rule looks at one document and may reject it.  A document is kept when
no rule rejects it, so the order of the rules never changes a verdict, only
the cost: :func:`plan_cascade` times each rule on a few documents of every task, counts what
it rejects there and puts the rules with the most rejections per second first.
Once a rule rejects a document, later rules are not evaluated for it, and a
measure that no evaluated rule needs is never computed.

Words are runs of characters other than ASCII white space.  A NULL text has no
words and is rejected like an empty one.  Whole texts are measured, one
document at a time, in time and memory linear in its length.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import table

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SMALL = bytes(range(ord("a"), ord("z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 5
TRIAL_ROWS = 50
# Random odd factors that hash a window of word numbers to 64 bits.
FACTORS = np.random.default_rng(5).integers(1 << 62, (1 << 63) - 1, WINDOW, dtype=np.uint64) | np.uint64(1)


class Measures:
    """Measures of one text (UTF-8 bytes), each computed at first use."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        starts = len(self.text.translate(None, CONTINUATION))
        return starts - self._count(SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self._count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines holding a word that equal an earlier line."""
        lines = [line for line in self.text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by five-word windows that occur at least twice."""
        n = self.n_words
        if n <= WINDOW:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.fromiter(map(numbers.setdefault, self.words, count()), np.uint64, n)
        size = n - WINDOW + 1
        hashes = sum(ids[k:k + size] * FACTORS[k] for k in range(WINDOW))
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        if not same.any():
            return 0
        repeated = np.zeros(size, bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        covered = np.zeros(n, bool)
        for k in range(WINDOW):
            covered[k:k + size] |= repeated
        return int(covered.sum())

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(eq, self.words, islice(self.words, 1, None)))

    @cached_property
    def capital_share(self) -> float:
        """Share of capitals among ASCII letters."""
        capitals, small = self._count(CAPITALS), self._count(SMALL)
        return capitals / max(1, capitals + small)

    def _count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 4 * m.n_symbols > m.n_words),
    Rule("capitals", lambda m: m.capital_share > 0.5),
    Rule("stutters", lambda m: 4 * m.n_stutters > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.text.count(b"\n") + 1),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 25 * m.n_words),
)


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    for value in column.cast(pa.binary()):
        yield value.as_py()


def plan_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", known: Sequence[str] = ()) -> list[Rule]:
    """The rules, most rejections per second of work first, as measured on the first :data:`TRIAL_ROWS` documents of every task.

    Each rule is timed on its own, with the measures it needs but those in
    ``known``, which are computed anyway.  The trial decides the order only.  An
    empty table leaves the rules in the given order.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(_texts(batch.column(0)))
            spent, rejected = [], []
            for rule in rules:
                ready = [Measures(t) for t in texts]
                for m in ready:
                    for name in known:
                        getattr(m, name)
                start = time.perf_counter()
                rejected.append(sum(map(rule.rejects, ready)))
                spent.append(time.perf_counter() - start)
            yield pa.RecordBatch.from_pydict({"rule": pa.array(range(len(rules)), pa.int32()), "spent": spent,
                                              "rejected": pa.array(rejected, pa.int64())})

    # The lower bits number the rows of each task, so only the chosen ones reach Python.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = (
        docs.select(text, place.alias("place")).where(F.col("place") < TRIAL_ROWS).select(text).mapInArrow(trial, "rule int, spent double, rejected long")
        .groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    gain = {r.rule: r.rejected / max(r.spent, 1e-9) for r in rows}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0.0))]


def passes(measures: Measures, cascade: Sequence[Rule]) -> bool:
    """Whether no rule rejects the document; stops at the first that does."""
    return not any(rule.rejects(measures) for rule in cascade)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, all columns unchanged."""
    cascade = plan_cascade(docs, rules, text)
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([passes(Measures(t), cascade) for t in _texts(batch.column(place))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's measures, whether a base rule rejects it and whether it is kept.

    Returns ``key``, the :data:`MEASURES`, ``base_failed`` and ``kept``, one
    row per row of ``docs``.
    """
    cascade = plan_cascade(docs, [r for r in rules if r not in BASE_RULES], text, MEASURES)
    source = docs.select(F.col(key), F.col(text))
    schema = T.StructType([source.schema[0], *(T.StructField(m, T.LongType()) for m in MEASURES),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in _texts(batch.column(1)):
                m = Measures(t)
                failed = not passes(m, BASE_RULES)
                rows.append((*(getattr(m, name) for name in MEASURES), failed, not failed and passes(m, cascade)))
            columns = list(zip(*rows)) if rows else [[]] * (len(MEASURES) + 2)
            kinds = [pa.int64()] * len(MEASURES) + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=schema.names)

    return source.mapInArrow(measure, schema)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule verdicts for every document of ``documents``."""
    return judge(table(spark, folder, "documents"))
