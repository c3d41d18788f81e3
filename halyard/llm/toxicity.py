"""Toxicity scores from a learned lexicon, matched with spelling tolerance and weighed by context.

Lexicon.  From a bounded sample of labelled documents outside the held-out
fifth, terms are kept that nearly only toxic documents hold: whole words, and
word beginnings, so that unseen inflections of an abusive stem match too.

Matching.  The terms form a trie.  A Levenshtein automaton of one edit runs
through the trie and the word together; its state sets are remembered, so a
word costs one table lookup per letter and most words leave the automaton
after a few.  A spelling that is one edit away counts as far as labelled
documents bear it out: each such spelling seen in the sample has its own
weight, unseen ones share the weight of the rare ones.

Context.  A hit inside quotation marks with a reporting word nearby is
somebody quoting, one beside a word of address is aimed at somebody; the first
lowers the hit's weight and the second cancels that.

A document's score is that of its strongest hit, or the toxic share of sample
documents without a hit.  NULL and empty texts have no hits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import held_out, labelled_sample, saved, table

SAMPLE_ROWS = 20_000
MIN_STEM = 4  # letters of the shortest word beginning in the lexicon
MIN_FUZZY = 5  # letters of the shortest word that may hold an edit
MIN_DOCUMENTS = 4  # toxic sample documents that hold a term of the lexicon
DOUBT = 4.4  # clean documents added to each term's count, fewer where toxic ones are rare and seldom share a term by chance
# Of the sample documents holding a term, so many are toxic.
WORD_SHARE, STEM_SHARE = 0.8, 0.9
THRESHOLD = 0.5
WINDOW = 8  # words looked at on each side of a hit
QUOTED = 0.4  # what is left of the weight of a quoted hit
END = "$"  # marks a whole word in the lexicon

LETTERS = re.compile(r"[^\W\d_]+")
QUOTE_MARKS = re.compile("[\"“”„«»]")
REPORTING = frozenset(
    "said says wrote called quoted quote reported dijo escribió llamó citó dit écrit appelé cité sagte schrieb nannte zitierte".split()
)
ADDRESS = frozenset("you your you're tu usted eres vous toi es-tu du dich ihr bist".split())


def terms(text: str) -> set[str]:
    """The words of a text, each with an end mark, and their beginnings."""
    found = set()
    for word in set(LETTERS.findall(text.lower())):
        found.add(word + END)
        found.update(word[:k] for k in range(MIN_STEM, len(word)))
    return found


@dataclass
class Automaton:
    """Matches words against a trie of terms with at most one edit; built state by state as words need it."""

    lexicon: Iterable[str]
    steps: dict = field(default_factory=dict)

    def __post_init__(self):
        self.trie: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}  # accepting node -> term
        for entry in sorted(self.lexicon):
            node = 0
            for letter in entry.removesuffix(END):
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][letter]
            self.term[node] = entry
        self.start = self._closed({(0, 0)})
        self.alphabet = {letter for node in self.trie for letter in node}

    def _closed(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With the places reached by leaving out a letter of the term; needless ones removed."""
        full = places | {(child, 1) for node, edits in places if edits == 0 for child in self.trie[node].values()}
        return frozenset(p for p in full if p[1] == 0 or (p[0], 0) not in full)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if self.term.get(node, END)[-1] != END:
                reached.add((node, edits))  # a word beginning takes any rest
            if letter in self.trie[node]:
                reached.add((self.trie[node][letter], edits))
            if edits == 0:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.trie[node].values())
        return self._closed(reached)

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and the number of edits (0 or 1); ties go to the alphabetically first term."""
        state = self.start
        for letter in word:
            key = (state, letter if letter in self.alphabet else "")
            after = self.steps.get(key)
            if after is None:
                after = self.steps[key] = self._step(state, letter)
            if not after:
                return None
            state = after
        most = 1 if len(word) >= MIN_FUZZY else 0
        hits = [(edits, self.term[node]) for node, edits in state if node in self.term and edits <= most]
        return min(hits)[::-1] if hits else None


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]  # term -> toxic share
    spellings: dict[str, float]  # seen spelling one edit from a term -> toxic share
    unseen: float  # the same for spellings not seen
    silent: float  # toxic share of documents without a hit


class Matcher(dict):
    """Word as it stands in a text -> weight of its strongest term, 0 without one; bounded in size."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model, self.automaton = model, Automaton(model.lexicon)

    def __missing__(self, token: str) -> float:
        if len(self) > 200_000:
            self.clear()
        value = max((self.weight(word) for word in LETTERS.findall(token.lower())), default=0.0)
        self[token] = value
        return value

    def weight(self, word: str) -> float:
        hit = self.automaton.match(word)
        if hit is None:
            return 0.0
        term, edits = hit
        return self.model.lexicon[term] if edits == 0 else self.model.spellings.get(word, self.model.unseen)


def context_factor(tokens: list[str], place: int) -> float:
    """1 for a hit that stands for itself, :data:`QUOTED` for one that is quoted and aimed at nobody."""
    before, after = tokens[max(0, place - WINDOW):place + 1], tokens[place:place + WINDOW + 1]
    if not (QUOTE_MARKS.search(" ".join(before)) and QUOTE_MARKS.search(" ".join(after))):
        return 1.0
    near = {word.strip(".,:;!?\"“”„«»()").lower() for word in before + after}
    return QUOTED if near & REPORTING and not near & ADDRESS else 1.0


def score_text(text: str | None, matcher: Matcher) -> float:
    tokens = (text or "").split()
    weights = {token: matcher[token] for token in set(tokens)}
    best = matcher.model.silent
    if max(weights.values(), default=0.0) > best:
        for place, token in enumerate(tokens):
            if weights[token] > best:
                best = max(best, weights[token] * context_factor(tokens, place))
    return best


def smallest_window(text: str) -> int:
    """The smallest hash of five neighbouring words, which copies of a text mostly share."""
    words = np.fromiter((crc32(w.encode()) for w in text.lower().split()), np.int64)
    size = max(1, len(words) - 4)
    windows = sum(np.resize(words[k:k + size], size) * (k + 1) * 0x9E3779B1 for k in range(min(5, len(words))))
    return int(np.min(windows, initial=np.iinfo(np.int64).max))


def _without_copies(sample: DataFrame) -> DataFrame:
    """The sample with most copies of a text removed, so that a copied document's words don't look like abuse.

    Documents of one label whose smallest hash of five words is the same count once.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [smallest_window(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())],
                                             names=["doc_id", "text", "label", "sketch"])

    source = sample.select("doc_id", "text", "label")
    return (
        source.mapInArrow(sketch, T.StructType([*source.schema, T.StructField("sketch", T.LongType())]))
        .groupBy("label", "sketch").agg(F.min_by("text", "doc_id").alias("text"))
        .select("text", "label")
    )


def _document_counts(sample: DataFrame, pick) -> DataFrame:
    """(item, toxic, clean): sample documents of each label that hold an item of ``pick(text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                (toxic if label.as_py() else clean).update(pick(text.as_py()))
        items = list(toxic | clean)
        yield pa.RecordBatch.from_pydict({"item": pa.array(items, pa.string()),
                                          "toxic": pa.array([toxic[i] for i in items], pa.int64()),
                                          "clean": pa.array([clean[i] for i in items], pa.int64())})

    return (
        sample.select("text", "label").mapInArrow(count, "item string, toxic long, clean long")
        .groupBy("item").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn the lexicon and its weights from at most ``sample_rows`` labelled documents (``doc_id``, ``text``)."""
    sample = saved(_without_copies(labelled_sample(docs, labels, label, sample_rows)), "toxicity-sample")
    n_sample, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    doubt = DOUBT / log((n_sample + 1) / max(n_toxic, 1))
    # A term of the lexicon is in at least one in 200 toxic documents, so their number is bounded.
    least = max(MIN_DOCUMENTS, n_toxic // 200)
    common = {r.item for r in _document_counts(sample.where("label = 1"), terms).where(F.col("toxic") >= least).collect()}
    shares = {
        r.item: r.toxic / (r.toxic + r.clean + doubt)
        for r in _document_counts(sample, lambda text: terms(text) & common).collect()
    }
    chosen = {t: s for t, s in shares.items() if s >= (WORD_SHARE if t.endswith(END) else STEM_SHARE)}
    # A word beginning stands for everything that continues it.
    lexicon = {t: s for t, s in chosen.items() if not any(t[:k] in chosen for k in range(MIN_STEM, len(t)))}

    matcher = Matcher(ToxicityModel(lexicon, {}, 0.0, 0.0))

    def near(text: str) -> set[str]:
        """Spellings one edit from a term, and a mark for whether the text holds a term as it is."""
        hits = {word: matcher.automaton.match(word) for word in set(LETTERS.findall(text.lower()))}
        exact = any(hit and hit[1] == 0 for hit in hits.values())
        # Beside an exact term a near spelling proves nothing.
        return {"1"} if exact else {"0"} | {word for word, hit in hits.items() if hit}

    found = {r.item: (r.toxic, r.clean) for r in _document_counts(sample, near).collect()}
    found.pop("1", None)
    toxic, clean = found.pop("0", (0, 0))
    rare = [counts for counts in found.values() if sum(counts) <= 2]
    unseen = sum(t for t, _ in rare) / (sum(t + c for t, c in rare) + 1)
    spellings = {word: (t + unseen) / (t + c + 1) for word, (t, c) in found.items()}
    return ToxicityModel(lexicon, spellings, unseen, min(0.4, toxic / (toxic + clean + 1)))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is more likely toxic) of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    source = docs.select(F.col(key), F.col(text).alias("text"))
    schema = T.StructType([source.schema[0], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(ToxicityModel(**shared.value))
        for batch in batches:
            scores = [score_text(t.as_py(), matcher) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=schema.names)

    return source.mapInArrow(run, schema)


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the fifth of documents never trained on marked."""
    docs = table(spark, folder, "documents")
    scored = score(docs, fit(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
