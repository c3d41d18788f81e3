"""Operators on documents, each against a plain version, and all on odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.llm import (
    byte_pairs,
    near_copies,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    toxicity,
)
from halyard.llm.vocabulary import encoder, ranks_of_text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Extra columns named like columns that operators make themselves.
SCHEMA = "doc_id long, text string, score double, label int, id string, length long, bucket int, mentions string"


def prose(seed: int, words: int = 60) -> str:
    """Made-up sentences of random words."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("aeioulnrst", k=chance.randint(2, 8))) for _ in range(words)).capitalize() + "."


ODD = [None, "", " \n\t", "a", "a", "é" * 70_000, "word " * 30_000, "7" * 50_000, "日本語 🎉   text\x00", prose(1), prose(1), prose(1) + " And more."]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(n, text, None, n, "x", 1, None, "y") for n, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[9], (None, prose(2), *rows[0][2:])], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1, 0), (9, 1, 0), (9, 0, 1), (4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def test_quality_measures_match_plain_counts():
    chance = random.Random(4)
    for _ in range(300):
        text = "".join(chance.choices(["a ", "b ", "é ", "#", "\n", "c d e f g\n", " ", "|\t"], k=chance.randint(0, 30)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        m = quality_rules.Measures(text.encode())
        assert m.n_words == len(words) and m.word_chars == sum(map(len, words))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and m.n_dup_lines == len(lines) - len(set(lines))
        assert m.n_repeat_words == len({k + j for k, w in enumerate(windows) if w in often for j in range(5)})


def test_quality_rules_keep_prose_and_reject_junk(spark, odd):
    texts = [prose(1), "Too short.", prose(2).upper(), prose(3).replace(" ", "### "), " ".join(w for w in prose(4).split() for _ in range(6)), prose(5, 12) * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.judge(docs).where("kept").collect()] == [0]
    assert [r.doc_id for r in quality_rules.keep_good(docs).collect()] == [0]
    assert quality_rules.judge(odd).count() == odd.count()
    kept = quality_rules.keep_good(odd)
    assert kept.columns == odd.columns and {9, 10, 11, None} <= {r.doc_id for r in kept.collect()}
    assert quality_rules.judge(odd.limit(0)).count() == 0 and quality_rules.keep_good(odd.limit(0)).count() == 0


def test_quality_model_on_held_out_documents(spark, odd, labels):
    texts = [(n, prose(n).upper() if n % 3 == 0 else prose(n)) for n in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    known = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scored = quality_model.score(docs, quality_model.fit(docs, known)).collect()
    unseen = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(unseen) > 50 and all((r.score >= 0.3) == (r.doc_id % 3 != 0) for r in unseen)
    model = quality_model.fit(odd, labels)
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, model).collect())
    nothing = quality_model.fit(odd, labels.limit(0))
    assert {r.score for r in quality_model.score(odd, nothing).collect()} == {0.5}
    assert quality_model.keep_good(odd, nothing).count() == odd.count() and quality_model.score(odd.limit(0), model).count() == 0


def test_classifier_updates_equal_a_plain_version():
    texts = [b"the cat sat on the mat", b"BUY NOW!! BUY BUY 99", b"a dog and a cat", b"WIN 77 NOW!!", b"one", b""]
    examples = [(quality_model.features(t, quality_model.Words()), n % 2) for n, t in enumerate(texts)]
    weights, bias = quality_model.train(examples, epochs=4)

    z, n, w = defaultdict(float), defaultdict(float), defaultdict(float)
    for epoch in range(4):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            kinds, label = examples[k]
            x = defaultdict(float, bias=1.0)
            for slots in kinds:
                for slot in slots:
                    x[slot] += quality_model.SCALE / len(slots)
            error = 1 / (1 + math.exp(-sum(w[i] * v for i, v in x.items()))) - label
            for i, v in x.items():
                rate_before = (quality_model.BETA + math.sqrt(n[i])) / quality_model.ALPHA
                n[i] += (error * v) ** 2
                rate = (quality_model.BETA + math.sqrt(n[i])) / quality_model.ALPHA
                z[i] += error * v - (rate - rate_before) * w[i]
                # The weight that minimises z * w + L1 * |w| + (rate + L2) / 2 * w ** 2.
                w[i] = 0.0 if abs(z[i]) <= quality_model.L1 else (math.copysign(quality_model.L1, z[i]) - z[i]) / (rate + quality_model.L2)
    assert math.isclose(bias, w.pop("bias"), rel_tol=1e-9)
    assert np.allclose([weights[i] for i in w], list(w.values()), rtol=1e-5)
    assert np.count_nonzero(weights) == sum(v != 0 for v in w.values())


def test_toxicity_on_held_out_documents(spark, odd, labels):
    # Made-up insults; every third document holds one, some of them misspelt.
    insults = ["grumbleface", "grumbleface", "stinkwort", "grumblefase"]
    texts = [(n, f"{prose(n)} You {insults[n % 4]}, {prose(-n)}" if n % 3 == 0 else prose(n, 120)) for n in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    known = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, known)
    unseen = [r for r in toxicity.score(docs, model).collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in unseen)
    matcher = toxicity.Matcher(model)
    aimed, quoted = toxicity.score_text("You stinkwort!", matcher), toxicity.score_text('The paper wrote: "a stinkwort" and left.', matcher)
    assert quoted < 0.5 < aimed
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, toxicity.fit(odd, labels)).collect())
    assert toxicity.score(odd.limit(0), model).count() == 0


def test_automaton_finds_terms_within_one_edit():
    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    automaton = toxicity.Automaton(["abcab$", "bbacc$", "cabba$"])
    chance = random.Random(3)
    for _ in range(3000):
        word = "".join(chance.choices("abcx", k=chance.randint(5, 7)))
        least = min(edits(word, term) for term in ("abcab", "bbacc", "cabba"))
        hit = automaton.match(word)
        assert (hit[1] if hit else 2) == min(least, 2), word
    assert toxicity.Automaton(["abcd"]).match("abcdefgh") == ("abcd", 0)


def test_packing_places_every_id_once(spark, odd):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack(odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), VOCABULARY).collect()
    for n, text in enumerate(ODD):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids) and [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) and r.doc_tokens == len(ids) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [at for at, _ in inside] == [sum(size for _, size in inside[:k]) for k in range(len(inside))]
        assert sum(size for _, size in inside) <= packing.LENGTH
    assert packing.pack(odd, VOCABULARY).count() == len(rows) + 2
    assert packing.pack(odd.limit(0), VOCABULARY).count() == 0


def test_packs_hold_the_histogram_with_little_padding():
    chance = random.Random(1)
    for lengths in ([2048] * 5 + [1], [700] * 1000 + [100] * 900, [min(2048, int(chance.expovariate(1 / 400)) + 1) for _ in range(5000)]):
        packs = packing.plan_packs(Counter(lengths))
        assert Counter(size for pack, n in packs for size in pack for _ in range(n)) == Counter(lengths)
        assert all(sum(pack) <= 2048 for pack, _ in packs)
    assert sum(lengths) > 0.98 * 2048 * sum(n for _, n in packs)


def test_byte_pairs_match_the_tokenizer_library(spark, odd):
    ranks = ranks_of_text(RANKS)
    codec, reference = byte_pairs.Codec(ranks), encoder(ranks)
    texts = [text or "" for text in ODD] + ["ab" * 300, "  x\n\n  y ", "don't we'll", "１２３ ½", "!?#" * 400, " " * 3000]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == reference.encode_ordinary(text) and codec.decode(ids) == text.encode()
    got = {r.doc_id: r for r in byte_pairs.digests(odd, RANKS).collect()}
    for n, text in enumerate(ODD):
        ids = reference.encode_ordinary(text or "")
        assert (got[n].n_tokens, got[n].ids_sha256) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert got[n].decoded_sha256 == sha256((text or "").encode()).hexdigest()
    assert byte_pairs.encode(odd.limit(0), RANKS).count() == 0


def test_near_copies_against_all_pairs(spark, odd):
    texts: list[str] = []
    for group in range(12):
        words = prose(group, 150).split()
        for copy in range(8):
            changed = list(words)
            for place in random.Random(copy).sample(range(150), copy % 4):
                changed[place] = f"new{copy}"
            texts.append(" ".join(changed))
    texts += [prose(100 + n, 150) for n in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_copies.near_copies(docs).collect()}
    windows = [Counter(tuple(t.lower().split()[k:k + 5]) for k in range(146)) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            shared = sum((windows[a] & windows[b]).values())
            if shared / (292 - shared) >= 0.8:
                assert group[a] == group[b]
            elif not shared:
                assert group[a] != group[b]
    got = near_copies.near_copies(odd).collect()
    assert len(got) == odd.count()
    by_id = {r.doc_id: r.group_id for r in got}
    assert by_id[4] == 3 and by_id[10] == by_id[11] == 9 and [by_id[n] for n in (0, 1, 2)] == [0, 1, 2] and by_id[None] is None
    kept = near_copies.keep_one(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {None, 0, 1, 2, 3, 5, 6, 7, 8, 9}
    assert near_copies.keep_one(odd.limit(0)).count() == 0


def edited(count: int, places: int) -> list[str]:
    """A text of 200 words and copies of it, each with other words changed, far from each other."""
    words, texts = prose(7, 200).split(), []
    for copy in range(count):
        changed, start = list(words), random.Random(copy).randrange(6, 200 // places - 6)
        for k in range(places):
            changed[(start + k * (200 // places) + random.Random(copy * 9 + k).randrange(-5, 6)) % 190 + 5] = f"new{copy}x{k}"
        texts.append(" ".join(changed))
    return [" ".join(words), *texts]


def test_copies_that_resemble_only_their_original_share_its_group(spark):
    texts = edited(200, 4)
    # The original is neither the first nor the last id.
    docs = spark.createDataFrame([((n + 100) % 201, text) for n, text in enumerate(texts)], "doc_id long, text string")
    assert {r.group_id for r in near_copies.near_copies(docs).collect()} == {0}


def test_texts_of_one_template_below_the_limit_all_stay(spark):
    texts = edited(200, 4)[1:]
    windows = [{tuple(t.lower().split()[k:k + 5]) for k in range(196)} for t in texts]
    least = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(windows[a] & windows[b]) / len(windows[a] | windows[b]) >= 0.8:
                least = [min(least[a], least[b]) if n in (least[a], least[b]) else n for n in least]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(set(least)) > 150 and {r.doc_id for r in near_copies.keep_one(docs).collect()} == set(least)


def test_rules_for_mixed_buckets_leave_out_no_similar_pair(spark):
    rng = random.Random(3)
    centre = frozenset(range(100))
    sets = [centre]
    for n in range(250):
        # Each set changes an earlier one, so that many pairs share changes to the centre.
        base = sorted(rng.choice(sets[:20]))
        gone = rng.sample(base, rng.randrange(0, 14))
        sets.append(frozenset(base) - set(gone) | {1000 * n + 1000 + k for k in range(rng.randrange(0, 14))})

    def alike(a: frozenset, b: frozenset) -> bool:
        return len(a & b) / len(a | b) >= 0.8

    near = [alike(s, centre) for s in sets]
    similar = {(a, b) for a in range(1, len(sets)) for b in range(1, a) if alike(sets[a], sets[b])}

    windows = spark.createDataFrame([(n, sorted(s)) for n, s in enumerate(sets) if not near[n]], "id long, windows array<long>")
    found = {tuple(p) for p in near_copies._far_pairs(windows).collect()}
    wanted = {(a, b) for a, b in similar if not near[a] and not near[b]}
    assert len(wanted) > 50 and wanted <= found

    changes = spark.createDataFrame(
        [(0, n, near[n], len(s), len(centre), sorted(s ^ centre)) for n, s in enumerate(sets) if n],
        "centre long, id long, near boolean, size int, central int, changed array<long>")
    found = {tuple(p) for p in near_copies._near_far_pairs(changes).collect()}
    wanted = {(a, b) for a, b in similar if near[a] != near[b]}
    assert len(wanted) > 50 and wanted <= found


def test_texts_of_one_template_are_not_all_compared(spark):
    sets = [set(range(200)) | {1000 * n + 1000 + i for i in range(35)} for n in range(400)]
    windows = spark.createDataFrame([(n, sorted(s)) for n, s in enumerate(sets)], "id long, windows array<long>")
    assert near_copies._far_pairs(windows).count() == 0


def test_personal_data_spans_and_masks(spark, odd):
    # Made-up contact data; the card number is a well-known test number.
    text = "Mail jo.doe@mail.example.com or +1 (474) 555-5602 from 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111. Again: (474) 555-5602."
    docs = spark.createDataFrame([(1, text), (2, "Nothing here, 12 times.")], "doc_id long, text string")
    first, second = personal_data.personal_data(docs).orderBy("doc_id").collect()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 1, 1, 1)
    found = [text[int(a):int(b)] for _, a, b in (span.split(":") for span in first.spans.split(","))]
    assert found[:4] == ["jo.doe@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (474) 555-5602"]
    assert len(found) == 5 and found[4].endswith("555-5602")  # the repeated number, without its country code
    assert second.spans == "" and second.base_sha256 == sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[1].startswith("Mail [EMAIL] or [PHONE] from [IP], not 10.0.0.256; card [CARD]. Again:") and "5602" not in masked[1]
    assert masked[2] == "Nothing here, 12 times."
    assert personal_data.personal_data(odd).count() == odd.count()
    kept = personal_data.mask(odd)
    assert kept.columns == odd.columns and {r.doc_id: r.text for r in kept.collect()}[0] is None
    assert personal_data.personal_data(odd.limit(0)).count() == 0 and personal_data.mask(odd.limit(0)).count() == 0


def test_all_repeats_of_a_phone_number_are_masked():
    # Made-up phone number, once in full and 60 times without its country code.
    size = personal_data.OPEN + 1
    flat = np.full((personal_data.BUCKETS, size), -np.log(size))
    text = "Call +1 (474) 555-5602 now." + " Or (474) 555-5602 later." * 60
    masked = personal_data.mask_text(text, personal_data.Field(flat, flat, np.zeros((size, size))))
    assert masked.count("[PHONE]") == 61 and "5602" not in masked


def test_long_names_are_masked_whole():
    # Made-up addresses that the e-mail pattern does not fit, since their domain has one part.
    size = personal_data.OPEN + 1
    even = np.full((personal_data.BUCKETS, size), -np.log(size))
    sure = even.copy()
    sure[:, 0] = 9.0
    field = personal_data.Field(sure, even, np.zeros((size, size)))
    for name, host in (("n" * 100, "intern"), ("x", "h" * 300), ("n" * 50_000, "h" * 50_000)):
        assert personal_data.mask_text(f"Write to {name}@{host} or\t{name}@{host}\nsoon", field) == "Write to [EMAIL] or\t[EMAIL]\nsoon"


def test_message_passing_equals_enumeration_on_chains():
    size, chance = personal_data.OPEN + 1, np.random.default_rng(2)
    for _ in range(20):
        shape, cue = chance.normal(size=(2, personal_data.BUCKETS, size)) * 3
        field = personal_data.Field(shape, cue, chance.normal(size=(size, size)))
        labels = [int(chance.integers(size)) if chance.random() < 0.3 else personal_data.OPEN for _ in range(5)]
        nodes = [personal_data.Mention(label, k, k + 1, k, int(chance.integers(99)), int(chance.integers(99))) for k, label in enumerate(labels)]
        weights = np.zeros([size] * 5)
        for place in np.ndindex(*weights.shape):
            weights[place] = np.exp(
                sum(shape[n.shape, at] + cue[n.cue, at] if n.label == personal_data.OPEN else -1e9 * (at != n.label) for n, at in zip(nodes, place))
                + sum(field.chain[a, b] for a, b in zip(place, place[1:])))
        expected = []
        for k, label in enumerate(labels):
            belief = weights.sum(axis=tuple(set(range(5)) - {k})) / weights.sum()
            expected.append(int(belief.argmax()) if label == personal_data.OPEN and belief.max() >= personal_data.SURE else label)
        assert field.label(nodes) == expected


def test_single_mentions_are_judged_by_look_and_context(spark):
    # Made-up card and order numbers; one order number in ten passes for a card by chance.
    chance, cards, orders = random.Random(5), [], []
    while len(cards) < 100:
        number = "".join(chance.choices("0123456789", k=16))
        if personal_data.luhn(number):
            cards.append(f"Paid by card {number} today.")
        orders.append(f"Sent as parcel {number} today.")
    typo, alone, twice = "Paid by card 4111111111111112 today.", "Then 4111111111111112 came.", "Sent as parcel 4111111111111112, yes, parcel 4111111111111112."
    docs = spark.createDataFrame(list(enumerate([*cards, *orders, typo, alone, twice])), "doc_id long, text string")
    masked = [r.text for r in personal_data.mask(docs).orderBy("doc_id").collect()]
    assert masked[-3:] == ["Paid by card [CARD] today.", alone, twice]
    for text, result in zip(orders, masked[100:]):
        assert (result == text) != personal_data.luhn(re.sub("[^0-9]", "", text))


def test_pattern_spans_match_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    chance = random.Random(8)
    for _ in range(5000):
        text = "".join(chance.choices("0123456789..-- ()++@@ab_c%", k=chance.randint(0, 45)))
        want = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                        or kind == 2 and 16 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                    want.append((kind, *m.span()))
        assert personal_data.pattern_spans(text) == want
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
