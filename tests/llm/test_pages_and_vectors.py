"""URL filter, page language and nearest neighbours, against plain versions and on odd rows."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from halyard.llm import nearest, page_language, url_filter

LATIN = {"en": "the cat and the dog were in the house with them", "de": "der hund und die katze sind nicht in dem haus",
         "fr": "le chien et le chat sont dans la maison avec nous"}


def test_rules_decide_hosts_and_subdomains(spark):
    urls = {
        "https://WWW.Shop.com/a?b#c": ("www.shop.com", "/a", "com/", "allow"),
        "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "ftp://a.net/fr/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, None), "http://a.net/frx": ("a.net", "/frx", None, None),
        "no address": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
        "http://long.net/es/" + "é" * 20_000: ("long.net", "/es/" + "é" * 20_000, "net/es/", "block"),
    }
    rows = [(n, url, "x", 1.0) for n, url in enumerate(urls)]
    pages = spark.createDataFrame([*rows, rows[0], (None, "http://b.com/", "x", 1.0)], "page_id long, url string, key string, score double")
    judged = url_filter.judge(pages).collect()
    assert len(judged) == len(urls) + 2 and {r.verdict for r in judged} <= {"allow", "block"}
    for r in judged:
        if r.page_id is not None:
            host, path, rule, verdict = list(urls.values())[r.page_id]
            assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (None, r.verdict)
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_spelling_decides_where_no_rule_fits(spark):
    # Made-up addresses: the rules know good paths under com and bad ones under net.
    urls = [f"http://{word}{n}.{top}" for n in range(30) for word, top in (("garden", "com/plants"), ("casino", "net/es/win"))]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://garden77.org/plants", "http://casino77.org/win"])), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages).collect()}
    assert (verdicts[60], verdicts[61]) == ("allow", "block")


def test_character_models_equal_a_plain_version(spark):
    # Made-up addresses; the rules accept those under com and reject those under net/es, and know nothing of org.
    addresses = ["ab.com/x", "ab.com/x", "abc.com/xyz", "ba.net/es/ab", "bab.net/es/x", "ab.org/x", "zz.org", ""]
    pages = spark.createDataFrame([(n, f"http://{a}" if a else None) for n, a in enumerate(addresses)], "page_id long, url string")
    order = url_filter.ORDER
    whole = [url_filter.START * order + a + url_filter.STOP for a in addresses]
    accepted, rejected = [w for w in whole if ".com" in w], [w for w in whole if ".net" in w]

    def chance(texts: list[str], before: str, character: str) -> float:
        p = 1 / url_filter.CHARACTERS
        for k in range(order + 1):
            after = [t[i] for t in texts for i in range(order, len(t)) if t[i - k:i] == before[order - k:]]
            if after:
                p = (after.count(character) + len(set(after)) * p) / (len(after) + len(set(after)))
        return p

    for r in url_filter.judge(pages).collect():
        text = whole[r.page_id]
        ratios = [np.log(chance(accepted, text[i - order:i], text[i]) / chance(rejected, text[i - order:i], text[i]))
                  for i in range(order, len(text))]
        assert np.isclose(r.score, np.mean(ratios))


def test_page_language_uses_text_markup_and_host(spark):
    docs = spark.createDataFrame([(text, lang) for lang, text in LATIN.items() for _ in range(5)] + [(None, "en"), ("x", None)], "text string, lang string")
    page = '<html lang="{0}"><script>the the the</script><p>{1}</p></html>'.format
    rows = [(n, f"http://{lang}.example.{lang}/{n}", page(lang, text)) for n, (lang, text) in enumerate(list(LATIN.items()) * 6)]
    rows += [(100, "http://de.example.de/x", "<html lang='de'></html>"), (101, None, None), (102, "http://fr.example.fr/", ""), (None, "", "<")]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("p0", F.lit(1))
    tables = page_language.fit(docs)
    got = {r.page_id: r for r in page_language.page_languages(pages, tables).collect()}
    assert all(got[n].lang == list(LATIN)[n % 3] and got[n].probability > 0.9 for n in range(18))
    assert got[100].lang == "de" and got[102].lang == "fr" and got[101].lang in LATIN and None in got
    assert page_language.page_languages(pages, tables).count() == len(rows) + 1
    assert page_language.page_languages(pages.limit(0), tables).count() == 0
    assert page_language.page_languages(pages, page_language.fit(docs.limit(0))).where("lang IS NULL").count() == len(rows) + 1


def test_page_language_equals_a_plain_version(spark):
    # Made-up pages; one language is rare, so most tasks that count trigrams hold no text of it.
    docs = spark.createDataFrame([(LATIN["en"], "en")] * 40 + [(LATIN["de"], "de")], "text string, lang string").repartition(16)
    tables = page_language.fit(docs)
    for lang, text in (("en", LATIN["en"]), ("de", LATIN["de"])):
        grams = page_language.trigrams(text)
        seen = np.bincount(grams, minlength=page_language.BUCKETS) * (40 if lang == "en" else 1)
        assert np.allclose(tables[lang], np.log((seen + 0.5) / (seen.sum() + 0.5 * page_language.BUCKETS)))
    texts = ["the house", "das haus und der hund", "with", "nicht", "the katze"]
    pages = [(n, f"http://h{n % 2}.example.{'de' if n % 3 else 'com'}/", f"<html lang={'de' if n % 4 == 0 else 'en'}>{texts[n % 5]}") for n in range(11)]
    got = {r.page_id: (r.lang, r.probability) for r in page_language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), tables).collect()}

    def shares(logs):
        power = np.exp(np.array(logs) - max(logs))
        return power / power.sum()

    kinds = ["de", "en"]
    parts = []
    for _, url, markup in pages:
        grams = page_language.trigrams(" " + markup.split(">")[1])
        logs = np.array([tables[k][grams].sum() for k in kinds]) * min(1, page_language.EVIDENCE / len(grams))
        host = url.split("/")[2]
        parts.append((logs, shares(logs), {"host": host, "domain": ".".join(host.split(".")[-2:]), "suffix": host.split(".")[-1], "declared": markup[11:13]}))
    total = sum(p for _, p, _ in parts) + 1
    for n, (logs, own, marks) in enumerate(parts):
        seen = {by: sum((p for m, (_, p, other) in enumerate(parts) if m != n and other[by] == marks[by]), np.zeros(2)) for by in marks}
        mix = total / total.sum()
        for by in ("domain", "host"):
            mix = (seen[by] + page_language.SMOOTH * mix) / (seen[by].sum() + page_language.SMOOTH)
        final = shares(logs + np.log(mix) + sum(np.log((seen[by] + 0.5) / (total + 1)) for by in ("declared", "suffix")))
        assert got[n][0] == kinds[final.argmax()] and abs(got[n][1] - final.max()) < 1e-9


def test_markup_is_read_in_linear_time():
    for part in ("<script ", "<html ", "<style>", "<!--", "<", "<html lang ", "</script ", "<a b"):
        page = part * (1_000_000 // len(part))
        start = time.perf_counter()
        page_language.DECLARED.search(page)
        page_language.UNSEEN.sub(" ", page)
        assert time.perf_counter() - start < 1, part
    assert page_language.UNSEEN.sub("|", "a<b>c</b> < 3<script>x<y</script>d<!-- e -->f") == "a|c| < 3|d|f"


def test_nearest_finds_most_of_the_true_neighbours(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(3000, 16)) * chance.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]  # many copies of one vector
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest.nearest(df, F.col("vec_id") % 50 == 0, 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query, rows in found.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        rows.sort()
        assert [rank for rank, *_ in rows] == list(range(1, 11)) and all(abs(scores[v] - s) < 1e-9 for _, v, s in rows)
        assert [(-s, v) for _, v, s in rows] == sorted((-s, v) for _, v, s in rows)
        hits += len({v for _, v, _ in rows} & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert len(found) == 60 and hits >= 0.95 * 600


def test_nearest_on_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]),
            (9, [1.0]), (None, [1.0, 1.0]), (20, [2.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("point", F.lit("x")).withColumn("score", F.lit("x"))
    got = sorted(tuple(r) for r in nearest.nearest(df, F.col("vec_id") % 20 == 0).collect())
    assert got == [(0, 1, 20, 2.0), (0, 2, 1, 1.0), (0, 3, 2, 0.5), (20, 1, 0, 2.0), (20, 2, 1, 2.0), (20, 3, 2, 1.0)]
    assert nearest.nearest(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_sends_no_growing_table_to_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_POINTS", 20)
    vectors = np.random.default_rng(3).normal(size=(1200, 128)).astype(np.float32)
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    limits = {"spark.sql.autoBroadcastJoinThreshold": "500k", "spark.sql.maxBroadcastTableSize": "24m"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        rows = nearest.nearest(df, F.col("vec_id") % 2 == 0, 3).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    scores = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :3]
    assert len(rows) == 3 * 600 and all(best[r.query_id, r["rank"] - 1] == r.vec_id for r in rows)
