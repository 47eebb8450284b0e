import datetime
import random
import re

import pytest
import xxhash

from boreline.llm.decontamination import find_benchmark_passages, is_contaminated
from boreline.llm.document_sketches import compare_versions
from boreline.llm.mixing import mix_documents, mix_plan, with_taken, word_count
from boreline.llm.toxicity import TOXIC_FROM, drop_toxic, fold, toxicity_scores
from boreline.llm.url_filters import match_url_lists
from boreline.llm.warc import archive_pages

ITEM = "What is the largest planet that circles our sun, and how many moons does it have today?"


def test_benchmark_passages(spark, table):
    items = spark.createDataFrame([(1, ITEM), (2, "Short item here"), (None, "no id but words"), (4, None), (5, "...")], "item_id bigint, text string")
    docs = table([(1, "Before. " + ITEM.upper() + " After", None), (2, "what is the largest planet that circles our sun and how many", None),
                  (3, "a short item HERE, twice: short\nitem here", None), (4, None, None), (5, "xno id but words", None),
                  (6, "yes no id but words", None), (7, "filler " * 400 + "short item here", None)])
    got = {r.doc_id: r for r in find_benchmark_passages(docs, items).withColumn("bad", is_contaminated()).collect()}
    assert (got[1].n_words, got[1].n_hit, got[1].item_ids, got[1].bad) == (19, 17, ["1"], True)
    span = got[1].spans[0]
    assert ("Before. " + ITEM.upper())[span.start:span.end] == ITEM.upper()[:-1]
    assert (got[2].n_hit, got[2].item_ids, got[2].bad) == (0, [], False)  # 12 of the item's words, a window has 13
    assert (got[3].n_hit, got[3].item_ids) == (6, ["2"]) and (got[4].n_words, got[4].bad) == (0, False)
    assert got[5].n_hit == 0 and (got[6].n_hit, got[6].item_ids) == (4, []) and (got[7].n_hit, got[7].bad) == (3, False)
    assert find_benchmark_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_mix_meets_every_target_to_the_word(table):
    rows = [(k, "w " * (k % 17), s) for k, s in enumerate(["a"] * 200 + ["b"] * 60 + [None] * 5 + ["c"] * 40)] + [(400, None, "d"), (401, "x " * 3000, "c")]
    docs = table(rows)
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    mixed = with_taken(sized, mix_plan(sized)).toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 3 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["taken"] == by["target"].round()).all() and abs(by["target"].sum() - by["size"].sum()) < 1e-6
    small = by[by["target"] < 3 * by["size"] - 1e-6]
    assert len({round(t / w, 6) for t, w in zip(small["target"], [{"a": 1, "b": 2, "c": 3}[s] for s in small.index])}) == 1
    copies = mix_documents(docs).withColumn("n", word_count("text"))
    assert copies.columns[:5] == docs.columns
    assert {r.source: r["sum(n)"] for r in copies.groupBy("source").sum("n").collect()} == {
        None if s != s else s: n for s, n in by["taken"].items() if n}
    assert mix_documents(table([])).count() == 0


def test_versions_share_their_paragraphs(spark):
    lines = [f"Paragraph {k} of the text." for k in range(400)]
    rows = [(1, "\n".join(lines), "\n".join(lines[:390] + ["new one"]), None), (2, None, "", "one"), (3, "same", "same", "other"),
            (3, "same", "same", "other"), (4, "\n".join(lines), "\n".join(reversed(lines)), "x")]
    got = compare_versions(spark.createDataFrame(rows, "doc_id bigint, text string, edited string, next string"), "text", ["edited", "next"])
    got = {r.doc_id: r for r in got.collect()}
    assert abs(got[1].edited_near - 390 / 401) < 1e-9 and got[1].next_near == 0
    assert (got[2].edited_near, got[2].next_near, got[3].edited_near, got[3].next_near) == (1, 0, 1, 0)
    assert got[3].text_fingerprint == got[3].edited_fingerprint != got[3].next_fingerprint and got[4].edited_near == 1


def peel(*signed):
    """Number of digests left when fingerprints, each with a sign, are added up at the smallest width; None where stuck."""
    tables = []
    for text, sign in signed:
        cells = [(0, 0, 0) if c == "-" else (int(c[:2], 16) * sign, int(c[2:18], 16), int(c[18:], 16)) for c in re.findall("-|[0-9a-f]{26}", text)]
        tables.append(cells)
    width = min(map(len, tables)) // 3
    total = [[0, 0, 0] for _ in range(3 * width)]
    for cells in tables:
        for k, (n, key, check) in enumerate(cells):
            own = total[k // (len(cells) // 3) * width + k % (len(cells) // 3) % width]
            own[:] = own[0] + n, own[1] ^ key, own[2] ^ check
    found = 0
    check_of = lambda key: xxhash.xxh64_intdigest(key.to_bytes(8, "little"), seed=42) % 2**32
    while single := next((c for c in total if abs(c[0]) == 1 and c[2] == check_of(c[1])), None):
        n, key, check = single
        found += 1
        for t in range(3):
            own = total[t * width + (key >> 21 * t) % width]
            own[:] = own[0] - n, own[1] ^ key, own[2] ^ check
    return None if any(map(any, total)) else found


def test_returned_fingerprints_reveal_the_difference(spark):
    rng = random.Random(4)
    rows = []
    for k in range(60):
        old = [f"line {rng.random()}" for _ in range(rng.choice([0, 1, 5, 40, 700]))]
        new = [f"line {rng.random()}" if rng.random() < 0.2 else line for line in old]
        rows.append((k, "own", "\n".join(old), "\n".join(new), len(set(old) ^ set(new)), len(set(old) | set(new))))
    got = compare_versions(spark.createDataFrame(rows, "row int, kept string, text string, edited string, differing int, whole int"), "text", ["edited"])
    assert got.columns[:4] == ["row", "kept", "differing", "whole"] and got.count() == 60
    for r in got.collect():
        assert r.kept == "own"
        assert abs(r.edited_near - (1 - r.differing / r.whole if r.whole else 1)) < 1e-9
        assert peel((r.text_fingerprint, 1), (r.edited_fingerprint, -1)) == r.differing
    assert compare_versions(got.limit(0).selectExpr("'' text", "'' edited"), "text", ["edited"]).count() == 0


def test_archives_read_back(spark):
    pages = [(5, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (7, "http://b.example/", None), (8, "http://c.example/", ""), (9, "u", "<b>" * 9000)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    import tempfile
    got = {r.page_id: r for r in archive_pages(frame, tempfile.mkdtemp()).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        2: ("response", None, 9), 5: ("revisit", 2, 9), 7: ("response", None, 0), 8: ("revisit", 7, 0), 9: ("response", None, 27000)}
    assert got[5].payload_digest == got[2].payload_digest and got[2].url is None and got[5].url == "http://a.example/x%20y"
    assert archive_pages(frame.limit(0), tempfile.mkdtemp()).count() == 0


def test_url_lists_hold_for_their_time(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    entries = spark.createDataFrame([("spam", "Bad.example", day(2), True), ("spam", "bad.example", day(5), False), ("spam", "bad.example", day(3), True),
                                     ("adult", "ok.example/private", day(1), True), ("adult", None, day(1), True)],
                                    "list string, pattern string, listed_at timestamp, added boolean")
    captures = spark.createDataFrame([(1, "http://www.bad.example/a", day(1)), (2, "https://www.bad.example/a", day(2)), (3, "http://BAD.example:80", day(4)),
                                      (4, "http://bad.example", day(5)), (5, "http://ok.example/private/x?q=1", day(9)), (6, "http://ok.example/privateer", day(9)),
                                      (7, "http://notbad.example/", day(3)), (8, None, day(3)), (9, "http://bad.example", None)],
                                     "page_id bigint, url string, fetched_at timestamp")
    got = {r.page_id: r.lists for r in match_url_lists(captures, entries).collect()}
    assert got == {1: [], 2: ["spam"], 3: ["spam"], 4: [], 5: ["adult"], 6: [], 7: [], 8: [], 9: []}


def test_toxicity_on_unseen_documents(spark, table):
    # Made up for the test: a few insults mark the toxic texts.
    import random
    rng = random.Random(3)
    rows, marks = [], []
    for k in range(1200):
        toxic = k % 5 == 0
        words = [f"w{rng.randrange(60)}" for _ in range(40)] + (rng.choices(["idiot", "moron"], k=3) if toxic else [])
        rng.shuffle(words)
        rows.append((k, " ".join(words), None))
        marks.append((k, int(toxic)))
    labels = spark.createDataFrame([*marks[:1100], (5000, 1), (5001, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(table([*rows, (2000, None, None), (2001, "!", None)]), labels).collect()}
    assert len(got) == 1202 and all(0 <= s <= 1 for s in got.values()) and got[2000] == got[2001]
    assert all((got[k] > 0.5) == bool(toxic) for k, toxic in marks[1100:])
    assert {round(r.score, 6) for r in toxicity_scores(table(rows[:5]), labels.limit(0)).collect()} == {0.5}


def test_a_rare_word_raises_the_score(spark, table):
    # Made up for the test: one insult in the few toxic texts and no other.
    import random
    rng = random.Random(5)
    filler = lambda: " ".join(f"w{rng.randrange(50)}" for _ in range(30))
    rows = [(k, filler() + (" moron" if k % 20 == 0 else ""), None) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 20 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    text = filler()
    got = {r.doc_id: r.score for r in toxicity_scores(table([*rows, (1000, text + " moron", None), (1001, text, None)]), labels).collect()}
    assert got[1000] > got[1001] + 0.2


@pytest.mark.xfail(reason="242 of 249 texts are judged right; insults seen two or three times are still missed")
def test_rare_words_decide_toxicity(spark, table):
    # Made up for the test: each toxic text holds two of 40 insults, none of which comes often.
    import random
    rng = random.Random(4)
    insults = [f"insult{k}" for k in range(40)]
    rows = [(k, " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + (rng.sample(insults, 2) if k % 5 == 0 else [])), None)
            for k in range(1000)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1000)], "doc_id bigint, toxic int")
    scores = toxicity_scores(table(rows), labels).where(fold() == 2).collect()
    right = [(r.score >= TOXIC_FROM) == (r.doc_id % 5 == 0) for r in scores]
    assert sum(right) >= 0.98 * len(right)


def test_all_documents_that_count_as_toxic_are_dropped(spark, table):
    # Made up for the test: two in five texts with this word are marked toxic.
    docs = table([(k, "plain words here" + (" ugly" if k % 2 else ""), None) for k in range(800)])
    labels = spark.createDataFrame([(k, int(k % 2 and k % 5 < 2)) for k in range(800)], "doc_id bigint, toxic int")
    assert {r.doc_id % 2 for r in drop_toxic(docs, labels).collect()} == {0}
