import hashlib
import random
from collections import Counter

import numpy as np

from boreline.llm import near_duplicates, repeated_text
from boreline.llm.suffix_order import repeated_strings


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def covered(texts, length=200):
    """Byte masks by counting every string of the given length."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    masks = []
    for d in data:
        mask = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                mask[i:i + length] = True
        masks.append(mask)
    return data, masks


def texts_with_repeats():
    passage = " ".join(words(60, 1))
    return [None, "", "short", passage, passage, "x" + passage[:199], "-" * 450, "ab" * 300, "é" * 150 + passage[50:] + "é" * 150,
            *(" ".join(words(30, k)) + passage + " ".join(words(30, -k)) for k in range(2, 12)), " ".join(words(500, 99)),
            (" ".join(words(45, 7)) + " ") * 3]


def check_removal(table, texts):
    data, masks = covered(texts)
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(table([(k, t, None) for k, t in enumerate(texts)])).collect()}
    assert len(got) == len(texts)
    for k, (d, mask) in enumerate(zip(data, masks)):
        kept = bytes(np.frombuffer(d, np.uint8)[~mask])
        runs = int((np.diff(np.concatenate(([0], mask.astype(int)))) == 1).sum())
        assert (got[k].n_bytes, got[k].n_removed, len(got[k].spans)) == (len(d), int(mask.sum()), runs), k
        assert hashlib.sha256(got[k].kept).digest() == hashlib.sha256(kept).digest(), k


def test_repeats_are_removed_to_the_byte(table):
    check_removal(table, texts_with_repeats())


def test_full_buckets_are_dealt_out_again(table, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_PIECES", 2)
    check_removal(table, texts_with_repeats())


def test_no_documents(table):
    assert repeated_text.remove_repeated_text(table([])).count() == 0
    assert near_duplicates.near_duplicate_classes(table([])).count() == 0


def test_suffix_sort_finds_what_counting_finds():
    rng = random.Random(5)
    for _ in range(60):
        pieces = ["".join(rng.choice("aab") for _ in range(rng.randrange(40))).encode() for _ in range(3)]
        count = Counter(p[i:i + 9] for p in pieces for i in range(len(p) - 8))
        assert [list(r) for r in repeated_strings(pieces, 9)] == [[i for i in range(len(p) - 8) if count[p[i:i + 9]] > 1] for p in pieces]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    a, b = rng.integers(1, 6, 300), rng.integers(1, 6, 300)
    agree = []
    for k in range(40):
        elements = np.sort(rng.integers(0, 2**62, 300).astype(np.uint64))
        x, y = near_duplicates.signatures([(elements, a), (elements, b)])
        agree.append((x == y).mean())
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicate_classes(table):
    base = words(300, 1)
    edited = base[:150] + ["new"] + base[151:]
    chain = edited[:60] + ["other", "words"] + edited[62:]
    texts = [" ".join(base), " ".join(edited), " ".join(base), " ".join(words(300, 2)), None, None, "", "...", "two words", "Two WORDS!",
             " ".join(chain), " ".join(base[:150] + words(150, 3)), "again " * 50, "again " * 60, "again " * 300]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table([(k, t, None) for k, t in enumerate(texts)])).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 0, 11: 11, 12: 12, 13: 12, 14: 14}
    kept = near_duplicates.drop_near_duplicates(table([(k, t, None) for k, t in enumerate(texts)]))
    assert {r.doc_id for r in kept.collect()} == set(got.values()) and "n_words" in kept.columns


def test_near_duplicates_within_a_shared_template(table, monkeypatch):
    template, texts = words(260, 1), []
    for k in range(120):
        texts.append(" ".join(template + words(36, 100 + k)))
        if k % 4 == 0:  # a near copy of this text alone
            texts.append(" ".join(template + words(36, 100 + k)[:26] + words(10, 900 + k)))
    bags = [near_duplicates.shingles_of(t) for t in texts]
    parent = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if near_duplicates.overlap(bags[a], bags[b]) >= 0.84:
                parent = [min(parent[a], parent[b]) if p in (parent[a], parent[b]) else p for p in parent]
    assert len(set(parent)) == 120
    docs = table([(k, t, None) for k, t in enumerate(texts)])
    for block in (4_000, 40):
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
        got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, 0.84).collect()}
        assert got == dict(enumerate(parent))
