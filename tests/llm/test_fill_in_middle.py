import hashlib
import random
import re

import pytest

from boreline.llm import fill_in_middle as fim


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, chance, turn = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    first, last = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if not text or any(m in text for m in fim.MARKERS) or chance % 100 >= 90:
        return len(units), "plain", None, None, text
    if turn % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_rebuild(table, monkeypatch):
    monkeypatch.setattr(fim, "SLICE_BYTES", 1000)
    rng = random.Random(2)
    letters = [*"abcZ  .<>PSM\n\x00éß中𝄞", "word", "<", "<P", "S>"]
    texts = [None, "", "a", "é", "<P>", "x<M>y", "<<S", "word " * 30000] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(600)]
    rows = [(k if k % 50 else None, t, None) for k, t in enumerate(texts)] + [(1, "a b c", None)] * 2
    got = fim.restore_texts(fim.fill_in_middle(table(rows))).collect()
    found = sorted((r.doc_id or 0, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output, r.restored) for r in got)
    expected = []
    for doc_id, text, _ in rows:
        n, form, prefix, middle, output = by_hand(doc_id, text)
        expected.append((doc_id or 0, n, form, prefix or 0, middle or 0, output, text or ""))
    assert found == sorted(expected)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents_and_markers(table):
    assert fim.restore_texts(fim.fill_in_middle(table([]))).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(table([]), markers=("<P>", "<P><", "<M>"))
