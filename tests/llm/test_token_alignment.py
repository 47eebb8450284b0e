import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from boreline.llm import token_alignment as ta
from boreline.llm.arrow_rows import short_batches
from boreline.llm.token_files import BYTE_TOKENIZER
from boreline.llm.token_pieces import read_tokenizer, tokenizer_path

FILES = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(ta.PIECE_TOKENIZER)


def by_hand(texts):
    tokenizer, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    known = ta.byte_token_bytes(read_tokenizer(FILES[0])[0]), ta.piece_token_bytes(pieces)
    documents, counts = [], Counter()
    for text in texts:
        sides = (tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if any(b"".join(k[i] for i in ids) != (b" " + text.encode() if text else b"") for k, ids in zip(known, sides)):
            sides = [], []
        ends = [[sum(len(k[i]) for i in ids[:n + 1]) for n in range(len(ids))] for k, ids in zip(known, sides)]
        groups = defaultdict(lambda: ([], []))
        for side in (0, 1):
            for i, end in zip(sides[side], ends[side]):
                groups[min(e for e in ends[0] if e >= end and e in ends[1])][side].append(i)
        groups = [groups[k] for k in sorted(groups)]
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        counts.update(links.keys())
        documents.append((*map(len, sides), groups, links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    for n_a, n_b, groups, links in documents:
        yield (n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if counts[p] == most[p[0]]),
               sum(n * counts[p] for p, n in links.items()), ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups))


@pytest.mark.parametrize("shared_pairs, windows, characters", [(ta.SHARED_PAIRS, ta.KNOWN_WINDOWS, ta.SLICE_CHARACTERS), (30, 5, 200), (0, 40, 50)])
def test_equals_a_plain_alignment(table, monkeypatch, shared_pairs, windows, characters):
    monkeypatch.setattr(ta, "KNOWN_WINDOWS", windows)
    monkeypatch.setattr(ta, "SLICE_CHARACTERS", characters)
    monkeypatch.setattr(ta, "HELD_PAIRS", 100)
    rng = random.Random(6)
    words = ["the", "alignment", "tokenizers", "Größe", "naïve", "x", "  ", "\n", "...", "don't", "中文", "𝄞", "<|endoftext|>", "<s>", "12345", "\t"]
    texts = [None, "", " ", "▁ changed", "a▁", "same text here", "same text here"] + [
        rng.choice([" ", ""]).join(rng.choices(words, k=rng.randrange(1, 25))) for _ in range(150)]
    got = ta.align_tokenizers(table([(k, t, None) for k, t in enumerate(texts)]), *FILES, shared_pairs=shared_pairs).collect()
    got = {r.doc_id: tuple(r)[1:] for r in got}
    assert len(got) == len(texts)
    for k, expected in enumerate(by_hand(texts)):
        assert got[k] == expected, texts[k]


def test_words_are_tokenized_as_in_the_whole_text():
    with open(FILES[1], "rb") as f:
        pieces = ta.PieceIds(f.read())
    rng, letters = random.Random(9), [*"abcXYZ   \n\t.,'19é▁ñß中́̇ ﬁ𝄞", "ing", "the", " the", "ation"]
    for _ in range(20000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 16)))
        ids, got = pieces.processor.encode(text), pieces.of_text(text)
        if b"".join(pieces.bytes[i] for i in ids) != b" " + text.encode():
            assert got is None, text
        else:
            assert np.frombuffer(got, "<u4").tolist() == ids, text


def test_no_documents(table):
    assert ta.align_tokenizers(table([]), *FILES).count() == 0


def test_tasks_hold_few_texts_at_once(table):
    spark = table([]).sparkSession
    sizes = spark.sparkContext.accumulator(0)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def batches(rows):
        for batch in rows:
            sizes.add(batch.num_rows > 3)
            yield batch

    docs = table([(k, "made-up text", None) for k in range(40)]).select("doc_id").coalesce(1)
    with short_batches(spark, 3):
        assert docs.mapInArrow(batches, docs.schema).count() == 40
    assert sizes.value == 0 and spark.conf.get(setting) == before


def test_a_worker_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(ta, "KNOWN_WORDS", 5)
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        both = ta.Both(a.read(), b.read())
    text = "each of these eight words is made up"
    assert len(both.keys_of([text, None, ""])[0]) == 8 and len(both) == 5
    assert both.keys_of([text])[0] == both.keys_of([text, "each"])[0]


class Counting:
    """Anything, with the number of times that it is used."""

    def __init__(self, thing):
        self.thing, self.uses = thing, 0

    def __getattr__(self, name):
        self.uses += 1
        return getattr(self.thing, name)


def test_new_words_are_tokenized_many_at_once():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        files = a.read(), b.read()
    both, alone = ta.Both(*files), ta.Both(*files)
    both.codes.tokenizer = Counting(both.codes.tokenizer)
    # Made-up words; the pieces change only the very last, "a▁".
    words = [f"{stem}{k}{mark}" for k in range(50) for stem, mark in (("größe", "!?"), ("word", ".\nnext"))]
    [keys] = both.keys_of([" ".join(words)])
    assert both.codes.tokenizer.uses < 10
    assert keys == [key for word in words for key in alone.keys_of([word])[0]]
    assert both.keys_of([" ".join([*words, "new", "a▁"]), "new"]) == [[], alone.keys_of(["new"])[0]]
