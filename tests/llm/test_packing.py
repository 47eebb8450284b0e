import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from boreline.llm.cutting_stock import plan_patterns
from boreline.llm.packing import pack_documents
from boreline.llm.token_files import BYTE_TOKENIZER
from boreline.llm.token_pieces import tokenizer_path


def test_every_id_lies_in_one_piece_and_sequences_are_full(table):
    rng, path = random.Random(8), tokenizer_path(BYTE_TOKENIZER)
    texts = [None, "", "one", "long " * 3000, "x " * 63] + [" ".join(["word"] * int(rng.lognormvariate(3.5, 1))) for _ in range(900)]
    rows = [(k, t, None) for k, t in enumerate(texts)] + [(1000 + k, "twenty words " * 10, None) for k in range(300)]
    found = pack_documents(table(rows).repartition(5), path, capacity=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, _ in rows:
        pieces = sorted(documents[doc_id], key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    total = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 64
        total += sum(r.length for r in pieces)
    assert sorted(sequences) == list(range(len(sequences))) and len(sequences) <= 1.02 * total / 64 + 1
    whole = sum(len(p) == 1 for p in documents.values() if p[0].doc_tokens <= 64)
    assert whole >= 0.8 * sum(p[0].doc_tokens <= 64 for p in documents.values())


def test_nothing_to_pack_and_equal_rows(table):
    path = tokenizer_path(BYTE_TOKENIZER)
    assert pack_documents(table([]), path).count() == 0
    same = pack_documents(table([(None, "same text", None)] * 40), path, capacity=8).collect()
    assert sum(r.length for r in same) == 40 * 3 and len({(r.sequence_id, r.offset) for r in same}) == len(same)


def test_plans_use_no_more_documents_than_there_are():
    rng = np.random.default_rng(1)
    for capacity in (10, 50, 128):
        demand = dict(zip(range(1, capacity), rng.integers(0, 40, capacity - 1).tolist()))
        used = defaultdict(int)
        padding = 0
        for times, pattern in plan_patterns(demand, capacity, capacity / 100):
            size = sum(r * n for r, n in pattern.items())
            assert times > 0 and size <= capacity
            padding += times * (capacity - size)
            for r, n in pattern.items():
                used[r] += times * n
        assert all(used[r] <= demand[r] for r in used) and sum(used.values()) >= 0.7 * sum(demand.values())
        assert padding <= 0.02 * sum(r * n for r, n in demand.items())
    assert plan_patterns({}, 8, 1.0) == [] and plan_patterns({8: 3}, 8, 1.0) == [(3, {8: 1})]
