import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from boreline.llm.direct_codes import IdFile, encode_ids
from boreline.llm.token_counts import WORD_TOKENIZER, token_counts
from boreline.llm.token_files import BYTE_TOKENIZER, tokenize_documents, write_token_files
from boreline.llm.token_pieces import PieceCodes, PieceLengths, read_tokenizer, tokenizer_path

TEXTS = [None, "", " ", "Hello, World!! it's 42.", "a  b \n c\t", "x\x1cy \x1d", "<|endoftext|> in <|ENDOFTEXT|>text", "Éá ﬁ İstanbul ΣΑΣ.",
         "word... (end).", " lead and trail ", "日本語 text here　now", "Don't, we'll; o'clock", "long " * 5000, "same", "same"]


def test_counts_equal_the_tokenizer(table):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    rows = token_counts(table([(k, t, None) for k, t in enumerate(TEXTS)]), tokenizer_path(WORD_TOKENIZER)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows}
    for k, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert got[k] == (len((text or "").encode()), n, n > 2048), text


def test_pieces_add_up_to_the_whole_text():
    rng, letters = random.Random(11), [*"abcXYZ  \n\n\t.,;:!?'019éñİıßŁ中文́̇  \x1c<>|$", "<|endoftext|>", "'s", " the", "\r\n", "ing", ". ", "word"]
    for name, kind in ((WORD_TOKENIZER, PieceLengths), (BYTE_TOKENIZER, PieceCodes)):
        text, _ = read_tokenizer(tokenizer_path(name))
        tokenizer, pieces = Tokenizer.from_str(text), kind(text, *([{}] if kind is PieceLengths else []))
        for sample in ("Kİ?! TATİLİ...", *("".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(8000))):
            ids = tokenizer.encode(sample, add_special_tokens=False).ids
            got = pieces.of_text(sample)
            assert (got == len(ids)) if kind is PieceLengths else (np.frombuffer(got, "<u4").tolist() == ids), sample


def test_token_files_give_back_every_id(table):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    rows = tokenize_documents(table([(k * 7 % 15, t, None) for k, t in enumerate(TEXTS)])).collect()
    got, start = {r.doc_id: r for r in rows}, 0
    for doc_id, text in sorted((k * 7 % 15, t) for k, t in enumerate(TEXTS)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids)), text
        assert got[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_small_files_keep_the_order(table, scratch):
    docs = table([(k, "some words here", None) for k in range(20)])
    listed = write_token_files(docs, tokenizer_path(BYTE_TOKENIZER), scratch + "/out", file_tokens=7).orderBy("base").collect()
    assert len(listed) >= 7 and [i for r in listed for i in r.ids] == list(range(20))
    assert [r.base for r in listed] == list(np.cumsum([0] + [r.n_tokens for r in listed])[:-1])


def test_no_documents(table):
    assert tokenize_documents(table([])).count() == 0
    assert token_counts(table([]), tokenizer_path(WORD_TOKENIZER)).count() == 0


def test_any_id_can_be_read_alone():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 70_000, 2**32 - 1], 3000)
    stored = IdFile(pa.BufferReader(encode_ids(ids)))
    assert len(stored) == 3000 and (stored.read(0, 3000) == ids).all() and (stored.read(511, 1030) == ids[511:1030]).all()
    assert all(stored[k] == ids[k] for k in (0, 1, 511, 512, 513, 1024, 2999))
    assert len(IdFile(pa.BufferReader(encode_ids(np.zeros(0, np.uint32)))).read(0, 0)) == 0
