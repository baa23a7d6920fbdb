"""Packing and token files: every token is there once, in its place."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from classbins.jobs.common import output_path
from classbins.llm import token_ids
from classbins.llm.packing import completed, pack
from classbins.llm.token_files import read_token_places, write_token_files
from classbins.llm.token_ids import default_tokenizer, encoded
from tests.llm.rows import documents, random_docs


def ids_of(text, end):
    ids = Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_kept_words_equal_plain_encoding(file, monkeypatch):
    monkeypatch.setattr(token_ids, "KEPT_WORDS", 50)
    path = os.path.join(os.path.dirname(default_tokenizer()), file)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(0)
    parts = [*"ab'sdtl12.,  \n\t\r\x1c\x0b\x85\xa0\u2003\u3000\u200b\ufeffñÖ×ɏ½é漢٣<|>", "'ll", " 's", "<|endoftext|>", "word", "long" * 20]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(3000)]
    for at in range(0, len(texts), 100):
        for text, ids in zip(texts[at : at + 100], encoded(pa.array(texts[at : at + 100]), path, 7), strict=True):
            assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 7]


def test_packed_pieces_cover_every_document_without_overlap(spark):
    rows = random_docs(5, 60)
    packed = pack(documents(spark, rows)).collect()
    places, pieces = {}, {}
    for r in packed:
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in rows:
        ids, at = ids_of(text, 0), 0
        for i, r in enumerate(sorted(pieces[doc], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (i, at, zlib.crc32(ids[at : at + r.length]))
            assert i == 0 or r.length == 2048
            at += r.length
        assert at == len(ids)
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048


def test_bin_completion_finds_the_fewest_sequences():
    assert sum(n for _, n in completed(np.array([6, 5, 5, 4, 4, 3, 3]), 10)) == 3
    assert sum(n for _, n in completed(np.array([7, 7, 6, 4, 3, 3]), 10)) == 3
    # the largest fit first needs three sequences here
    assert sum(n for _, n in completed(np.array([5, 4, 4, 3, 2, 2]), 10)) == 2
    rng = np.random.default_rng(0)
    for _ in range(20):
        lengths = rng.integers(1, 2049, 500)
        plan = completed(lengths, 2048)
        assert sorted(x for way, n in plan for x in way * n) == sorted(lengths.tolist())
        assert all(sum(way) <= 2048 for way, _ in plan)


def test_token_files_read_back_in_order(spark):
    rows = [*random_docs(6, 50), (None, "no id")]
    path = output_path(spark, "tokens-test")
    write_token_files(documents(spark, rows), path)
    got = sorted(map(tuple, read_token_places(spark, path).collect()), key=lambda r: r[1])
    start, expected = 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = ids_of(text, 2)
        expected.append((doc, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == expected
    assert pack(documents(spark, [])).count() == 0
