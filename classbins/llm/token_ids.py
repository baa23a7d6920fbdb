"""Token ids of text columns, by a tokenizer file of the ``tokenizers`` library.

Byte-level tokenizers never join characters across the start of a word, so each distinct word is
encoded once per Python worker and its ids are kept in a dictionary of bounded size.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

BATCH_BYTES = 1 << 20
KEPT_WORDS = 1_000_000
LONGEST_KEPT = 40
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_WORD = re.compile(rf" ?[{_LATIN}]+(?![^\x00-@\[-`{{-\x7f])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def _loaded(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # the names of special tokens in a text are ordinary text
    return tokenizer


@cache
def _splits_at_words(path: str) -> bool:
    """Whether the tokenizer encodes every word, with the space before it, on its own."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    first = settings["pre_tokenizer"] or {}
    return settings["normalizer"] is None and first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first["add_prefix_space"]


@cache
def _kept(path: str) -> dict[str, bytes]:
    return {}


def _ids(words: list[str], tokenizer: Tokenizer) -> Iterator[bytes]:
    for found in tokenizer.encode_batch_fast(words, add_special_tokens=False):
        yield np.array(found.ids, "<u4").tobytes()


def _batch_ids(texts: list[str], path: str) -> Iterator[bytes]:
    tokenizer = _loaded(path)
    if not _splits_at_words(path):
        yield from _ids(texts, tokenizer)
        return
    kept = _kept(path)
    if len(kept) > KEPT_WORDS:
        kept.clear()
    split = [_WORD.findall(text) for text in texts]
    new = list(set().union(*split).difference(kept))
    kept.update(zip(new, _ids(new, tokenizer), strict=True))
    for words in split:
        yield b"".join(map(kept.__getitem__, words))
    for word in new:
        if len(word) > LONGEST_KEPT:
            del kept[word]


def encoded(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text followed by ``end_id``, as little-endian 32-bit numbers; NULL counts as empty."""
    batch, size, end = [], 0, np.array([end_id], "<u4").tobytes()
    for text in texts:
        batch.append(text.as_py() or "")
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield from (np.frombuffer(ids + end, "<u4") for ids in _batch_ids(batch, path))
            batch, size = [], 0
    yield from (np.frombuffer(ids + end, "<u4") for ids in _batch_ids(batch, path))
