"""Exact token counts and ids under public BPE vocabularies.

Most text repeats the same words, so their ids are remembered: a BPE
vocabulary splits text into parts before it merges, and no part has a visible
character followed by white space. Where such a pair lies, text can be cut
without changing a single token. Huge documents are encoded in overlapping
chunks instead, spliced inside the overlap, so that no encoding of a whole one
is held in memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from venturelens.llm import jobs

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
HUGE_CHARS = 32_768
OVERLAP_CHARS = 256
BATCH_CHARS = 1 << 19
ENCODED_AT_ONCE = 2000
REMEMBERED = 800_000
LONGEST_REMEMBERED = 64

#: A white-space character after a visible one: no token spans this place.
_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
_UNITS = re.compile(r"(?<=\S)(?= )")
_SPACE_RUN = re.compile(r"\s ")


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, which tasks get from the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # the tasks already use all cores
    return Tokenizer.from_str(vocabulary)


class _Memory(dict):
    """Encodings of short strings; forgets them all when full, so its size is bounded."""

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], int | bytes]) -> None:
        super().__init__()
        self.tokenizer, self.value = tokenizer, value
        self.long: list[str] = []

    def learn(self, units: set[str], most: int = REMEMBERED) -> None:
        if len(self) > most:
            self.clear()
        new = [unit for unit in units if unit not in self]
        for at in range(0, len(new), ENCODED_AT_ONCE):      # an encoding takes far more memory than its ids
            some = new[at:at + ENCODED_AT_ONCE]
            for unit, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self[unit] = self.value(found.ids)
        self.long += [unit for unit in new if len(unit) > LONGEST_REMEMBERED]

    def forget_long(self) -> None:
        for unit in self.long:
            self.pop(unit, None)
        self.long.clear()


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(2)
def _memory(vocabulary: str, value: Callable[[list[int]], int | bytes]) -> _Memory:
    return _Memory(_tokenizer(vocabulary), value)


def forget() -> None:
    """Drop this worker's tokenizers and remembered words."""
    _memory.cache_clear()
    _tokenizer.cache_clear()


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Runs of texts of about BATCH_CHARS characters; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _parts(word: str, folds: bool) -> tuple[str, str]:
    """A word and the full stop or comma behind its last letter, which never share a token.

    Words that differ in case only count as one where the vocabulary `folds` case.
    """
    cut = len(word) - (word[-1:] in (".", ",") and word[-2:-1].isalpha())
    stem = word[:cut]
    return stem.lower() if folds and stem.isascii() and "<" not in stem else stem, word[cut:]


def word_ids(vocabulary: str, texts: Iterable[str | None], remembered: int = REMEMBERED) -> Iterator[bytes]:
    """Ids of each text as little-endian 32-bit numbers, for vocabularies that drop white space."""
    memory = _memory(vocabulary, _packed)
    memory.learn({"A", "a"})
    folds = memory["A"] == memory["a"]
    for group in _groups(texts):
        split = [text.replace("\n", " ").split(" ") for text in group]
        seen = set().union(*split)
        parts = {word: _parts(word, folds) for word in seen if word not in memory}
        plain = {part for pair in parts.values() for part in pair}
        memory.learn(seen | plain if len(memory) > remembered else plain, remembered)
        for word, (stem, mark) in parts.items():
            memory[word] = memory[stem] + memory[mark]
        memory.long += [word for word in parts if len(word) > LONGEST_REMEMBERED]
        for words in split:
            yield b"".join(map(memory.__getitem__, words))
        memory.forget_long()


def _units(text: str) -> list[str]:
    """Cut before each run of white space that starts with a space."""
    if "\0" in text or _SPACE_RUN.search(text):
        return _UNITS.split(text)
    return text.replace(" ", "\0 ").split("\0")


def count_tokens(vocabulary: str, texts: Iterable[str | None], huge: int = HUGE_CHARS) -> Iterator[int]:
    """Number of tokens of each text, for byte-level vocabularies that keep white space."""
    tokenizer, memory = _tokenizer(vocabulary), _memory(vocabulary, len)
    for group in _groups(texts):
        split = [None if len(text) > huge else _units(text) for text in group]
        seen = set().union(*(units for units in split if units is not None))
        memory.learn(seen)
        for text, units in zip(group, split):
            if units is None:
                yield sum(map(len, encode_overlapping(tokenizer, text, huge)))
            else:
                yield sum(map(memory.__getitem__, units))
        memory.forget_long()


def encode_overlapping(tokenizer: Tokenizer, text: str, chunk: int = HUGE_CHARS,
                       overlap: int = OVERLAP_CHARS) -> Iterator[list[int]]:
    """The ids of a long text in successive lists, equal to encoding it whole.

    Neighbouring chunks overlap. Both have a token boundary wherever a visible
    character is followed by white space, whatever lies further left or right,
    so the left chunk's tokens are used up to such a place in the overlap and
    the right chunk's from there on. An overlap without one is doubled; when it
    has grown over the whole chunk, the chunk itself grows.
    """
    start = done = 0                     # tokens before `done` are out already
    end = chunk
    while True:
        found = tokenizer.encode(text[start:end], add_special_tokens=False)
        first = np.array([at for at, _ in found.offsets], np.int64) + start
        skip = int(np.searchsorted(first, done))
        if end >= len(text):
            yield found.ids[skip:]
            return
        shared, cut = overlap, None
        while cut is None and shared < end - done:
            cut = _BOUNDARY.search(text, max(done + 1, end - shared), end)
            shared *= 2
        if cut is None:
            end += chunk
            continue
        yield found.ids[skip:int(np.searchsorted(first, cut.start()))]
        done = cut.start()
        start, end = max(0, done - overlap), done + chunk


def measure(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS,
            id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens, over_limit.

    `tokenizer` is the path of a byte-level BPE vocabulary in the tokenizers
    library's format. No begin, end or padding tokens are added; strings of
    special tokens inside a text count as one token each. Null counts as empty,
    with 0 tokens. Repeated rows and rows without an id are counted alike.
    """
    vocabulary = read_vocabulary(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.fromiter(count_tokens(vocabulary, strings(batch.column(1))), np.int64)
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size.cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                [id_column, "n_bytes", "n_tokens", "over_limit"])

    jobs.prepare(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column], docs["text"]).mapInArrow(
        count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def strings(column: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in column)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all landed documents with the vocabulary in TOKENIZER_DIR."""
    return measure(jobs.documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
