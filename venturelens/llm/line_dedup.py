"""Drop lines that repeat an earlier line, word for word or with one word changed.

Two lines are one edit apart if they become equal by leaving out at most one
word of each at the same place. In a line of few words, as in scripts without
spaces, a character takes the place of a word. Each line's variants with one of
them left out are hashed, and lines meet at equal variants. To keep the number of variants low,
only lines whose first or last half also occurs in another line get any: one
edit leaves one half of a line as it was, so no pair is lost. Variants of a
place form a group of mutual neighbours, which needs only its earliest line,
never its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from venturelens.llm import jobs, text

#: Lines of fewer words are compared by characters, if they have enough of them.
MIN_WORDS, MIN_CHARACTERS = 5, 20
WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
#: How a variant was made: from lines of equal length, a whole line, or a line one word longer.
CHANGED, WHOLE, LONGER = range(3)


_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class _Lines:
    """The lines with a word in a slice of documents.

    `first` and `last` bound each line's parts, its words or else its characters;
    `editable` tells whether it has enough of them to look for lines one edit apart.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        bytes_ = text.byte_sums(data, lower=True)
        found = text.words(data, offsets, lower=True, sums=bytes_)
        start, end, doc = text.lines(data, offsets)
        number = np.arange(len(doc)) - np.searchsorted(doc, doc)
        first, last = np.searchsorted(found.start, start), np.searchsorted(found.start, end)
        letters = np.append(0, np.cumsum(_LETTER[data]))
        some = (last - first >= MIN_WORDS) | (letters[end] > letters[start])
        self.doc, self.number = doc[some], number[some]
        start, end, first, last = start[some], end[some], first[some], last[some]
        self.key = text.span(text.running(found.key), first, last)
        short = last - first < MIN_WORDS
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, start[short], 1)
        np.add.at(edge, end[short], -1)
        head = np.flatnonzero((data & 0xC0) != 0x80)
        tail = np.append(head[1:], len(data))
        wanted = (np.cumsum(edge)[head] > 0) & ~text.is_space(data[head])
        head, tail = head[wanted], tail[wanted]
        # Characters stand behind all words, so that one row of sums serves both.
        self.sums = text.running(np.concatenate([found.key, text.span(bytes_, head, tail)]))
        self.first = np.where(short, len(found.key) + np.searchsorted(head, start), first)
        self.last = np.where(short, len(found.key) + np.searchsorted(head, end), last)
        self.editable = ~short | (self.last - self.first >= MIN_CHARACTERS)

    def halves(self) -> list[np.ndarray]:
        """Four keys a line: its first and its last half, as a line of n parts and as one of n + 1."""
        out = []
        for extra in (0, 1):
            size = self.last - self.first - extra
            middle = size // 2
            tag = (size * 2).astype(np.uint64)
            out.append(text.mix(text.span(self.sums, self.first, self.first + middle) + tag))
            out.append(text.mix(text.span(self.sums, self.last - (size - middle), self.last) + tag + np.uint64(1)))
        return out

    def variants(self, line: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Variants of (line, shared half) rows: row, kind, key. Parts are left out of the other half only."""
        first, last = self.first[line], self.last[line]
        extra, tail = side // 2, side % 2
        size = last - first - extra
        middle = size // 2
        low = np.where(tail == 1, 0, middle)
        high = np.where(tail == 1, middle, size) + extra
        count = high - low
        row = np.repeat(np.arange(len(line)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[row]
        key = text.without(self.sums, first[row], last[row], first[row] + place)
        longer = extra[row] == 1
        # A changed part leaves its place open, so lines with different open places differ.
        key = np.where(longer, key, text.mix(key + (place + 1).astype(np.uint64)))
        whole = np.flatnonzero(extra == 0)
        return (np.concatenate([row, whole]), np.concatenate([np.where(longer, LONGER, CHANGED), np.full(len(whole), WHOLE)]),
                np.concatenate([key, text.span(self.sums, first[whole], last[whole])]))


def _scan(docs: DataFrame) -> DataFrame:
    """(id, line, line_key, halves) of every line with a word; lines too short for edits have no halves."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text.slices(batch.column(1)):
                own = _Lines(data, offsets)
                halves = np.stack(own.halves(), axis=1)[own.editable]
                edge = np.append(0, np.cumsum(own.editable * 4)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + own.doc)), pa.array(own.number, pa.int32()),
                     pa.array(own.key.view(np.int64)),
                     pa.ListArray.from_arrays(edge, halves.reshape(-1).view(np.int64))],
                    ["id", "line", "line_key", "halves"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"id {kind}, line int, line_key long, halves array<long>")


def _pick(docs: DataFrame) -> DataFrame:
    """(line_key, id, line, sides, text) of the wanted lines of each document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            doc = pa.array(np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy()))
            line, key, sides = wanted.flatten().flatten()
            numbers, picked = iter(line.to_pylist()), []
            for text_, size in zip(batch.column(1), wanted.value_lengths().to_pylist()):
                own = text_.as_py().split("\n")
                picked += [own[next(numbers)] for _ in range(size)]
            yield pa.RecordBatch.from_arrays([key, batch.column(0).take(doc), line, sides, pa.array(picked, pa.string())],
                                             ["line_key", "id", "line", "sides", "text"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"line_key long, id {kind}, line int, sides array<int>, text string")


def _variants(lines: DataFrame) -> DataFrame:
    """(variant, kind, id, line, line_key) for the shared halves of each line."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text.slices(batch.column(4)):
                own = _Lines(data, offsets)
                sides = batch.column(3).slice(first, last - first)
                line = np.repeat(np.arange(last - first), sides.value_lengths().to_numpy())
                row, kind, key = own.variants(line, sides.flatten().to_numpy())
                source = pa.array(first + line[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(kind, pa.int32()),
                     *(batch.column(i).take(source) for i in (1, 2, 0))],
                    ["variant", "kind", "id", "line", "line_key"])

    kind = lines.schema["id"].dataType.simpleString()
    return lines.select("line_key", "id", "line", "sides", "text").mapInArrow(
        rows, f"variant long, kind int, id {kind}, line int, line_key long")


def parts(line: str) -> list[str]:
    """The line's words, or its characters other than white space if it has few words."""
    words = re.findall(WORD, line.translate(LOWER))
    return words if len(words) >= MIN_WORDS else list("".join(words))


def one_edit_apart(left: list[str], right: list[str]) -> bool:
    """Whether two lists differ by at most one item changed, added or left out."""
    if abs(len(left) - len(right)) > 1:
        return False
    same = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    left, right = left[same:], right[same:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


@F.pandas_udf(BooleanType())
def _near(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([one_edit_apart(parts(a), parts(b)) for a, b in zip(left, right)], dtype=bool)


def near_lines(docs: DataFrame, firsts: DataFrame, halves: DataFrame) -> DataFrame:
    """Keys of lines with an earlier line one edit apart.

    `firsts` has the first place of each line key; `halves` its four half keys.
    """
    sides = halves.select("line_key", F.posexplode("halves").alias("side", "half"))
    shared = (sides.groupBy("half").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"))
              .where("low < high").select("half"))
    wanted = (sides.join(shared, "half").groupBy("line_key").agg(F.collect_set("side").alias("sides"))
              .join(firsts, "line_key")
              .groupBy("id").agg(F.collect_list(F.struct("line", "line_key", "sides")).alias("wanted")))
    lines = jobs.keep(_pick(docs.join(wanted, "id").select("id", "text", "wanted")), "lines")
    place = F.struct("id", "line", "line_key")
    variants = jobs.keep(_variants(lines), "variants")
    groups = variants.groupBy("variant").agg(
        *(F.min(F.when(F.col("kind") == kind, place)).alias(name)
          for name, kind in (("changed", CHANGED), ("whole", WHOLE), ("longer", LONGER))), F.count("*").alias("size"))
    earliest = (F.when(F.col("kind") == CHANGED, F.col("changed"))
                .when(F.col("kind") == WHOLE, F.col("longer")).otherwise(F.col("whole")))
    pairs = (variants.join(groups.where("size > 1"), "variant").withColumn("earlier", earliest)
             .where(F.col("earlier") < place)
             .select("line_key", F.col("earlier.line_key").alias("earlier_key")).distinct())
    texts = lines.select("line_key", "text")
    return (pairs.join(texts, "line_key")
            .join(texts.select(F.col("line_key").alias("earlier_key"), F.col("text").alias("earlier")), "earlier_key")
            .where(_near("text", "earlier")).select("line_key").distinct())


def _place(docs: DataFrame, id_column: str) -> Column:
    return F.struct(docs[id_column].alias("id"), F.xxhash64(docs["text"]).alias("text"))


def find_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, dropped) for documents that lose lines: id and text hash, and the numbers of those lines, from 0.

    A line is dropped if an earlier one, by id and then by place, has the same
    words or is one edit apart: one word changed, added or left out, or in lines of
    fewer than five words one character. Such lines need 20 characters for that, as
    shorter ones are alike by chance. Case (A to Z) and white space do not count.
    Lines of fewer than five words without a letter or digit, such as rules and
    brackets, always stay. So do the lines of documents without an id, which have
    no place in the order. Different texts under one id are documents of their
    own, ordered by their hashes; rows that repeat an id and a text count as one.
    """
    jobs.prepare(docs.sparkSession)
    docs = docs.where(docs[id_column].isNotNull()).select(_place(docs, id_column).alias("id"), docs["text"])
    lines = jobs.keep(_scan(docs), "line-keys")
    firsts = jobs.keep(
        lines.groupBy("line_key").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("rows"))
        .select("line_key", "first.*", "rows"), "first-lines")
    first = firsts.select("line_key", "id", "line")
    halves = lines.join(first, ["line_key", "id", "line"]).select("line_key", "halves").dropDuplicates(["line_key"])
    near = near_lines(docs, first, halves).withColumn("near", F.lit(True))
    fates = (firsts.join(near, "line_key", "left").where("near or rows > 1")
             .select("line_key", F.when(F.isnull("near"), F.struct("id", "line")).alias("stays")))
    return (lines.select("line_key", "id", "line").join(fates, "line_key")
            .where(~F.struct("id", "line").eqNullSafe(F.col("stays")))
            .groupBy("id").agg(F.collect_set("line").alias("dropped")))


@F.pandas_udf(StringType())
def _strip(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def left(text_: str | None, numbers: np.ndarray | None) -> str | None:
        if numbers is None:
            return text_
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text_.split("\n")) if i not in gone)

    return pd.Series([left(*row) for row in zip(texts, dropped)], dtype=object)


def drop_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents without their repeated lines, and `n_dropped`, the number of lines each lost.

    See `find_repeats` for what counts as a repeat. Null texts stay null; other
    columns stay as they are, but for one named n_dropped, which is replaced.
    """
    repeats = find_repeats(docs, id_column).select(F.col("id").alias("_id"), F.col("dropped").alias("_dropped"))
    joined = docs.drop("n_dropped").join(repeats, _place(docs, id_column) == repeats["_id"], "left")
    return joined.withColumns({"text": _strip("text", "_dropped"),
                               "n_dropped": F.coalesce(F.array_size("_dropped"), F.lit(0))}).drop("_id", "_dropped")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from all landed documents."""
    return drop_repeats(jobs.documents(spark, data_dir)).select("doc_id", "text", "n_dropped")
