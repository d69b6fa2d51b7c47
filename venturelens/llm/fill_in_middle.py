"""Rearrange texts for fill-in-the-middle training.

A text is cut at two places and its middle moved to the end, so that a model
learns to fill a gap from both sides. Cuts fall between units: code points, or
whatever a regular expression describes, such as words. One match of the
repeated unit retains the end of every repetition, which gives the number of
units and both places at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs

CODE_POINT = r"(?s:.)"
#: Marks before the prefix, the suffix and the middle.
MARKS = PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Units whose ends one match keeps in memory, about 70 bytes each.
MATCH_UNITS = 1 << 20


def unit_ends(unit: str = CODE_POINT, match_units: int = MATCH_UNITS) -> Callable[[str], list[int] | None]:
    """A function that returns where each unit of a text ends, or None if units don't make up the whole text.

    Texts of up to `match_units` characters take one full match. For longer ones
    a match stops after so many units, and the next one starts where it ended.
    """
    whole, part = regex.compile(f"({unit})*"), regex.compile(f"({unit}){{1,{match_units}}}+")

    def ends(text: str) -> list[int] | None:
        if len(text) <= match_units:
            match = whole.fullmatch(text)
            return match and match.ends(1)
        found: list[int] = []
        while not found or found[-1] < len(text):
            match = part.match(text, found[-1] if found else 0)
            if not match or match.end() == match.start():
                return None
            found += match.ends(1)
        return found

    return ends


def rearrange(docs: DataFrame, id_column: str = "doc_id", unit: str = CODE_POINT, seed: int = 1,
              plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: id, n, form, prefix_chars, middle_chars, output.

    `form` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or
    "plain" for a text left as it is: the stated percentage of documents, empty
    texts, texts that hold a mark, and texts that aren't made of whole units. n
    counts the text's units and is null for the last kind. Cuts and form depend
    on the seed and the id only, so rows that repeat an id are cut by the same
    numbers and a rerun gives the same output. Null texts count as empty, null ids as "".
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends_of = unit_ends(unit)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py() or ""
                digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
                first, second, shape, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
                ends = ends_of(text)
                n = None if ends is None else len(ends)
                if not n or shape % 100 >= 100 - plain_percent or any(mark in text for mark in MARKS):
                    rows.append((n, "plain", None, None, text))
                    continue
                low, high = (ends[at - 1] if at else 0 for at in sorted((first % (n + 1), second % (n + 1))))
                prefix, middle, suffix = text[:low], text[low:high], text[high:]
                if order % 100 < suffix_first_percent:
                    rows.append((n, "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"))
                else:
                    rows.append((n, "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"))
            columns = zip(*rows) if rows else [()] * 5
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, kind) for values, kind in zip(columns, kinds))],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    jobs.prepare(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column].alias("id"), docs[id_column].cast("string").alias("seeded"), docs["text"]).mapInArrow(
        cut, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    ).withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of `rearrange`."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\\z", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all landed documents by code points; digests of the output and of the text rebuilt from it."""
    return rearrange(jobs.documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
