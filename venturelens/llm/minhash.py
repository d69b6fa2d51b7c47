"""Near-duplicate documents by weighted MinHash over word shingles (DartMinHash).

Each shingle owns a region as wide as its weight and unbounded in rank. Hashed
darts land in it at unit density, and each of the signature's coordinates keeps
its earliest dart. Documents that share much weight share most earliest darts,
so the share of equal coordinates estimates their weighted Jaccard similarity,
at a cost that hardly depends on the signature's length. The estimate picks the
pairs whose shingles are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs, text
from venturelens.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 28, 6
COORDINATES = BANDS * ROWS
NONE = np.uint64((1 << 64) - 1)
#: Texts on each side of a block whose pairs one task compares.
BLOCK = 1000
#: How the number of partners tried for a text grows from one step to the next.
MORE_PARTNERS = 8


def _uniform(key: np.ndarray) -> np.ndarray:
    return ((key >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _darts(key: np.ndarray, weight: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts in the elements' regions of rank up to `reach`: (element, dart key, rank).

    The region is cut into strips of weight 0 to 1, 1 to 2, 2 to 4 and so on,
    whose darts do not depend on the weight; those beyond it are dropped.
    """
    out = []
    top = int(np.ceil(np.log2(weight.max(initial=1)))) if len(weight) else 0
    for strip in range(top + 1):
        low, width = (0, 1) if not strip else (1 << strip - 1, 1 << strip - 1)
        at = np.flatnonzero(weight > low)
        rank, turn = np.zeros(len(at)), 0
        while len(at):
            # Few elements left: take many darts of each at once, with the same results.
            turns = np.arange(turn, turn + max(1, min(512, 50_000 // len(at))), dtype=np.uint64)
            dart = text.mix(key[at, None] + (turns * np.uint64(64) + np.uint64(strip + 1)) * np.uint64(text.BASE))
            ranks = -np.log(_uniform(dart)) / width
            ranks[:, 0] += rank
            ranks = np.cumsum(ranks, axis=1)
            which, column = np.nonzero(ranks <= reach[at, None])
            owner, landed, when = at[which], dart[which, column], ranks[which, column]
            inside = low + width * _uniform(text.mix(landed)) < weight[owner]
            out.append((owner[inside], landed[inside], when[inside]))
            live = ranks[:, -1] <= reach[at]
            at, rank, turn = at[live], ranks[live, -1], turn + len(turns)
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
    return tuple(np.concatenate(part) for part in zip(*out))


def signatures(key: np.ndarray, doc: np.ndarray, docs: int, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of 32-bit coordinates for each document with elements, zeros for others.

    `key` holds the elements of all documents, repeats included; an element's
    weight is its number of repeats in the document.
    """
    own = text.mix(key + doc.astype(np.uint64) * np.uint64(text.BASE))    # an element of one document
    order = np.argsort(own)
    key, doc, own = key[order], doc[order], own[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(key) else order
    weight = np.diff(np.append(first, len(key))).astype(np.float64)
    key, doc = key[first], doc[first]
    total = np.bincount(doc, weight, docs)
    out = np.zeros((docs, coordinates), np.uint32)
    reach = coordinates * (np.log(coordinates) + 2) / np.maximum(total, 1)
    while len(doc):
        at, dart, rank = _darts(key, weight, reach[doc])
        coordinate = text.mix(dart ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(coordinates)
        # Bits of positive floats sort like the floats, so the least value has the earliest dart.
        value = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
        earliest = np.full(docs * coordinates, NONE)
        np.minimum.at(earliest, doc[at] * coordinates + coordinate.astype(np.int64), value)
        earliest = earliest.reshape(docs, coordinates)
        filled = (earliest != NONE).all(axis=1)
        out[filled] = earliest[filled].astype(np.uint32)
        short = ~filled[doc]                # a coordinate without a dart: look at later ranks too
        key, doc, weight = key[short], doc[short], weight[short]
        reach = reach * 2
    return out


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Keys and document numbers of all runs of `size` words; a shorter text is one shingle."""
    found = text.words(data, offsets, lower=True)
    key, at = text.windows(found.key, found.doc, size)
    count = np.bincount(found.doc, minlength=len(offsets) - 1)
    end = np.cumsum(count)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = text.span(text.running(found.key), (end - count)[short], end[short])
    return np.concatenate([key, whole]), np.concatenate([found.doc[at], short])


def sign(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, text_hash, text_key, signature, bands) of every document that has words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text.slices(batch.column(1)):
                key, doc = shingles(data, offsets)
                rows = np.unique(doc)
                own = signatures(key, doc, last - first)[rows]
                sums = text.running(own.reshape(-1).astype(np.uint64))
                edge = np.arange(0, own.size, ROWS)
                bands = text.mix(text.span(sums, edge, edge + ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(own)))
                edge = np.arange(0, own.size, COORDINATES)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, last - first).take(pa.array(rows)) for i in (0, 2)),
                     pa.array(text.span(sums, edge, edge + COORDINATES).view(np.int64)),
                     pa.array([row.tobytes() for row in own], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64))],
                    ["id", "text_hash", "text_key", "signature", "bands"])

    jobs.prepare(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column], docs["text"], F.xxhash64(docs["text"])).mapInArrow(
        compute, f"id {kind}, text_hash long, text_key long, signature binary, bands array<long>")


def _alike(pairs: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """Those of the pairs (a, b) of which at least `least` of the two signatures' coordinates are equal."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, COORDINATES)
                           for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))

    one = signed.select(F.col("text_key").alias("a"), F.col("signature").alias("left"))
    two = signed.select(F.col("text_key").alias("b"), F.col("signature").alias("right"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _elements(column: pa.Array) -> list[np.ndarray]:
    """Each text's shingle keys, with a repeat's number mixed in, so that all differ."""
    out = []
    for first, last, data, offsets in text.slices(column):
        key, doc = shingles(data, offsets)
        order = np.lexsort((key, doc))
        key, doc = key[order], doc[order]
        new = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))[:len(key)]
        repeat = np.arange(len(key)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        key = text.mix(key + repeat.astype(np.uint64) * np.uint64(text.BASE))
        out += np.split(key, np.searchsorted(doc, np.arange(1, last - first)))
    return out


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts' shingles have at least this weighted Jaccard similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.concatenate([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            _, first, number = np.unique(keys, return_index=True, return_inverse=True)
            own = _elements(pa.concat_arrays([batch.column(i).cast(pa.large_string()) for i in (2, 3)]).take(pa.array(first)))
            alike = []
            for a, b in number.reshape(2, -1).T:
                shared = len(np.intersect1d(own[a], own[b], assume_unique=True))
                alike.append(shared >= similarity * (len(own[a]) + len(own[b]) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    texts = jobs.keep(texts.join(wanted, "text_key").dropDuplicates(["text_key"]), "compared-texts")
    one = texts.select(F.col("text_key").alias("a"), F.col("text").alias("left"))
    two = texts.select(F.col("text_key").alias("b"), F.col("text").alias("right"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _pairs(rows: DataFrame, other: str) -> DataFrame:
    """The distinct pairs (a, b), larger key first, of `text_key` and the column `other`."""
    return (rows.where(F.col("text_key") != F.col(other))
            .select(F.greatest("text_key", other).alias("a"), F.least("text_key", other).alias("b")).distinct())


def _unsettled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The texts of all buckets that hold more than one class: band, text_key, class, size, main, other.

    `size` counts the bucket's texts. `main` and `other` are its largest and its
    smallest class: size, class and hub, the text with most links.
    """
    groups = connected_components(links).select(F.col("node").alias("text_key"), "component")
    degree = links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key").agg(F.count("*").alias("degree"))
    known = jobs.keep(rows.join(groups, "text_key", "left").join(degree, "text_key", "left").select(
        "band", "text_key", F.coalesce("component", "text_key").alias("class"), F.coalesce("degree", F.lit(0)).alias("degree")),
        "classes")
    classes = (known.groupBy("band", "class").agg(F.count("*").alias("size"), F.max(F.struct("degree", "text_key")).alias("top"))
               .select("band", "size", F.struct("size", "class", F.col("top.text_key").alias("hub")).alias("part")))
    buckets = classes.groupBy("band").agg(F.sum("size").alias("size"), F.max("part").alias("main"), F.min("part").alias("other"))
    return jobs.keep(known.drop("degree").join(buckets.where("main.class != other.class"), "band"), "unsettled")


def _across(unsettled: DataFrame, signed: DataFrame, least: float, tried: DataFrame | None, most: int) -> DataFrame:
    """Pairs (a, b) of a bucket's texts that are of different classes and have alike signatures.

    Each text outside its bucket's main class gets its `most` most alike partners,
    but for pairs that were `tried` before. Such texts are compared with the whole
    bucket, in blocks of about BLOCK by BLOCK texts.
    """
    def compare(block: pa.Table) -> pa.Table:
        key, group, outside = (block[name].to_numpy() for name in ("text_key", "class", "outside"))
        signature = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
        every, pairs = np.flatnonzero(~outside), [np.zeros((2, 0), np.int64)]
        signatures_, groups, known = signature[every], group[every], block["tried"].to_pylist()
        for i in np.flatnonzero(outside):
            equal = np.count_nonzero(signatures_ == signature[i], axis=1)
            near = np.flatnonzero((equal >= least * COORDINATES) & (groups != group[i]))
            if known[i]:
                near = near[~np.isin(key[every[near]], known[i])]
            near = key[every[near[np.lexsort((key[every[near]], -equal[near]))[:most]]]]
            pairs.append(np.stack([np.maximum(near, key[i]), np.minimum(near, key[i])]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": a, "b": b})

    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    own = lambda count: F.pmod(F.xxhash64("text_key"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    texts = unsettled.select("band", "text_key", "class", (F.col("class") != F.col("main.class")).alias("outside"),
                             blocks(F.col("size") - F.col("main.size")).alias("rows"), blocks(F.col("size")).alias("columns"))
    texts = texts.join(signed.select("text_key", "signature"), "text_key")
    none = F.lit(None).cast("array<long>").alias("tried")
    if tried is None:
        texts = texts.withColumn("tried", none)
    else:
        both = tried.unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
        texts = texts.join(both.groupBy(F.col("a").alias("text_key")).agg(F.collect_set("b").alias("tried")), "text_key", "left")
    shown = ["band", "text_key", "class", "signature"]
    left = texts.where("outside").select(*shown, "tried", "outside", own("rows").alias("row"), each("columns").alias("column"))
    right = texts.select(*shown, none, F.lit(False).alias("outside"), each("rows").alias("row"), own("columns").alias("column"))
    return left.unionByName(right).groupBy("band", "row", "column").applyInArrow(compare, "a long, b long").distinct()


def near_links(signed: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between text keys of similar texts, enough to join all that belong together.

    `signed` has one row for each text key, `texts` at least one (text_key, text).

    Texts with an equal band meet in a bucket. There each is first compared with
    the bucket's two ends (by key), which joins most large groups at two
    comparisons a text. Where a bucket still holds several classes, its texts are
    compared with the hubs of its largest and smallest class, as long as that
    settles most of them. Each text left then gets its most alike partner in
    another class, and if that one fails, MORE_PARTNERS times as many each time,
    until all pairs that could join classes are tried. The signatures' estimate only rules
    out pairs more than three standard errors below the threshold; the shingles of
    the others are compared.
    """
    least = similarity - 3 * (similarity * (1 - similarity) / COORDINATES) ** 0.5

    def linked(pairs: DataFrame) -> DataFrame:
        return jobs.keep(_similar(pairs, texts, similarity), "links")

    rows = signed.select("text_key", F.explode("bands").alias("band"))
    ends = rows.groupBy("band").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"), F.count("*").alias("size"))
    rows = jobs.keep(rows.join(ends.where("low < high"), "band"), "buckets")
    pairs = _pairs(rows.select("text_key", F.explode(F.array("low", "high")).alias("end")), "end")
    links = linked(jobs.keep(_alike(pairs, signed, least), "pairs"))
    rows = rows.where("size > 3").select("band", "text_key")    # of three texts, the ends have met all
    before = None
    while True:
        unsettled = _unsettled(rows, links)
        left = unsettled.where("class != main.class").agg(F.sum("size")).first()[0]
        if not left:
            return links
        if before and left > before / 2:
            break
        hubs = unsettled.select("text_key", "class", F.explode(F.array("main", "other")).alias("part")).where("class != part.class")
        pairs = _pairs(hubs.select("text_key", F.col("part.hub").alias("hub")), "hub")
        links, before = links.unionByName(linked(jobs.keep(_alike(pairs, signed, least), "pairs"))), left
    tried, most = None, 1
    while True:
        pairs = jobs.keep(_across(unsettled, signed, least, tried, most), "pairs")
        if pairs.isEmpty():
            return links
        new = linked(pairs)
        tried, most = pairs if tried is None else tried.unionByName(pairs), most * MORE_PARTNERS
        if not new.isEmpty():
            links = links.unionByName(new)
            unsettled = _unsettled(rows, links)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: id, class_id, n_links, kept.

    Documents are linked if their five-word shingles (A to Z in lower case,
    weighted by repeats) have a similarity of `similarity` or more, and
    share a class if links join them. class_id is the smallest id of the class,
    whose document is kept; n_links counts the links found between a document's
    text and other texts, copies not included. Texts of fewer than five words
    match only their copies. Null and empty texts have no class but their own.
    Rows that repeat an id share its verdict; rows without an id are kept apart
    from all classes, with a null class_id.
    """
    signed = jobs.keep(sign(docs.where(docs[id_column].isNotNull()), id_column), "signatures")
    texts = signed.groupBy("text_key").agg(F.min("id").alias("id"))
    distinct = jobs.keep(signed.join(texts, ["text_key", "id"]).dropDuplicates(["text_key"])
                         .withColumnRenamed("id", "first"), "texts")
    written = docs.select(docs[id_column].alias("first"), F.xxhash64(docs["text"]).alias("text_hash"), docs["text"])
    written = written.join(distinct.select("text_key", "first", "text_hash"), ["first", "text_hash"]).select("text_key", "text")
    links = jobs.keep(near_links(distinct, written, similarity).distinct(), "links")
    degree = links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key").agg(F.count("*").alias("n_links"))
    groups = connected_components(links).withColumnRenamed("node", "text_key")
    named = distinct.select("text_key", "first").join(groups, "text_key", "left").join(degree, "text_key", "left")
    named = named.withColumn("component", F.coalesce("component", "text_key"))
    least = named.groupBy("component").agg(F.min("first").alias("class_id"))
    classes = named.join(least, "component").select("text_key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    found = (signed.select("id", "text_key").join(classes, "text_key")
             .groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")))
    every = docs.select(docs[id_column].alias("doc"))
    return (every.join(found, every["doc"] == found["id"], "left")
            .select(F.col("doc").alias(id_column), F.coalesce("class_id", "doc").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("class_id"), F.lit(True))))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all landed documents."""
    return near_duplicates(jobs.documents(spark, data_dir))
