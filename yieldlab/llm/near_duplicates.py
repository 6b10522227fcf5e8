"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

A document is its set of distinct word windows (shingles). Documents with equal sets
form one class, so exact copies are never compared. Each class gets a SuperMinHash
signature: every element ranks the signature's places in a random order of its own and
offers its rank plus a random fraction to each; a place keeps the smallest offer. Low
ranks win, so the search stops as soon as all places hold lower ranks than the next.

Classes that agree in a band of the signature are candidates. Each band's group is
compared with its smallest document. Where some are clearly different from that one, all
that are not close to it are compared with each other, signature by signature, in blocks of
bounded size. Connected candidates form clusters. Inside a cluster, full sets are
compared with each other; large clusters are cut into blocks that are compared block by
block in different tasks. Only links that connect something leave a task, and their
connected components are the result. With the default bands, two documents at the
similarity threshold of 0.8 miss each other in all bands once in 60,000 cases.

Null or wordless texts have empty sets and are linked with nothing. Rows that share an
id count as one document, rows without an id are never linked, extra columns of the
input are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.graph import connected_components
from yieldlab.llm.storage import stored
from yieldlab.llm.words import SPACED, mix, runs, shingle_sets, split_words

BANDS, ROWS = 28, 5
PLACES = BANDS * ROWS
#: Equal places that two documents need to be compared in full; at a similarity of 0.8, one pair in 100,000 has fewer.
SIMILAR = 91
#: Equal places from which a document needs no more comparisons in a band: whatever is similar to it then equals
#: the same smallest document in at least SHARED places, so both are linked to that.
CLOSE = 98
SHARED = SIMILAR + CLOSE - PLACES
#: Signatures in one block of a band.
SIGNATURES = 1500
#: Shingles in one block of a cluster; a short document counts as SHORT of them.
BLOCK, SHORT = 300_000, 300
COLUMNS_AT_ONCE = 4_000_000  # cells of a membership matrix

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_RANK = np.uint64(1 << 48)


def _draw(elements: np.ndarray, rank: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Each element's random pick among the places from ``rank`` on, and its offer at that rank."""
    value = mix(elements + np.array([rank + 1], np.uint64) * _GOLDEN)
    pick = rank + ((value & np.uint64(0xFFFFFFFF)) * np.uint64(places - rank) >> np.uint64(32)).astype(np.int64)
    return pick, np.uint64(rank) * _RANK + (mix(value) >> np.uint64(16))


def super_minhash(elements: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The signature of a non-empty set of 64-bit hashes; equal places estimate Jaccard similarity."""
    signature = np.full(places, np.iinfo(np.uint64).max, np.uint64)
    pick, offer = _draw(elements, 0, places)
    np.minimum.at(signature, pick, offer)
    if signature.max() < _RANK:
        return signature
    rows = np.arange(len(elements))
    order = np.tile(np.arange(places, dtype=np.int16), (len(elements), 1))  # each element's order of the places
    order[rows, pick], order[:, 0] = 0, pick
    for rank in range(1, places):
        pick, offer = _draw(elements, rank, places)
        place = order[rows, pick]
        order[rows, pick] = order[:, rank]
        np.minimum.at(signature, place, offer)
        if signature.max() < np.uint64(rank + 1) * _RANK:
            break
    return signature


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the set's size and hash, its band keys, and one byte for each place of the signature."""
    band = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                sets = shingle_sets(split_words(texts), size)
                marks, keys, places = [], [], []
                for own in sets:
                    if not len(own):
                        marks.append(None), keys.append(None), places.append(None)
                        continue
                    signature = super_minhash(own)
                    key = mix(band * _GOLDEN)
                    for row in signature.reshape(ROWS, BANDS):
                        key = mix(key + row)
                    marks.append(np.array([mix(own).sum(), mix(own ^ _GOLDEN).sum()]).tobytes())
                    keys.append(key.view(np.int64))
                    places.append(mix(signature).astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], pa.array([len(x) for x in sets], pa.int64()),
                     pa.array(marks, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(places, pa.binary())],
                    ["doc_id", "n_shingles", "content", "bands", "places"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, content binary, bands array<long>, places binary")


def _alike(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures are not clearly different, and whether they are close."""
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(end), F.col("places").alias(f"{end}_places")), end)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_matrix(batch.column(c)) for c in ("a_places", "b_places"))
            equal = (a == b).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(equal >= CLOSE)],
                                             ["a", "b", "close"]).filter(pa.array(equal >= SHARED))

    return pairs.select("a", "b", "a_places", "b_places").mapInArrow(compare, "a long, b long, close boolean")


def _matrix(places: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each signature."""
    return np.frombuffer(b"".join(places.to_pylist()), np.uint8).reshape(-1, PLACES)


def _equal_places(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many places each signature on the left equals each on the right."""
    total = np.zeros((len(left), len(right)), np.uint8)
    for first in range(0, len(left), 256):
        for a, b in zip(left[first: first + 256].T, right.T):
            total[first: first + 256] += a[:, None] == b
    return total


def _with_blocks(members: DataFrame, group: str, weight: Column, most: int) -> tuple[DataFrame, int]:
    """``members`` with the number of blocks of their group and their own block, and how many units small groups fill."""
    sizes = members.groupBy(group).agg(F.ceil(F.sum(weight) / most).alias("blocks"))
    bins = int(members.agg(F.ceil(F.sum(weight) / most)).first()[0] or 1)
    return members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))), bins


def _in_units(members: DataFrame, group: str, bins: int) -> DataFrame:
    """``members`` with every unit of work that they take part in, and their side there.

    Small groups share units. In a group of several blocks each block is a unit (side 0),
    and so is each pair of blocks (sides 1 and 2).
    """
    others = F.when(F.col("blocks") > 1, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.lit(0).cast("long")))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    unit = F.when(F.col("blocks") > 1, F.xxhash64(group, low, high)).otherwise(F.pmod(F.xxhash64(group), F.lit(bins)))
    side = F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2)
    return members.withColumn("other", F.explode(others)).withColumns({"unit": unit, "side": side})


def _groups(table: pa.Table, group: str) -> Iterator[np.ndarray]:
    """The rows of each group in a unit."""
    values = table[group].to_numpy()
    order = np.argsort(values, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(values[order])) + 1))


def _links_table(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _rest_links(rest: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect the members of each band (doc_id, band) with similar signatures."""
    members, bins = _with_blocks(rest, "band", F.lit(1), SIGNATURES)
    dealt = _in_units(members.join(classes.select("doc_id", "places"), "doc_id"), "band", bins)

    def compare(table: pa.Table) -> pa.Table:
        places = _matrix(table["places"])
        ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
        found = []
        for at in _groups(table, "band"):
            left, right = at[side[at] != 2], at[side[at] != 1]
            near = _equal_places(places[left], places[right]) >= SIMILAR
            found.extend(_connecting(ids[at], side[at], near))
        return _links_table(found)

    return dealt.select("unit", "band", "side", "doc_id", "places").groupBy("unit").applyInArrow(compare, "a long, b long")


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents which share a band and most of their signatures.

    All members of a band are compared with its smallest document. Where that one is like
    all of them, they are connected. Elsewhere, those not close to it are compared with
    each other inside tasks, which return only links that connect something.
    """
    members = classes.select("doc_id", F.explode("bands").alias("band"))
    firsts = members.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b <> last")
    compared = stored(members.withColumnRenamed("doc_id", "a").join(firsts.drop("last"), "band").where("a <> b"), "compared")
    alike = stored(_alike(compared.select("a", "b").distinct(), classes), "alike")
    judged = compared.join(alike, ["a", "b"], "left")
    mixed = judged.where("close is null").select("band").distinct()
    rest = stored(judged.where("not coalesce(close, false)").join(mixed, "band", "left_semi")
                  .select(F.col("a").alias("doc_id"), "band"), "rest")
    return alike.select("a", "b").union(_rest_links(rest, classes))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    if len(left) == len(right) == 1:
        return np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]])
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements, owner = elements[order], owner[order]
    column = np.cumsum(np.concatenate(([0], elements[1:] != elements[:-1])))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1]))) if len(column) else column
    total = np.zeros((len(left), len(right)), np.int64)
    step = max(1, COLUMNS_AT_ONCE // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (first, first + step))
        members = np.zeros((len(sets), step), np.float32)
        members[owner[a:b], column[a:b] - first] = 1
        total += (members[: len(left)] @ members[len(left):].T).astype(np.int64)
    return total


def _connect(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each one reaches through a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        best = np.minimum(label, np.where(linked, label, len(linked)).min(1))
        best = best[best]
        if (best == label).all():
            return label
        label = best


def _connecting(ids: np.ndarray, sides: np.ndarray, near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the members of one block (side 0), or of two (sides 1 and 2).

    ``near`` tells which members outside side 2 (rows) are linked with which outside side 1 (columns).
    """
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[np.ix_(sides != 2, sides != 1)] = near
    label = _connect(linked | linked.T)
    for i in np.flatnonzero(label != np.arange(len(ids))):
        yield int(ids[i]), int(ids[label[i]])


def _near_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets on the left share ``percent`` of their union with which on the right."""
    common = _overlaps(left, right)
    sizes = [np.array([len(x) for x in sets]) for sets in (left, right)]
    return 100 * common >= percent * (sizes[0][:, None] + sizes[1][None] - common)


def verified_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of a cluster whose full sets are similar enough.

    ``clusters``: doc_id, cluster, n_shingles.
    """
    members, bins = _with_blocks(clusters, "cluster", F.greatest("n_shingles", F.lit(SHORT)), BLOCK)
    dealt = _in_units(docs.select(F.col("doc_id").cast("long"), "text").join(members.hint("merge"), "doc_id"), "cluster", bins)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [s for _, _, texts in runs(table["text"].combine_chunks()) for s in shingle_sets(split_words(texts), size)]
        ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
        found = []
        for at in _groups(table, "cluster"):
            left, right = ([sets[i] for i in at[side[at] != other]] for other in (2, 1))
            found.extend(_connecting(ids[at], side[at], _near_sets(left, right, percent)))
        return _links_table(found)

    return dealt.select("unit", "cluster", "side", "doc_id", "text").groupBy("unit").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: n_shingles and component_id, the smallest document it is linked with.

    Documents are linked when their sets of ``size``-word windows share at least
    ``percent`` of their union. A document without links is its own component.
    """
    sketches = stored(sketch(docs, size), "sketches")
    firsts = stored(sketches.where("doc_id is not null and content is not null")
                    .groupBy("content").agg(F.min("doc_id").alias("first")), "classes")
    classes = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    clusters = connected_components(candidate_links(classes))
    clusters = stored(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
                      .join(classes.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    components = connected_components(verified_links(docs, clusters, size, percent))
    named = firsts.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "content", F.coalesce("component", "first").alias("component"))
    return sketches.join(named, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_firsts(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near duplicates of a smaller id.

    Of rows that share an id one stays; rows without an id all stay.
    """
    firsts = near_duplicates(docs, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(firsts.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where(F.col("doc_id").isNull()))
