"""What each filter removes, for every order in which the filters could run.

Every filter has a table of the rows that fail it. Which rows a prefix of filters leaves
depends on the set of its filters only, so each set is worked out once: left-anti joins with
the tables of its filters give the survivors, a left-semi join with the next filter's table
gives what that filter removes. Rows that fail no filter survive everything and are counted
once. The orders are then read off the sets.

Rows are named by a stored row number, so repeated rows and rows without an id each count. A
null part (source) is the empty string, a null text is an empty text, extra columns are
ignored, an empty table gives an empty result. Where labels repeat an id, one positive label
is enough. Of equal texts those with the smallest id pass; rows without an id pass too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.storage import stored
from yieldlab.llm.words import Texts, distinct, runs, split_words
from yieldlab.session import work_path

TEXT_FILTERS = "ABCDE"
_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))


def _text_failures(texts: Texts) -> list[np.ndarray]:
    """Which texts are short, repeat their words, have many capitals, hold symbols."""
    words = split_words(texts, fold=False)
    n = np.diff(words.bounds)
    kinds = np.array([len(distinct(words.hashes[i:j])) for i, j in zip(words.bounds[:-1], words.bounds[1:])])
    capitals = texts.counts((texts.data >= ord("A")) & (texts.data <= ord("Z")))
    characters = texts.counts((texts.data & 0xC0) != 0x80)
    return [n < 200, 100 * kinds < 50 * n, 100 * capitals > 2 * characters, texts.counts(_SYMBOLS[texts.data]) > 0]


def store_failures(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(row, doc_id, part) of every document, and for each text filter the stored rows that fail it.

    A: under 200 words; B: less than half of the words are distinct; C: over 2 % of the characters
    are capitals A-Z; D: a symbol of ``#$%&*|``; E: the same text has a smaller id.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[start:end] for c in ("doc_id", "part", "digest")), *map(pa.array, _text_failures(texts))],
                    ["doc_id", "part", "digest", *TEXT_FILTERS[:4]])

    text = F.coalesce("text", F.lit(""))
    judged = (docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                          F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
              .mapInArrow(judge, "doc_id long, part string, digest binary, A boolean, B boolean, C boolean, D boolean"))
    judged = stored(judged.withColumn("row", F.monotonically_increasing_id()), "judged")
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(firsts, "first-copies")  # read back, the join can split a text that very many documents share
    repeats = judged.join(firsts.hint("merge"), "digest").where("doc_id > first").select("row", F.lit("E").alias("filter"))
    failed = judged.select("row", F.explode(F.array_compact(F.array(
        *(F.when(F.col(f), F.lit(f)) for f in TEXT_FILTERS[:4])))).alias("filter"))
    path = work_path(docs.sparkSession, "llm", "failures")
    failed.unionAll(repeats).write.partitionBy("filter").parquet(path)  # one folder for each filter
    tables = docs.sparkSession.read.schema("row long, filter string").parquet(path)
    return judged.select("row", "doc_id", "part"), {f: tables.where(F.col("filter") == f).select("row") for f in TEXT_FILTERS}


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, part, good, toxic): whether a document's labels say quality 1 and toxic 1."""
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long")).agg(
        *(F.coalesce(F.max(F.col(label) == 1), F.lit(False)).cast("int").alias(name)
          for label, name in (("quality", "good"), ("toxic", "toxic"))))
    return rows.join(marks.hint("merge"), "doc_id", "left").select("row", "part", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))


def audit_filters(rows: DataFrame, failures: dict[str, DataFrame]) -> DataFrame:
    """Counts for each part, order of the filters, and step.

    ``rows`` has (row, part, good, toxic); ``failures`` maps each filter, a letter, to the rows that
    fail it. Sets of filters are written as sums of powers of two.
    """
    spark, names = rows.sparkSession, list(failures)
    bits, everything = {f: 1 << k for k, f in enumerate(names)}, (1 << len(names)) - 1
    table = lambda f: failures[f].withColumnRenamed("row", "failed").hint("merge")

    anywhere = reduce(DataFrame.unionAll, failures.values())
    suspects = rows.join(anywhere.hint("merge"), "row", "left_semi")
    survivors = suspects.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(everything))))
    for f, bit in bits.items():
        survivors = survivors.join(table(f), (F.col("row") == F.col("failed")) & F.col("before").bitwiseAND(bit).cast("boolean"), "left_anti")
    survivors = stored(survivors, "survivors")

    removed = stored(reduce(DataFrame.unionAll, (
        survivors.where(~F.col("before").bitwiseAND(bit).cast("boolean")).join(table(f), F.col("row") == F.col("failed"), "left_semi")
        .groupBy("part", "before").agg(F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))
        .withColumn("filter", F.lit(f)) for f, bit in bits.items())), "removed")
    alive = survivors.groupBy("part", "before").agg(F.count("*").alias("alive"))

    # an order in which a filter follows the set S is one of |S|! (n - 1 - |S|)!
    size = F.bit_count("before")
    orders = F.element_at(F.array(*(F.lit(factorial(k) * factorial(len(names) - 1 - k)) for k in range(len(names)))), size + 1)
    of_filter = removed.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("fails"), F.sum(F.col("removed") * orders).alias("shapley"),
        F.sum(F.when(size == len(names) - 1, F.col("removed"))).alias("unique_fails"))

    steps = []
    for order in permutations(names):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(order), step, f, before))
            before |= bits[f]
    steps = spark.createDataFrame(steps, "filter_order string, step int, filter string, before int")

    clean = (rows.groupBy("part").agg(F.count("*").alias("total"))
             .join(alive.where("before = 0").select("part", F.col("alive").alias("suspect")), "part", "left")
             .select("part", (F.col("total") - F.coalesce("suspect", F.lit(0))).alias("clean")))
    grid = (clean.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(everything))))
            .join(alive, ["part", "before"], "left").join(steps, "before")
            .join(removed, ["part", "before", "filter"], "left").join(of_filter, ["part", "filter"], "left")
            .fillna(0, ["alive", "removed", "good_lost", "toxic_lost", "fails", "shapley", "unique_fails"]))
    return grid.select("part", "filter_order", "step", (F.col("clean") + F.col("alive") - F.col("removed")).alias("kept"), "removed",
                       (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")
