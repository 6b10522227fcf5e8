"""Token counts of documents, kept in a cache by digests of content and tokenizer.

A text is named by the SHA-256 digest of its bytes (null counts as empty), a tokenizer
by the digest of its vocabulary file and library version. Counts that the cache has
are joined; of the other texts each distinct one is encoded once, and its count is
appended to the cache. Keep ``cache_dir`` between runs and only new texts are encoded.

Extra columns of the input are ignored, repeated rows each get their own result, rows
without an id are counted too, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.storage import stored
from yieldlab.llm.tokenizers import TokenizerFile, encode

CACHE = "content binary, tokenizer string, n_tokens long"
BATCH_CHARS = 1_000_000


def count_distinct_texts(docs: DataFrame, file: TokenizerFile) -> DataFrame:
    """Content digest and token count of each text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part: list[str] = []
            size = 0
            for k, value in enumerate(batch.column(0)):
                part.append(value.as_py() or "")
                size += len(part[-1])
                if size >= BATCH_CHARS or k == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([hashlib.sha256(t.encode()).digest() for t in part], pa.binary()),
                         pa.array([shared.value.digest] * len(part)),
                         pa.array([len(ids) for ids in encode(shared.value, part)], pa.int64())],
                        ["content", "tokenizer", "n_tokens"])
                    part, size = [], 0

    return docs.select("text").mapInArrow(count, CACHE)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """One row per document: doc_id, n_bytes and n_tokens."""
    spark, file = docs.sparkSession, TokenizerFile.read(tokenizer_path)
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    keyed = stored(docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("content"),
                               F.octet_length("text").cast("long").alias("n_bytes")), "contents")
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache_dir)
    cached = lambda: (spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == file.digest)
                      .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    misses = (keyed.groupBy("content").agg(F.min("doc_id").alias("one")).join(cached(), "content", "left_anti")
              .select("one").distinct())
    fresh = docs.join(misses.hint("merge"), F.col("doc_id").eqNullSafe(F.col("one")), "left_semi")
    count_distinct_texts(fresh, file).write.mode("append").parquet(cache_dir)
    counts = stored(cached(), "counts")  # read back, the join can split a text that very many documents share
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
