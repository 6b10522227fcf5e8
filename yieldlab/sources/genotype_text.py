"""Wide genotype text matrices: one line per hybrid, one column per marker.

Writing: a header line ``<Marker>,m1,m2,...`` and one line per hybrid with
its calls in marker order, missing calls as ``NA``. Each hybrid's line is
built from that hybrid's calls only (bounded by the marker panel).

Reading: the text is read line by line (no column limit, unlike a CSV
reader), the delimiter (comma or tab) is detected from the header, header
cells become marker names and every data line is split and exploded back to
long (hybrid, snp, dosage) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import snp_chromosome, snp_position
from ..operators.matrices import ordinal_index

HEADER_CELL = "<Marker>"
MISSING = "NA"


def marker_order(calls: DataFrame) -> DataFrame:
    """(snp, idx): markers numbered by chromosome, position, name."""
    markers = calls.select("snp").distinct().select(
        "snp", snp_chromosome("snp").alias("chr"), snp_position("snp").alias("pos"))
    return ordinal_index(markers, ["chr", "pos", "snp"], "idx").select("snp", "idx")


def numbered_calls(calls: DataFrame, order: DataFrame) -> DataFrame:
    """Calls with their marker's number ``idx``.

    Compressed calls can look smaller than the list of markers, which is the side to send around.
    """
    return calls.join(F.broadcast(order), "snp")


def write_wide_matrix(calls: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write long (hybrid, snp, dosage) calls as a wide delimited text matrix."""
    spark = calls.sparkSession
    order = marker_order(calls)
    names = [r["snp"] for r in order.orderBy("idx").collect()]
    cells = numbered_calls(calls, order).select(
        "hybrid", "idx",
        F.coalesce(F.col("dosage").cast("string"), F.lit(MISSING)).alias("v"))
    lines = (cells.groupBy("hybrid")
             .agg(F.array_sort(F.collect_list(F.struct("idx", "v"))).alias("c"))
             .select(F.lit(1).alias("part"), "hybrid",
                     F.concat_ws(delimiter, F.col("hybrid"),
                                 F.array_join(F.transform("c", lambda s: s["v"]), delimiter))
                     .alias("value")))
    header = spark.createDataFrame(
        [(0, "", delimiter.join([HEADER_CELL] + names))], "part int, hybrid string, value string")
    (header.unionByName(lines).orderBy("part", "hybrid").select("value")
     .write.mode("overwrite").text(path))


def read_wide_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide text matrix back into long (hybrid, snp, dosage double) rows."""
    text = spark.read.text(path)
    header_line = text.where(F.col("value").startswith(HEADER_CELL)).first()["value"]
    delimiter = "\t" if "\t" in header_line else ","
    names = header_line.split(delimiter)[1:]
    name_df = spark.createDataFrame(list(enumerate(names)), "pos int, snp string")
    pattern = "\t" if delimiter == "\t" else ","
    parts = (text.where(~F.col("value").startswith(HEADER_CELL))
             .select(F.split("value", pattern).alias("cells")))
    long = parts.select(F.col("cells")[0].alias("hybrid"),
                        F.posexplode(F.slice("cells", 2, F.size("cells") - 1)).alias("pos", "raw"))
    dosage = F.when(F.col("raw") == MISSING, F.lit(None).cast(T.DoubleType())) \
              .otherwise(F.col("raw").cast(T.DoubleType()))
    return long.join(F.broadcast(name_df), "pos").select("hybrid", "snp", dosage.alias("dosage"))
