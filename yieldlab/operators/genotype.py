"""Genotype quality control: recode, missingness, imputation, MAF, LD pruning.

The calls stay in long form, one row per (hybrid, marker), and every
per-marker statistic comes out of a single aggregation:

* recode a raw call ``x`` (0, 0.5 or 1) to ``x + 1`` with the heterozygote
  0.5 mapped to 0, so 0 -> 1, 0.5 -> 0, 1 -> 2 (an all-0 marker becomes all 1
  and has allele frequency 0.5);
* the marker's fill value is its mean over non-null calls rounded half to
  even; the imputed sum, allele frequency and "single value" test follow from
  the non-null sum, min, max and the number of missing calls, so imputation
  needs no second pass over the calls.

Linkage between markers is measured on tiles, the calls of a block of hybrids
for two neighbouring stretches of a chromosome, each as long as the window. The
sums of all pairs of a tile are a few matrix products, exact for 0/1/2 dosages,
and are added up over the blocks of hybrids. The greedy pruning itself is sequential along a
chromosome; it runs per independent segment (no linked pair crosses a
segment boundary) and only sees marker names, positions and links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import snp_chromosome, snp_position
from ..functions.stats import corr_from_sums


@dataclass(frozen=True)
class QCParams:
    """Cut-offs of the genotype quality control."""
    missing_cutoff: float = 0.5
    maf_cutoff: float = 0.05
    ld_threshold: float = 0.95
    window_bp: int = 500_000


DEFAULT_QC = QCParams()

# Hybrids whose calls one task multiplies at once when markers are paired.
HYBRIDS_PER_BLOCK = 5_000


def recode_expr(raw: Column) -> Column:
    """Reference-allele dosage: heterozygote 0.5 -> 0, else raw + 1; null stays null."""
    return F.when(raw == 0.5, F.lit(0.0)).otherwise(raw + F.lit(1.0))


def recode(snp_call: DataFrame) -> DataFrame:
    """(hybrid, snp, dosage double) with recoded dosages."""
    return snp_call.select("hybrid", "snp", recode_expr(F.col("dosage")).alias("dosage"))


def marker_stats(recoded: DataFrame, params: QCParams = DEFAULT_QC) -> DataFrame:
    """Per-marker QC statistics and filter decisions from one aggregation.

    Columns: snp, chr, pos, n_hybrids, n_missing, missing_share, pass_missing,
    fill, allele_freq, maf, pass_maf, single_valued.
    """
    d = F.col("dosage")
    agg = recoded.groupBy("snp").agg(
        F.count(F.lit(1)).alias("n_hybrids"),
        F.count_if(d.isNull()).alias("n_missing"),
        F.sum(d).alias("s"),
        F.min(d).alias("lo"),
        F.max(d).alias("hi"))
    n = F.col("n_hybrids")
    miss = F.col("n_missing")
    share = miss / n
    fill = F.rint(F.try_divide(F.col("s"), (n - miss).cast("double")))
    imputed_sum = F.col("s") + miss * F.col("fill")
    f = imputed_sum / (F.lit(2.0) * n)
    has_fill = (miss > 0) & F.col("fill").isNotNull()
    lo = F.when(has_fill, F.least("lo", "fill")).otherwise(F.col("lo"))
    hi = F.when(has_fill, F.greatest("hi", "fill")).otherwise(F.col("hi"))
    return (agg
            .withColumn("missing_share", share)
            .withColumn("pass_missing", share <= params.missing_cutoff)
            .withColumn("fill", fill)
            .withColumn("allele_freq", f)
            .withColumn("maf", F.least(f, F.lit(1.0) - f))
            .withColumn("pass_maf", F.col("pass_missing") & (F.col("maf") >= params.maf_cutoff))
            .withColumn("single_valued", lo == hi)
            .select("snp", snp_chromosome("snp").alias("chr"), snp_position("snp").alias("pos"),
                    "n_hybrids", "n_missing", "missing_share", "pass_missing", "fill",
                    "allele_freq", "maf", "pass_maf", "single_valued"))


def impute(recoded: DataFrame, markers: DataFrame) -> DataFrame:
    """Imputed, rounded calls of the given markers: (hybrid, snp, chr, pos, dosage double).

    ``markers`` carries (snp, chr, pos, fill) for the markers to keep.
    """
    m = markers.select("snp", "chr", "pos", "fill")
    return (recoded.join(F.broadcast(m), "snp")
            .select("hybrid", "snp", "chr", "pos",
                    F.rint(F.coalesce(F.col("dosage"), F.col("fill"))).alias("dosage")))


_TILE_SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")
_TILE_SCHEMA = ("chr int, snp_a string, snp_b string, pos_a int, pos_b int, "
                + ", ".join(f"{name} long" for name in _TILE_SUMS))


def _pair_sums(tile: pa.Table, window_bp: int) -> pa.Table:
    """Sums of every marker pair of a tile, over its hybrids, as matrix products.

    A tile holds the calls of some hybrids for the markers of one stretch (``own``) and of the
    next one; pairs begin in the first.
    """
    hybrid, marker = (tile.column(c).combine_chunks().dictionary_encode() for c in ("hybrid", "snp"))
    h, m = hybrid.indices.to_numpy(), marker.indices.to_numpy()
    shape = len(hybrid.dictionary), len(marker.dictionary)
    dosage, called = np.zeros(shape), np.zeros(shape)
    values = tile.column("dosage").to_numpy()
    known = ~np.isnan(values)
    dosage[h[known], m[known]] = values[known]
    called[h, m] = 1
    pos, own = np.zeros(shape[1], np.int64), np.zeros(shape[1], bool)
    pos[m], own[m] = tile.column("pos").to_numpy(), tile.column("own").to_numpy(zero_copy_only=False)
    first = np.flatnonzero(own)
    apart = pos[None, :] - pos[first][:, None]
    a, b = np.nonzero((apart > 0) & (apart <= window_bp))
    x, here = dosage[:, first], called[:, first]
    sums = (here.T @ called, x.T @ called, here.T @ dosage, (x * x).T @ called, here.T @ (dosage * dosage), x.T @ dosage)
    names = marker.dictionary
    return pa.table({"chr": pa.array(np.full(len(a), tile.column("chr")[0].as_py(), np.int32)),
                     "snp_a": names.take(pa.array(first[a])), "snp_b": names.take(pa.array(b)),
                     "pos_a": pos[first[a]].astype(np.int32), "pos_b": pos[b].astype(np.int32),
                     **{name: table[a, b].astype(np.int64) for name, table in zip(_TILE_SUMS, sums)}})


def ld_pairs(cells: DataFrame, markers: DataFrame, params: QCParams = DEFAULT_QC, hybrid_blocks: int = 1) -> DataFrame:
    """Pearson r of every marker pair on one chromosome within the window.

    ``cells`` = imputed calls (hybrid, snp, chr, pos, dosage); ``markers``
    lists the markers to pair (snp). Output: chr, snp_a, snp_b, distance, r,
    linked (|r| above the threshold; false when r is null).

    Chromosomes are cut into stretches as long as the window, hybrids into ``hybrid_blocks``.
    A task gets one tile, the calls of a block for two neighbouring stretches, and returns a
    row per pair; rows never multiply with the hybrids.
    """
    w = params.window_bp
    stretch = F.floor(F.col("pos") / F.lit(w))
    tiles = (cells.where("chr is not null and pos is not null").join(F.broadcast(markers.select("snp")), "snp")
             .select("hybrid", "snp", "chr", "pos", "dosage", F.pmod(F.xxhash64("hybrid"), F.lit(hybrid_blocks)).alias("block"),
                     F.explode(F.array(F.struct(stretch.alias("stretch"), F.lit(True).alias("own")),
                                       F.struct((stretch - 1).alias("stretch"), F.lit(False).alias("own")))).alias("at"))
             .select("hybrid", "snp", "chr", "pos", "dosage", "block", "at.stretch", "at.own"))
    sums = (tiles.groupBy("chr", "stretch", "block").applyInArrow(lambda tile: _pair_sums(tile, w), _TILE_SCHEMA)
            .groupBy("chr", "snp_a", "snp_b", "pos_a", "pos_b").agg(*(F.sum(name).alias(name) for name in _TILE_SUMS)))
    r = corr_from_sums(*(F.col(name).cast("double") for name in _TILE_SUMS))
    return sums.select(
        "chr", "snp_a", "snp_b", (F.col("pos_b") - F.col("pos_a")).cast("long").alias("distance"),
        r.alias("r"),
        F.coalesce(F.abs(r) > params.ld_threshold, F.lit(False)).alias("linked"),
        "pos_a", "pos_b")


_GREEDY_SCHEMA = T.StructType([
    T.StructField("snp", T.StringType()), T.StructField("chr", T.IntegerType()),
    T.StructField("pos", T.IntegerType())])


def _greedy_keep(pdf: pd.DataFrame) -> pd.DataFrame:
    """Visit markers by position; keep one unless a kept predecessor is linked to it."""
    pdf = pdf.sort_values(["pos", "snp"], kind="stable")
    kept: set[str] = set()
    out = []
    for snp, chrom, pos, preds in zip(pdf["snp"], pdf["chr"], pdf["pos"], pdf["preds"]):
        if preds is None or not any(p in kept for p in preds):
            kept.add(snp)
            out.append((snp, chrom, pos))
    return pd.DataFrame(out, columns=["snp", "chr", "pos"])


def ld_prune(markers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Greedy forward pruning per chromosome: (snp, chr, pos) of kept markers.

    ``markers`` = candidate markers (snp, chr, pos), ``pairs`` = output of
    :func:`ld_pairs`. A segment starts where no link from an earlier marker
    reaches; segments are independent, so each is pruned in its own group.
    """
    links = pairs.where("linked")
    reach = links.groupBy(F.col("snp_a").alias("snp")).agg(F.max("pos_b").alias("reach"))
    preds = links.groupBy(F.col("snp_b").alias("snp")).agg(
        F.collect_list("snp_a").alias("preds"))
    m = (markers.select("snp", "chr", "pos")
         .join(reach, "snp", "left").join(preds, "snp", "left")
         .withColumn("reach", F.coalesce("reach", "pos")))
    along = Window.partitionBy("chr").orderBy("pos", "snp")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    prev_reach = F.max("reach").over(before)
    starts = F.when(prev_reach.isNull() | (prev_reach < F.col("pos")), 1).otherwise(0)
    seg = m.withColumn("start", starts).withColumn(
        "segment", F.sum("start").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return (seg.select("chr", "segment", "snp", "pos", "preds")
            .groupBy("chr", "segment").applyInPandas(_greedy_keep, _GREEDY_SCHEMA))


@dataclass
class QCResult:
    """Intermediate tables of one genotype QC run."""
    stats: DataFrame          # per marker, all markers
    maf_markers: DataFrame    # passed missingness and MAF
    kept: DataFrame           # after single-value removal and LD pruning (snp, chr, pos)
    pairs: DataFrame          # LD pairs among MAF-passing markers
    cells: DataFrame          # imputed calls of MAF-passing markers
    counts: dict | None = None  # markers left after each filter, when measured

    def cleaned_cells(self) -> DataFrame:
        """(hybrid, snp, chr, pos, dosage double) of the kept markers."""
        return self.cells.join(F.broadcast(self.kept.select("snp")), "snp")

    def cleaned(self) -> DataFrame:
        """(hybrid, snp, dosage int) of the kept markers."""
        return self.cleaned_cells().select(
            "hybrid", "snp", F.col("dosage").cast("int").alias("dosage"))


def run_qc(snp_call: DataFrame, params: QCParams = DEFAULT_QC,
           materialize=None) -> QCResult:
    """Recode, filter by missingness, impute, filter by MAF, prune linked markers.

    ``materialize`` (optional, e.g. ``lambda df: df.checkpoint()``) is applied
    to the small per-marker tables so later steps reuse them instead of
    recomputing them from the calls; marker counts after each filter are then
    reported in ``counts``. Without it everything stays lazy.
    """
    recoded = recode(snp_call)
    stats = marker_stats(recoded, params)
    counts, blocks = None, 1
    if materialize is not None:
        stats = materialize(stats)
        c = stats.agg(F.count(F.lit(1)).alias("all"),
                      F.count_if("pass_missing").alias("missing"),
                      F.count_if("pass_maf").alias("maf"),
                      F.count_if(F.col("pass_maf") & ~F.col("single_valued")).alias("poly"),
                      F.max("n_hybrids").alias("hybrids")).first()
        counts = {"input": c["all"], "after_missing": c["missing"], "after_maf": c["maf"],
                  "polymorphic": c["poly"]}
        blocks = 1 + (c["hybrids"] or 0) // HYBRIDS_PER_BLOCK
    maf_markers = stats.where("pass_maf")
    cells = impute(recoded, maf_markers)
    pairs = ld_pairs(cells, maf_markers, params, blocks)
    if materialize is not None:
        pairs = materialize(pairs)
    polymorphic = maf_markers.where(~F.col("single_valued"))
    poly_pairs = (pairs.join(polymorphic.select(F.col("snp").alias("snp_a")), "snp_a")
                  .join(polymorphic.select(F.col("snp").alias("snp_b")), "snp_b"))
    kept = ld_prune(polymorphic, poly_pairs)
    if materialize is not None:
        kept = materialize(kept)
        counts["after_ld"] = kept.count()
    return QCResult(stats=stats, maf_markers=maf_markers, kept=kept, pairs=pairs, cells=cells,
                    counts=counts)


def genotype_frequencies(cleaned: DataFrame) -> DataFrame:
    """Share of each dosage value among all cells of the cleaned matrix."""
    counts = cleaned.groupBy("dosage").agg(F.count(F.lit(1)).alias("n"))
    # At most three rows reach this window, whatever the matrix size.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("dosage", "n", (F.col("n") / total).alias("share"))


def marker_map(kept: DataFrame) -> DataFrame:
    """Marker map of kept markers: snp, allele (unknown), chr, pos, cm (unknown)."""
    return kept.select("snp", F.lit(None).cast("string").alias("allele"), "chr", "pos",
                       F.lit(None).cast("double").alias("cm"))


def marker_density(maf_markers: DataFrame) -> DataFrame:
    """Markers per chromosome after the allele-frequency filter."""
    return maf_markers.groupBy("chr").agg(F.count(F.lit(1)).alias("n_markers"))
