"""Genotype features for models: marker vectors, standardisation, relationship matrix.

A hybrid's cleaned dosages become one array ordered by (chromosome,
position) of the kept markers, so models and joins move one column instead
of one row per marker. The panel is fixed by quality control, so the array
length is bounded however many hybrids or environments there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .matrices import gram_pairs, hybrid_vectors, ordinal_index


def indexed_markers(kept: DataFrame) -> DataFrame:
    """(snp, chr, pos, idx): kept markers numbered by chromosome, position, name."""
    return ordinal_index(kept.select("snp", "chr", "pos"), ["chr", "pos", "snp"], "idx")


def dosage_arrays(cleaned_cells: DataFrame, markers: DataFrame) -> DataFrame:
    """(hybrid, dosages array<double>) ordered like ``markers.idx``."""
    v = hybrid_vectors(cleaned_cells.select("hybrid", "snp", "dosage"), markers)
    return v.withColumnRenamed("values", "dosages")


def training_weights(train_pairs: DataFrame) -> DataFrame:
    """(hybrid, w): number of training rows of each hybrid."""
    return train_pairs.groupBy("hybrid").agg(F.count(F.lit(1)).alias("w"))


def snp_standardize(train_pairs: DataFrame, cleaned_cells: DataFrame) -> DataFrame:
    """Training-row mean, population std and scale per kept marker.

    A hybrid counts once per training row it has; rows without genotype are
    left out. Sums of 0/1/2 dosages times integer weights are exact integers,
    so the variance of a constant marker is exactly 0 and its scale 1.
    """
    w = training_weights(train_pairs)
    d = F.col("dosage").cast("long")
    sums = (cleaned_cells.join(w, "hybrid")
            .groupBy("snp").agg(F.sum("w").alias("n"), F.sum(F.col("w") * d).alias("s1"),
                                F.sum(F.col("w") * d * d).alias("s2")))
    dec = "decimal(38,0)"
    n, s1, s2 = (F.col(c).cast(dec) for c in ("n", "s1", "s2"))
    num = (n * s2 - s1 * s1).cast("double")
    nn = F.col("n").cast("double")
    std = F.sqrt(F.greatest(num, F.lit(0.0))) / nn
    return sums.select("snp", (F.col("s1") / nn).alias("mean"), std.alias("std"),
                       F.when(std == 0, F.lit(1.0)).otherwise(std).alias("scale"))


def relationship_matrix(cleaned_cells: DataFrame, individuals: DataFrame | None = None) -> DataFrame:
    """Genomic relationship G = Z Z' / (2 sum p(1-p)) for every ordered hybrid pair.

    p_j = marker mean / 2 over all genotyped hybrids, Z = M - 2p. The product
    is a distributed block multiply; output rows (hybrid_a, hybrid_b, g), pairs
    without any relationship included. With ``individuals`` only these hybrids
    are multiplied; marker means still come from all genotyped ones.
    """
    cells = cleaned_cells.select("hybrid", "snp", F.col("dosage").cast("double").alias("dosage"))
    means = cells.groupBy("snp").agg(F.avg("dosage").alias("mu"))
    denom = means.agg(F.sum(F.col("mu") * (F.lit(2.0) - F.col("mu")) / F.lit(2.0))).first()[0]
    markers = ordinal_index(means.select("snp"), ["snp"], "idx")
    z = cells.join(F.broadcast(means), "snp").select("hybrid", "snp", (F.col("dosage") - F.col("mu")).alias("z"))
    if individuals is not None:
        z = z.join(individuals.select("hybrid"), "hybrid", "left_semi")
    return gram_pairs(hybrid_vectors(z, markers, value="z").select("hybrid", "values")).select(
        "hybrid_a", "hybrid_b", (F.col("value") / F.lit(float(denom))).alias("g"))


def attach_dosages(rows: DataFrame, arrays: DataFrame) -> DataFrame:
    """Left join of (env, hybrid, ...) rows with the hybrid's dosage array."""
    return rows.join(arrays, "hybrid", "left")


def known_individuals(*row_sets: DataFrame) -> DataFrame:
    """Distinct hybrids of the given row sets (e.g. training, validation and test rows).

    Only membership matters: the restricted relationship matrix keeps its own
    order of hybrids, whatever order the row sets list them in.
    """
    hybrids = [r.select("hybrid") for r in row_sets]
    out = hybrids[0]
    for h in hybrids[1:]:
        out = out.unionByName(h)
    return out.where(F.col("hybrid").isNotNull()).distinct()


def first_seen(*row_sets: DataFrame) -> DataFrame:
    """(hybrid, position): distinct hybrids in the order in which the row sets, each sorted by env and hybrid, name them."""
    numbered = [r.select("hybrid", F.struct(F.lit(k).alias("set"), "env").alias("first")) for k, r in enumerate(row_sets)]
    found = (reduce(DataFrame.unionAll, numbered).where(F.col("hybrid").isNotNull()).groupBy("hybrid").agg(F.min("first").alias("first")))
    return ordinal_index(found, ["first", "hybrid"], "position").select("hybrid", "position")


def relationship_features(g: DataFrame, individuals: DataFrame, kinship: str = "G") -> DataFrame:
    """Relationship rows of known hybrids as (hybrid, ``{kinship}_values`` array<double>).

    ``g`` holds long matrix rows (hybrid_a, hybrid_b, g), optionally with the
    matrix's column position ``pos_b`` (as read from a relationship CSV); rows
    and columns are both restricted to ``individuals``. Array entries follow
    the matrix's column order (``pos_b``, else hybrid name); their names are
    given by :func:`relationship_feature_names`. One group per row hybrid holds
    at most one matrix row. The list of individuals is no longer than such a row,
    so it is sent to the matrix; its cells are shuffled once, as a place and a
    number each.
    """
    known = individuals.select("hybrid").distinct()
    columns = known.withColumnRenamed("hybrid", "hybrid_b")
    if "pos_b" not in g.columns:
        columns = ordinal_index(columns, ["hybrid_b"], "pos_b")
    kept = (g.join(F.broadcast(known.withColumnRenamed("hybrid", "hybrid_a")), "hybrid_a", "left_semi")
            .join(F.broadcast(columns), "hybrid_b"))
    rows = kept.groupBy("hybrid_a").agg(F.array_sort(F.collect_list(F.struct("pos_b", "g"))).alias("_cells"))
    return rows.select(F.col("hybrid_a").alias("hybrid"),
                       F.transform("_cells", lambda s: s["g"]).alias(f"{kinship}_values"))


def relationship_feature_names(g: DataFrame, individuals: DataFrame,
                               kinship: str = "G") -> DataFrame:
    """(position, feature) names ``{hybrid}_{kinship}`` of the relationship array entries."""
    known = individuals.select(F.col("hybrid").alias("hybrid_b"))
    key = F.col("pos_b") if "pos_b" in g.columns else F.lit(0)
    cols = (g.join(known, "hybrid_b", "left_semi")
            .join(individuals.select(F.col("hybrid").alias("hybrid_a")), "hybrid_a", "left_semi")
            .select(key.alias("_k"), "hybrid_b").distinct())
    named = ordinal_index(cols, ["_k", "hybrid_b"], "position")
    return named.select("position", F.concat("hybrid_b", F.lit(f"_{kinship}")).alias("feature"))


def attach_relationship(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Left join of (env, hybrid, ...) rows with the hybrid's relationship array (null if absent)."""
    return rows.join(features, "hybrid", "left")
