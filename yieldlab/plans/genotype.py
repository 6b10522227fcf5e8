"""Genotype quality-control queries and the QC job.

Queries take ``(spark, data_dir)``; the ``*_SQL`` constants restate each
result in plain SQL over the ``snp_call`` view, for the tests. The greedy
pruning is stated as a recursive walk along each chromosome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import genotype as g
from ..session import materialize, work_path
from ..sources.tables import Tables

RECODED_SQL = "select hybrid, snp, case when dosage = 0.5 then 0.0 else dosage + 1 end as d from snp_call"
MISSING_SQL = f"""select snp, count(*) as n, count(*) filter (where d is null) / count(*) as share,
  avg(d) as mu from ({RECODED_SQL}) group by snp"""
IMPUTED_SQL = f"""select r.hybrid, r.snp, round_even(coalesce(r.d, m.mu), 0) as d
  from ({RECODED_SQL}) r join ({MISSING_SQL}) m on r.snp = m.snp where m.share <= 0.5"""
MAF_SQL = f"""select snp, sum(d) / (2 * count(*)) as f, least(sum(d) / (2 * count(*)), 1 - sum(d) / (2 * count(*))) as maf,
  min(d) = max(d) as single from ({IMPUTED_SQL}) group by snp"""
MAF_CELLS_SQL = f"""select c.hybrid, c.snp, c.d,
  regexp_extract(c.snp, '^S([0-9]+)_([0-9]+)$', 1)::int as chr, regexp_extract(c.snp, '^S([0-9]+)_([0-9]+)$', 2)::int as pos,
  f.single from ({IMPUTED_SQL}) c join ({MAF_SQL}) f on c.snp = f.snp where f.maf >= 0.05"""
PAIRS_SQL = f"""with cells as ({MAF_CELLS_SQL})
select a.chr, a.snp as snp_a, b.snp as snp_b, (b.pos - a.pos)::bigint as distance,
  covar_pop(a.d, b.d) / nullif(stddev_pop(a.d) * stddev_pop(b.d), 0) as r,
  any_value(a.single) as single_a, any_value(b.single) as single_b
from cells a join cells b on a.hybrid = b.hybrid and a.chr = b.chr and a.pos < b.pos and b.pos - a.pos <= 500000
group by a.chr, a.snp, b.snp, a.pos, b.pos"""
KEPT_SQL = f"""with recursive
cells as ({MAF_CELLS_SQL}),
poly as (select distinct snp, chr, pos from cells where not single),
links as (select snp_a, snp_b from ({PAIRS_SQL}) where abs(r) > 0.95 and not single_a and not single_b),
mk as (select p.snp, p.chr, p.pos, row_number() over (partition by p.chr order by p.pos, p.snp) as rn,
         coalesce(l.preds, []) as preds
       from poly p left join (select snp_b, list(snp_a) as preds from links group by snp_b) l on l.snp_b = p.snp),
walk(chr, rn, kept) as (
  select distinct chr, 0::bigint, []::varchar[] from mk
  union all
  select w.chr, mk.rn, case when len(list_intersect(w.kept, mk.preds)) > 0 then w.kept
                            else list_append(w.kept, mk.snp) end
  from walk w join mk on mk.chr = w.chr and mk.rn = w.rn + 1),
fin as (select chr, unnest(kept) as snp from
        (select chr, kept, row_number() over (partition by chr order by rn desc) as k from walk) where k = 1)
select mk.snp, mk.chr, mk.pos from fin join mk on fin.snp = mk.snp"""


def _qc(spark: SparkSession, data_dir: str) -> g.QCResult:
    """QC tables of one table set; the small per-marker tables are computed once."""
    return g.run_qc(Tables(spark, data_dir).snp_call, materialize=materialize)


def snp_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw genotype calls recoded to reference-allele dosages."""
    rec = g.recode(Tables(spark, data_dir).snp_call)
    return rec.select("hybrid", "snp", F.col("dosage").cast("int").alias("dosage"))


SNP_RECODE_SQL = f"select hybrid, snp, d::int as dosage from ({RECODED_SQL})"


def snp_missing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per marker and the missingness decision."""
    stats = g.marker_stats(g.recode(Tables(spark, data_dir).snp_call))
    return stats.select("snp", "n_hybrids", "missing_share", F.col("pass_missing").alias("kept"))


SNP_MISSING_FILTER_SQL = f"select snp, n as n_hybrids, share as missing_share, share <= 0.5 as kept from ({MISSING_SQL})"


def snp_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of markers passing missingness, nulls filled with the rounded marker mean."""
    rec = g.recode(Tables(spark, data_dir).snp_call)
    stats = g.marker_stats(rec)
    cells = g.impute(rec, stats.where("pass_missing"))
    return cells.select("hybrid", "snp", F.col("dosage").cast("int").alias("dosage"))


SNP_IMPUTE_SQL = f"select hybrid, snp, d::int as dosage from ({IMPUTED_SQL})"


def snp_maf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allele and minor-allele frequency per marker after imputation."""
    stats = g.marker_stats(g.recode(Tables(spark, data_dir).snp_call)).where("pass_missing")
    return stats.select("snp", "allele_freq", "maf", F.col("pass_maf").alias("kept"))


SNP_MAF_SQL = f"select snp, f as allele_freq, maf, maf >= 0.05 as kept from ({MAF_SQL})"


def ld_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of nearby marker pairs after quality filters."""
    qc = _qc(spark, data_dir)
    return qc.pairs.drop("pos_a", "pos_b")


LD_PAIRS_SQL = f"""select chr, snp_a, snp_b, distance, r, coalesce(abs(r) > 0.95, false) as linked
from ({PAIRS_SQL})"""


def ld_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markers kept by greedy linkage pruning."""
    return _qc(spark, data_dir).kept


LD_PRUNE_SQL = KEPT_SQL


def marker_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker map of the markers that survive quality control."""
    return g.marker_map(_qc(spark, data_dir).kept)


MARKER_MAP_SQL = f"""select snp, null::varchar as allele, chr, pos, null::double as cm from ({KEPT_SQL})"""


def marker_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markers per chromosome after the allele-frequency filter."""
    stats = g.marker_stats(g.recode(Tables(spark, data_dir).snp_call), g.DEFAULT_QC)
    return g.marker_density(stats.where("pass_maf"))


MARKER_DENSITY_SQL = f"""select chr, count(*) as n_markers from
  (select distinct snp, chr from ({MAF_CELLS_SQL})) group by chr"""


def genotype_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportions of dosages 0, 1 and 2 in the cleaned genotype matrix."""
    return g.genotype_frequencies(_qc(spark, data_dir).cleaned())


GENOTYPE_FREQUENCIES_SQL = f"""with k as ({KEPT_SQL}),
c as (select i.d::int as dosage from ({IMPUTED_SQL}) i where i.snp in (select snp from k))
select dosage, count(*) as n, count(*) / sum(count(*)) over () as share from c group by dosage"""


def genotype_qc_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean genotype calls and write the cleaned table and marker map.

    Writes ``<out>/genotype_clean`` (hybrid, snp, dosage) and
    ``<out>/marker_map``; ``out_dir`` defaults to a fresh folder under the
    session's checkpoint folder. Marker counts after each filter are logged.
    Returns the cleaned table read back from its files.
    """
    out = out_dir or work_path(spark, "genotype_qc")
    qc = _qc(spark, data_dir)
    qc.cleaned().write.mode("overwrite").parquet(f"{out}/genotype_clean")
    g.marker_map(qc.kept).write.mode("overwrite").parquet(f"{out}/marker_map")
    if qc.counts is not None:
        report = spark.createDataFrame(
            [(k, int(v)) for k, v in qc.counts.items()], "step string, n_markers long")
        report.coalesce(1).write.mode("overwrite").parquet(f"{out}/marker_counts")
        print("genotype QC marker counts: " + ", ".join(f"{k}={v}" for k, v in qc.counts.items()))
    return spark.read.parquet(f"{out}/genotype_clean")


GENOTYPE_QC_JOB_SQL = f"""with k as ({KEPT_SQL})
select i.hybrid, i.snp, i.d::int as dosage from ({IMPUTED_SQL}) i where i.snp in (select snp from k)"""
