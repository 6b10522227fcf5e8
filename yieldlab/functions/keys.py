"""Column expressions that take apart the structured keys of the trial tables.

* environment ``LOC[_extra]_YYYY``: location = text before the first ``_``,
  year = last four characters;
* hybrid ``PARENT/TESTER``: tester = text after the last ``/``;
* marker ``S{chromosome}_{position}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_location(env: Column | str = "env") -> Column:
    """Text before the first underscore, or the whole key if there is none."""
    return F.substring_index(_c(env), "_", 1)


def env_year(env: Column | str = "env") -> Column:
    """Last four characters as an int; null unless they are four digits."""
    tail = F.right(_c(env), F.lit(4))
    return F.when(tail.rlike("^[0-9]{4}$"), tail.cast("int"))


def tester(hybrid: Column | str = "hybrid") -> Column:
    """Text after the last slash, or the whole name if there is none."""
    return F.substring_index(_c(hybrid), "/", -1)


def location_prefix(location: Column | str, n: int = 4) -> Column:
    """First ``n`` characters of a location code."""
    return F.substring(_c(location), 1, n)


_SNP_PATTERN = r"^S([0-9]+)_([0-9]+)$"


def snp_chromosome(snp: Column | str = "snp") -> Column:
    """Chromosome number of a marker named ``S{c}_{p}`` (null otherwise)."""
    return F.nullif(F.regexp_extract(_c(snp), _SNP_PATTERN, 1), F.lit("")).try_cast("int")


def snp_position(snp: Column | str = "snp") -> Column:
    """Base-pair position of a marker named ``S{c}_{p}`` (null otherwise)."""
    return F.nullif(F.regexp_extract(_c(snp), _SNP_PATTERN, 2), F.lit("")).try_cast("int")


def treatment_not_standard(treatment: Column | str = "treatment") -> Column:
    """0 for a treatment exactly 'Standard', else 1 (null counts as non-standard)."""
    return F.when(_c(treatment).eqNullSafe(F.lit("Standard")), F.lit(0)).otherwise(F.lit(1))
