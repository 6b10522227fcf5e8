"""Judge web captures by the list entries that were in force when they were fetched.

List entries are dated: each adds a pattern to a category or takes it off again. A
pattern's entries become validity intervals, which end where the next entry of the same
pattern and category begins. Patterns are hosts, which cover their subdomains, or a host
with the beginning of a path. Every capture looks up the patterns that could cover it by
equality and keeps the intervals that hold its time, so a later listing never reaches
back.

Captures without a host or a time match nothing and stay allowed. Entries without a
pattern or date are void, entries of one pattern, category and date count as added if any
of them adds. Extra columns are ignored, repeated captures each get their own result,
and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_url(url: Column) -> Column:
    """Host and path in lower case, without scheme, user, port, query, fragment and final slashes."""
    plain = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(plain, r"^[^/]*", 0), r"^.*@|:\d*$|\.+$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(plain, r"/.*$", 0), r"/+$", ""))


def covering_patterns(url: Column) -> Column:
    """The patterns that cover a normal URL: its host and parent domains, and its path's beginnings."""
    parts = F.split(url, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(domains, paths))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, category, valid_from, valid_to) from dated entries (pattern, category, listed, since).

    ``listed`` false takes the pattern off. An open interval has no ``valid_to``.
    """
    dated = (entries.select(normal_url(F.col("pattern")).alias("pattern"), "category", "listed", F.col("since").cast("timestamp"))
             .where("pattern <> '' and since is not null")
             .groupBy("pattern", "category", "since").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    order = Window.partitionBy("pattern", "category").orderBy("since")
    changes = dated.withColumn("before", F.lag("listed").over(order)).where("before is null or before <> listed")
    return (changes.withColumn("valid_to", F.lead("since").over(order)).where("listed")
            .select("pattern", "category", F.col("since").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture (page_id, url, fetched): the categories in force then, and whether it is allowed."""
    captures = captures.select("page_id", "url", F.col("fetched").cast("timestamp"))
    looked_up = (captures.select("url", "fetched").distinct()
                 .withColumn("pattern", F.explode(covering_patterns(normal_url(F.col("url"))))).where("pattern <> ''"))
    active = (F.col("fetched") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched") < F.col("valid_to")))
    hits = (looked_up.join(validity_intervals(entries), "pattern").where(active).groupBy("url", "fetched")
            .agg(F.array_join(F.array_sort(F.collect_set("category")), ",").alias("categories"),
                 F.max("valid_from").alias("latest_entry")))
    return (captures.join(hits, ["url", "fetched"], "left")
            .select("page_id", "url", "fetched", F.coalesce("categories", F.lit("")).alias("categories"), "latest_entry",
                    F.col("latest_entry").isNull().alias("allowed")))
