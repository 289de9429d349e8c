"""Boilerplate lines: lines that stand on too large a share of one site's pages.

For every site the pages that contain a line are divided by the site's page total; lines above
the ratio are removed from the site's pages. Lines are compared without surrounding white space,
through a 64-bit hash; blank lines stay and count as nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import present, staged

LINE_KEYS = r"transform(split(_text, '\n'), l -> xxhash64(trim(BOTH ' \t\r' FROM l)))"


def boilerplate_lines(docs: DataFrame, site: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """(_site, _drop): for each site the hashes of its boilerplate lines.

    A site has at most (lines per page / ratio) such lines, which bounds the arrays.
    """
    pages = docs.select(present(site).alias("_site"), F.col(text).alias("_text"))
    totals = pages.groupBy("_site").agg(F.count(F.lit(1)).alias("_total"))
    blank = F.xxhash64(F.lit(""))
    seen = (
        pages.select("_site", F.explode(F.array_distinct(F.expr(LINE_KEYS))).alias("_line"))
        .groupBy("_site", "_line")
        .agg(F.count(F.lit(1)).alias("_pages"))
        .where((F.col("_pages") >= min_pages) & (F.col("_line") != blank))
    )
    common = staged(seen, "frequent-lines").join(staged(totals, "site-pages"), "_site")
    common = common.where(F.col("_pages") > F.col("_total") * ratio)
    return common.groupBy("_site").agg(F.collect_list("_line").alias("_drop"))


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.001, min_pages: int = 10
) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and their number in n_dropped_lines.

    A line is boilerplate where it stands on more than ``ratio`` of the site's pages and on at least
    ``min_pages`` of them, so a site with few pages loses nothing. Repeated passages often stand on
    a few percent of a site's pages or less, which the default ratio covers. Repeats inside one page
    count once. A NULL site is a site of its own; a NULL text stays NULL with nothing dropped. An existing
    column n_dropped_lines is replaced.
    """
    # The site table is staged, so it is broadcast only if it is small; otherwise pages are shuffled.
    drops = staged(boilerplate_lines(docs, site, text, ratio, min_pages), "boilerplate")
    kept = [c for c in docs.columns if c != "n_dropped_lines"]
    marked = (
        docs.select(*kept, present(site).alias("_site"), F.col(text).alias("_text"))
        .join(drops, "_site", "left")
        # The page's own part of the site's lines is found by hashing, so a long list costs each page one pass.
        .withColumn("_hits", F.array_intersect(F.expr(LINE_KEYS), "_drop"))
        .withColumn(
            "_keep",
            F.expr(
                r"""if(_hits is null or size(_hits) = 0, null,
                filter(split(_text, '\n'),
                       l -> not array_contains(_hits, xxhash64(trim(BOTH ' \t\r' FROM l)))))"""
            ),
        )
    )
    cleaned = F.when(F.col("_keep").isNull(), F.col("_text")).otherwise(F.array_join("_keep", "\n"))
    dropped = F.when(F.col("_keep").isNull(), 0).otherwise(F.size(F.split("_text", "\n")) - F.size("_keep"))
    return marked.select(
        *[cleaned.alias(text) if c == text else F.col(c) for c in kept], dropped.alias("n_dropped_lines")
    )
