"""Removing lines that many of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpay.llm.columns import unused
from shiftpay.storage import written

# A line on more than this share of a site's pages is boilerplate.  Adverts rotate, so each is on
# few of the pages; lines of articles are only repeated by the few copies of a page.
RATIO = 0.005
MIN_PAGES = 5   # and it must be on at least this many


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: ``site``, ``lines``.

    Pages with equal text count once, so a page that was fetched many times
    doesn't turn its own text into boilerplate.  A page has few lines, and a
    line must be on a fixed share of the pages, so a site has few of them.
    """
    pages = (docs.filter(F.col("text").isNotNull())
             .select(F.col(site).alias("site"), F.xxhash64("text").alias("page"),
                     F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _key))
                     .alias("lines"))
             .dropDuplicates(["site", "page"]))
    # The page total travels with the lines: the null line stands for the page itself.
    counts = (pages.select("site", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "lines")).alias("line"))
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")))
    totals = counts.filter(F.col("line").isNull()).select(F.col("site").alias("of"), F.col("pages").alias("total"))
    return (counts.filter(F.col("line").isNotNull() & (F.col("pages") >= min_pages))
            .join(totals, F.col("site").eqNullSafe(F.col("of")))
            .filter(F.col("pages") > ratio * F.col("total"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def without_boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO,
                        min_pages: int = MIN_PAGES, count: str = "lines_dropped") -> DataFrame:
    """Drop boilerplate lines from column ``text``; column ``count`` tells how many, in place of one of that name.

    Lines are compared without surrounding blanks; blank lines stay.  The other
    lines keep their text and order.  A null text stays null, a text of nothing
    but boilerplate becomes empty, and a null site is a site like any other.
    Every row stays, with its other columns.
    """
    of, own, rest = (unused(docs, name) for name in ("_site", "_lines", "_kept"))
    found = written(boilerplate_lines(docs, site, ratio, min_pages)
                    .select(F.col("site").alias(of), F.col("lines").alias(own)), "boilerplate")
    known = F.coalesce(own, F.array().cast("array<bigint>"))
    lines = _lines(F.col("text"))
    kept = F.when(F.size(known) == 0, lines).otherwise(
        F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(known, _key(x))))
    return (docs.join(found, F.col(site).eqNullSafe(F.col(of)), "left")
            .withColumn(rest, kept)
            .select(*(F.array_join(rest, "\n").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != count),
                    F.coalesce(F.size(lines) - F.size(rest), F.lit(0)).alias(count)))
