"""Removal of boilerplate lines by how many pages of their site repeat them.

Copies of a page would turn its own text into boilerplate, however much each is edited.  They
are told by their text: nearly all of it consists of lines that many pages have, while pages
that share a menu or a notice also have text of their own.  Only those count in the end.  All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, stored

# Share of a site's pages above which a line is boilerplate, and how many more pages it takes,
# so that a few pages of a small site don't make a rule.
BOILERPLATE_RATIO = 0.03
MARGIN = 4
# A page with this share of its text in repeated lines is a copy.
COPY_SHARE = 0.8


def _lines(text: str) -> Column:
    return F.split(text, "\n")


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _line_key(line: Column) -> Column:
    """A fingerprint of a line without the blanks around it; null for a blank line."""
    bare = _bare(line)
    return F.when(bare != "", F.xxhash64(bare))


def _repeated(lines: DataFrame, ratio: float, margin: float) -> DataFrame:
    """``site_key`` and ``line`` of the lines that more than their share of a site's pages have.

    ``lines`` has a row for each distinct line of a page.
    """
    pages = lines.select("site_key", "page").distinct().groupBy("site_key").agg(F.count(F.lit(1)).alias("pages"))
    return (lines.groupBy("site_key", "line").agg(F.count(F.lit(1)).alias("having")).where(F.col("having") > margin)
            .join(pages, "site_key").where(F.col("having") > margin + ratio * F.col("pages"))
            .select("site_key", "line"))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = BOILERPLATE_RATIO,
                      margin: float = MARGIN, copy_share: float = COPY_SHARE) -> DataFrame:
    """``site_key`` and ``boilerplate``, the fingerprints of each site's boilerplate lines.

    A line counts once for a page, and equal pages count as one.  Lines are counted twice: over
    all pages, and then over those that have text of their own, with less than ``copy_share`` of
    it in lines found repeated at first.  A page has few lines, so few lines of a site can pass,
    however large the site is.
    """
    site_key = F.coalesce(F.col(site).cast("string"), F.lit(""))
    own = F.transform(_lines("text"), lambda line: F.struct(_line_key(line).alias("line"),
                                                            F.length(_bare(line)).alias("size")))
    lines = stored(
        pages.where(F.col(text).isNotNull())
        .select(site_key.alias("site_key"), F.xxhash64(site_key, text).alias("page"), F.col(text).alias("text"))
        .select("site_key", "page", F.explode(F.array_distinct(F.filter(own, lambda part: part["line"].isNotNull())))
                .alias("part")).select("site_key", "page", "part.*").distinct(), "page_lines")
    first = stored(_repeated(lines, ratio, margin).withColumn("often", F.lit(True)), "repeated_lines")
    marked = lines.join(first, ["site_key", "line"], "left")
    copies = (marked.groupBy("site_key", "page")
              .agg(F.sum(F.when(F.col("often"), F.col("size")).otherwise(0)).alias("often"), F.sum("size").alias("size"))
              .where(F.col("often") >= copy_share * F.col("size")).select("site_key", "page"))
    return (_repeated(lines.join(copies, ["site_key", "page"], "left_anti"), ratio, margin)
            .groupBy("site_key").agg(F.collect_set("line").alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = BOILERPLATE_RATIO,
                     margin: float = MARGIN, copy_share: float = COPY_SHARE) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``; rows and other columns stay.

    A line is cut from every page of a site where it is on more than ``ratio`` of the pages with
    text of their own, and on ``margin`` pages beyond that.  Blank lines stay.  A page of
    boilerplate alone gets an empty text; null stays null.  Rows without a site form one site.
    A site whose pages are all mostly repeated lines keeps them.
    """
    found = stored(boilerplate_lines(pages, site, text, ratio, margin, copy_share), "boilerplate")
    whole = pages.select(F.struct("*").alias("page"),
                         F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site_key"))
    marked = whole.join(found, "site_key", "left")
    kept = F.filter(_lines(f"page.{text}"),
                    lambda line: ~F.coalesce(F.array_contains("boilerplate", _line_key(line)), F.lit(False)))
    cleaned = F.when(F.col("boilerplate").isNull(), F.col(f"page.{text}")).otherwise(F.array_join(kept, "\n"))
    return marked.select(*[(cleaned if c == text else F.col(f"page.`{c}`")).alias(c) for c in pages.columns])


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    documents = read_table(spark, source_dir, "documents")
    return drop_boilerplate(documents.select("doc_id", "source", "text"))
