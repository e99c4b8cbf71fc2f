"""Main text of web pages, cleaned with a style tree for each site.

The element trees of all pages of a host are merged.  For every element of the
merged tree, two measures tell how much it matters: how varied its inner
markup is over the pages (presentation), and how far its texts are each
limited to few pages (content).  Elements that look and read the same all over
a site are notices, slogans and the like, and are removed from each page.

Elements that are menus, adverts, forms and so on by name are removed anyway.
Where a page marks its article, only the article counts, and its elements count
as somewhat more important than others.  Copies of a page count as one page, so
that articles stay whole on sites that carry many copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.page_blocks import Block, page_blocks
from feedlens.llm.text_bytes import slices
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


DAMPING = 0.9
LEAST_IMPORTANCE = 0.2
LEAST_PAGES = 5
ARTICLE_IMPORTANCE = 0.1


def site_of(url: Column) -> Column:
    """Host of an address in lower case; empty for none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def own_blocks(html: str | None) -> tuple[list[Block], list[Block]]:
    """Blocks that may be a page's own text, and all blocks that are not apart by name.

    The first are those of the article, if the page marks one.
    """
    blocks = [block for block in page_blocks(html or "") if not block.apart]
    return [block for block in blocks if block.main] or blocks, blocks


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every element of each site: ``site, path, pages, importance``.

    ``pages`` holds ``site, html``.  The importance lies between 0 and 1; an
    element found on one page only has 1.  Pages with the same own text count
    as one.
    """
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            rows = []
            for site, html in zip(part.column("site").to_pylist(), part.column("html").to_pylist()):
                own, blocks = own_blocks(html)
                page = blake2b("\n".join(block.text for block in own).encode(), digest_size=8).digest()
                page = int.from_bytes(page, "little", signed=True)
                met: set[int] = set()
                for path, style, text, main in dict.fromkeys(
                        (b.path, b.style, crc32(b.text.encode()), b.main) for b in blocks):
                    rows.append((site, page, path, style, text, main, path not in met))
                    met.add(path)
            if rows:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.string(), *[pa.int64()] * 4, pa.bool_(), pa.bool_()))],
                    names=["site", "page", "path", "style", "text", "main", "first"])

    found = pages.mapInArrow(
        elements, "site string, page long, path long, style long, text long, main boolean, first boolean").distinct()
    texts = found.groupBy("site", "path", "style", "text").agg(
        F.count("*").alias("n"), F.count_if("first").alias("pages"), F.max("main").alias("main"))
    styles = texts.groupBy("site", "path", "style").agg(
        F.sum("n").alias("n"), F.sum("pages").alias("pages"), F.count("*").alias("texts"),
        F.sum(F.log("n")).alias("spread"), F.max("main").alias("main"))
    # Entropies to the base of the number of pages: n log n sums give the one of the styles.
    return (styles.groupBy("site", "path").agg(
                F.sum("pages").alias("pages"), F.sum("n").alias("n"), F.count("*").alias("styles"),
                F.sum(F.col("n") * F.log("n")).alias("n_log_n"),
                (F.sum("spread") / F.sum("texts")).alias("spread"), F.max("main").alias("main"))
            .withColumn("base", F.log(F.greatest("pages", F.lit(2))))
            .withColumn("presentation", F.least(F.lit(1.0), (F.log("n") - F.col("n_log_n") / F.col("n")) / F.col("base")))
            .withColumn("content", F.greatest(F.lit(0.0), 1 - F.col("spread") / F.col("base")))
            .withColumn("kept", F.pow(F.lit(DAMPING), "styles"))
            .withColumn("importance", F.when(F.col("pages") == 1, 1.0).otherwise(
                (1 - F.col("kept")) * F.col("presentation") + F.col("kept") * F.col("content")))
            .select("site", "path", "pages", F.when(F.col("main"), ARTICLE_IMPORTANCE + (1 - ARTICLE_IMPORTANCE)
                                                    * F.col("importance")).otherwise(F.col("importance")).alias("importance")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    White space within a block becomes one space and blocks are joined by line
    ends.  A page without any text of its own, or with NULL html, has an empty
    text.  Pages with NULL url form one site.
    """
    pages = pages.select("page_id", "url", "html").withColumn("site", site_of(F.col("url")))
    # Once written, the table's size is known: if it is small it is broadcast, and no page is shuffled.
    path = new_work_path(pages.sparkSession, "site-noise")
    (style_tree(pages.select("site", "html"))
     .where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES))
     .groupBy("site").agg(F.collect_list("path").alias("noise")).write.parquet(path))
    noise = pages.sparkSession.read.schema("site string, noise array<bigint>").parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = []
            for html, noise in zip(part.column("html").to_pylist(), part.column("noise").to_pylist()):
                dropped = set(noise or ())
                own = own_blocks(html)[0]
                kept = [block for block in own if block.path not in dropped]
                # An article that repeats as a whole is a near copy, not a notice.
                texts.append("\n".join(block.text for block in kept or own if kept or block.main))
            yield pa.record_batch({
                "page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(text) for text in texts], pa.int64())})

    return (pages.join(noise, "site", "left").select("page_id", "url", "html", "noise")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(table_path(tables_dir, "pages")))
