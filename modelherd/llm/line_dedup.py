"""Boilerplate lines: lines that a large share of one site's pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelherd.llm.near_duplicates import near_duplicates
from modelherd.llm.scratch import written

OWN_WORDS = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda x: x != ""))


def _near_copies(pages: DataFrame, text: str) -> DataFrame:
    """(page, group): the hash of every text that has near copies, and their group."""
    plain = [F.col(f"`{c}`") for c, kind in pages.dtypes if "<" not in kind and kind != "variant"]
    found = near_duplicates(pages.select(F.xxhash64(*plain).alias("row"), F.col(f"`{text}`").alias("text")), id_column="row", text_column="text")
    found = written(found.where("n_shingles > 0").groupBy(F.col("text_hash").alias("page")).agg(F.xxhash64(F.first("group")).alias("group")), "page-groups")
    return written(found.join(written(found.groupBy("group").count().where("count > 1").select("group"), "copied-groups"), "group"), "near-copies")


def _common_lines(known: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """(host, lines): the lines over ``ratio`` of a host's pages, where those of one ``group`` are one page."""
    total = known.select("host", F.coalesce("group", "page").alias("page")).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    each = known.select("host", "group", F.explode("lines").alias("line"))
    once = each.where("group is null").unionByName(each.where("group is not null").distinct())
    found = once.groupBy("host", "line").agg(F.count("*").alias("holding")).where(F.col("holding") >= least_pages)
    return written(found.join(total, "host").where(F.col("holding") > ratio * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("lines")), "common-lines")


def boilerplate_lines(pages: DataFrame, host: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """(host, lines): per host the keys of its boilerplate lines.

    A host with P pages of L lines on average has at most L / ``ratio`` of them, whatever P.
    Near copies count as one page. Pages can also be alike only because boilerplate makes up
    most of them: one that says something else than the first of its group outside the common
    lines, in ``OWN_WORDS`` words or more, counts by itself.
    """
    source = pages.select(F.col(f"`{host}`").alias("host"), F.col(f"`{text}`").alias("text")).where("host is not null and text is not null")
    lines = F.filter(F.split(F.col("text"), "\n"), lambda x: F.trim(x) != "")
    known = written(source.select("host", F.xxhash64("text").alias("page"), F.array_distinct(F.transform(lines, _line_key)).alias("lines"))
                    .groupBy("host", "page").agg(F.first("lines").alias("lines")), "page-lines")
    copies = _near_copies(pages, text)
    grouped = known.join(copies, "page", "left")
    apart = _common_lines(known.withColumn("group", F.lit(None).cast("long")), ratio, least_pages)
    together = _common_lines(grouped, ratio, least_pages)
    unsure = apart.join(together.select("host", F.col("lines").alias("sure")), "host", "left").select(
        "host", F.col("lines").alias("common"), F.array_except("lines", F.coalesce("sure", F.array().cast("array<bigint>"))).alias("unsure"))
    unsure = written(unsure.where(F.size("unsure") > 0), "unsure-lines")
    if unsure.isEmpty():
        return together
    members = written(known.join(copies, "page").join(unsure, "host").where(F.arrays_overlap("lines", "unsure")).select("host", "page", "group"), "unsure-pages")
    rest = F.filter(lines, lambda x: ~F.array_contains("common", _line_key(x)))
    texts = source.withColumn("page", F.xxhash64("text")).join(members, ["host", "page"]).join(unsure.select("host", "common"), "host")
    texts = written(texts.select("host", "page", "group", _words(F.col("text")).alias("words"), _words(F.array_join(rest, "\n")).alias("own"))
                    .dropDuplicates(["host", "page"]), "unsure-words")
    first = written(texts.groupBy("host", "group").agg(F.min_by("words", "page").alias("first")), "first-words")
    new = F.size(F.array_except("own", "first"))
    single = texts.join(first, ["host", "group"]).where((new >= OWN_WORDS) & (2 * new >= F.size("own"))).select("host", "page", F.lit(True).alias("single"))
    grouped = grouped.join(written(single, "single-pages"), ["host", "page"], "left").withColumn("group", F.when(F.col("single").isNull(), F.col("group")))
    return _common_lines(grouped, ratio, least_pages)


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.05, least_pages: int = 5,
                     dropped: str | None = None) -> DataFrame:
    """``pages`` without the lines that over ``ratio`` of their host's pages contain.

    Lines are compared without surrounding spaces. Equal texts and near copies of a
    host count as one page, so the lines of a much-copied page are not taken for boilerplate,
    and a line on fewer than ``least_pages`` pages never is. All rows, columns and blank lines stay; ``dropped``
    names a new column for the number of lines that went. Pages with a null host or text
    are left as they are (``dropped`` is 0).
    """
    known = boilerplate_lines(pages, host, text, ratio, least_pages)  # written, so its true size decides how it is joined
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
    body = F.col("page").getField(text)
    joined = rows.join(known, F.col("page").getField(host) == known["host"], "left")
    lines = F.split(body, "\n")
    kept = F.when(F.col("lines").isNull(), lines).otherwise(F.filter(lines, lambda x: ~F.array_contains("lines", _line_key(x))))
    out = joined.select("page", kept.alias("kept"), F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).alias("gone"))
    columns = [F.array_join("kept", "\n").alias(c) if c == text else F.col("page").getField(c).alias(c) for c in pages.columns]
    return out.select(*columns, *([F.col("gone").alias(dropped)] if dropped else []))
