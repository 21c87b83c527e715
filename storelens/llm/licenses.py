"""Licence scan by digest lookup.

A text and the known licences are brought to one canonical form: lower case, without copyright
statements, spaces and punctuation, with one spelling of words that have several and one name for
the parties that each project fills in.  The SHA-256 digests of whole canonical texts are then joined
by hash.  A document is looked up as a whole, for licence
files, and line by line, for the notice that an article or a source file carries in one line.

Everything runs as built-in Spark functions.  The known digests are a short list in the library,
so the join broadcasts them; lines are dropped by it before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.license_texts import EQUIVALENT_SPELLINGS, EQUIVALENT_WORDINGS, LICENSES, TEXT_DIGESTS
from storelens.sources.tables import read_table

# Words that follow "copyright" inside licence texts, where a line may begin with it.
_GOES_ON = (r"(?:and|are|assignment|disclaimer|doctrines|for|holders?|if|in|information|interests?|is|laws?|licen[cs]es?|notices?|of|on|or|owners?|"
            r"ownership|permission|resulting|retained|rights?|statements?|status|terms|to|treaty|the (?:library|program|software))\b")
# What a copyright statement on the same line ends before.
_NOTICE = (r"\b(?:(?:this (?:project|work) is )?licen[cs]ed under|released under|this source code form|permission (?:is hereby|to use)|"
           r"redistribution and use|everyone is permitted|(?:the )?(?:apache|bsd|isc|mit) licen[cs]e)\b")
COPYRIGHT_STATEMENT = (
    r"(?m)(?:\bcopyright[ \t:,]*(?:\(c\)|©|[\[{<]?(?:yyyy|year|[0-9]{4})\b)|\(c\)[ \t]*(?:copyright\b|[0-9]{4}\b)|©"
    rf"|^[^\p{{L}}\p{{N}}\n]*copyright[ \t]+(?!{_GOES_ON})\p{{L}}).*?(?={_NOTICE}|$)")


def _common_wordings(text: Column) -> Column:
    for wording, common in EQUIVALENT_WORDINGS:
        text = F.regexp_replace(text, wording, common)
    return text


def canonical(text: Column) -> Column:
    """Only the letters and digits of the canonical form, and its line breaks."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_STATEMENT, "")
    for spelling, common in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return _common_wordings(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", ""))


def _whole(text: Column) -> Column:
    """The digest of a canonical text; wordings may go over its line breaks."""
    return F.sha2(_common_wordings(F.replace(text, F.lit("\n"), F.lit(""))), 256)


def text_digest(text: Column) -> Column:
    """The digest by which a whole text is looked up, as in ``TEXT_DIGESTS``."""
    return _whole(canonical(text))


def known_digests(spark: SparkSession, licenses: dict[str, list[str]] = LICENSES, digests: dict[str, list[str]] = TEXT_DIGESTS) -> DataFrame:
    """``license, digest`` of every known text, and of the long ones that are known by digest alone."""
    def rows(known: dict[str, list[str]], column: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(x).alias(column)) for name, xs in known.items() for x in xs))
        return spark.range(1).select(F.inline(pairs))

    return rows(licenses, "text").select("license", text_digest(F.col("text")).alias("digest")).union(rows(digests, "digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, license, line``: each known licence in ``docs``.

    ``line`` counts from 0; it is null where the whole document is the licence.  A document of one
    line that is a licence has a row for either.  Documents without a licence, null and empty texts
    have no row; repeated document rows each have theirs.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), canonical(F.col(text_col)).alias("text"))
    whole = F.struct(F.lit(None).cast("int").alias("line"), _whole(F.col("text")).alias("digest"))
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.sha2(x, 256).alias("digest")))
    units = texts.select("id", F.explode(F.concat(F.array(whole), lines)).alias("unit"))
    return (units.join(F.broadcast(known), F.col("unit.digest") == known["digest"])
            .select(F.col("id").alias(id_col), "license", F.col("unit.line").alias("line")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text or notice in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"), known_digests(spark))
