"""Preparing a training corpus: from raw documents to a weighted mix.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps;
the last one returns the mix.  ``run`` writes every stage's result to the shared
folder and reads it back, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.contamination import find_contamination
from ledgerstar.llm.mixing import mix_sources
from ledgerstar.llm.near_texts import first_of_similar
from ledgerstar.llm.pieces import with_version
from ledgerstar.llm.quality import THRESHOLD, score_quality
from ledgerstar.llm.suffix_dedup import remove_repeated_text
from ledgerstar.llm.tables import corpus_table, saved


_USED = ("doc_id", "text", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage reads under names that none of them uses."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in _USED else f"_own_{i}")
                         for i, c in enumerate(docs.columns)])


def _own(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` again, from what ``_set_aside`` made of them."""
    return [F.col(c if c in _USED else f"_own_{i}").alias(c) for i, c in enumerate(docs.columns)]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are judged like a text without words, repeated rows alike.
    """
    scored = score_quality(_set_aside(docs), corpus_table(spark, tables_dir, "labels"))
    return scored.filter(F.col("score") >= THRESHOLD).select(*_own(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that of the smallest id.

    Different texts without words are all kept; rows equal in id and text count as one.
    """
    return first_of_similar(_set_aside(docs)).select(*_own(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take text out of each document that an earlier one has too.

    All rows stay, null texts as empty ones; a column n_chars is counted anew.
    """
    given = _set_aside(docs)
    cut = remove_repeated_text(given, [c for c in given.columns if c != "text"],
                               whole_characters=True)
    done = cut.withColumn("text", F.col("kept").cast("string")).select(*_own(docs))
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else done


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark; texts without words are clean."""
    found = find_contamination(_set_aside(docs), corpus_table(spark, tables_dir, "benchmark"))
    return found.filter(~F.col("contaminated")).select(*_own(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the final mix, with how often each is used.

    Adds size, source_size, target, copies and taken, but for those that ``docs`` has
    as columns of its own.  Texts without words are left out.
    """
    # Texts that share an id are told apart; rows equal in id, text and source are used alike.
    named = with_version(_set_aside(docs)).withColumn("_version", F.nullif("_version", F.lit(0)))
    key = {"_id": "doc_id", "_text": "_version", "_source": "source"}
    sizes = ["size", "source_size", "target"]
    chosen = mix_sources(spark, named, key=("doc_id", "_version")).filter("copies > 0") \
        .select(*[F.col(c).alias(k) for k, c in key.items()], *sizes, "copies", "taken") \
        .groupBy(*key, *sizes).agg(F.min("copies").alias("copies"), F.min("taken").alias("taken"))
    same = [F.col(c).eqNullSafe(F.col(k)) for k, c in key.items()]
    return named.join(chosen, same).select(
        *_own(docs), *[c for c in (*sizes, "copies", "taken") if c not in docs.columns])


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated text", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the documents table to the mix."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
