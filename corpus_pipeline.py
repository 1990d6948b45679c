"""From raw documents to an encoded training corpus, in five stages that are each written and reread.

Every stage takes ``(spark, docs, data_dir)`` and returns the columns of ``docs``, all but the last:

1. languages: documents without a clear language go
2. quality: documents that are too short, too repetitive or incompressible go
3. near duplicates: one document of each group stays
4. mix: blocks of words are drawn so that the sources meet their target weights; each row is a whole block of one source
5. encoding: the texts of the blocks become sentencepiece ids

An empty table passes through all stages. A null text has no language and goes in the first one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.llm.language import fit_languages, identify_languages
from rangewise.llm.minhash import near_duplicates
from rangewise.llm.mixing import make_mix
from rangewise.llm.pieces import encode_pieces
from rangewise.llm.quality import measure_quality
from rangewise.llm.storage import written

#: Words of a block of the mix.
CONTEXT_WORDS = 512


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as keys of an operator, so that its verdict needs no join."""
    return docs.select(F.struct("*").alias("row"), F.col("text"))


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is clear; the languages are those that label some of them."""
    return identify_languages(_rows(docs), fit_languages(docs), key="row").where("accepted").select("row.*")


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return measure_quality(_rows(docs), key="row").where("kept").select("row.*")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of each id."""
    kept = near_duplicates(docs, size=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The blocks of a mix whose sources meet their target weights, as long as a training context.

    A text holds the words of a block in order, with a line break where a document ends. All columns but
    ``text`` and ``n_chars`` are those of the document with which the block begins.
    """
    blocks = make_mix(docs, block_words=CONTEXT_WORDS).blocks
    text = F.array_join(F.transform("parts", lambda part: part["row"]["text"]), "\n")
    mixed = blocks.select(F.col("parts")[0]["row"].alias("row"), text.alias("text")).select("row.*", F.col("text").alias("joined"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("joined").cast(docs.schema["n_chars"].dataType))
    return mixed.withColumn("text", F.col("joined")).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sentencepiece ids of every text of the mix."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("languages", languages),
    ("quality", quality),
    ("near duplicates", near_duplicate_groups),
    ("mix", mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
