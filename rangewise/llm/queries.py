"""The operators over whole tables of a folder (``documents``, ``pages``, ``embeddings``).

Each function takes the session and the folder. Vocabulary files come from the folder
``tokenizers``, by default the one that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.llm.byte_pairs import encode_byte_pairs
from rangewise.llm.language import fit_languages, identify_languages
from rangewise.llm.lattice import score_texts
from rangewise.llm.minhash import near_duplicates
from rangewise.llm.mixing import mix_sources
from rangewise.llm.pieces import encode_pieces
from rangewise.llm.quality import measure_quality
from rangewise.llm.storage import new_folder
from rangewise.llm.token_counts import count_edited_tokens, masking_edits
from rangewise.llm.token_files import read_token_files, write_token_files
from rangewise.llm.vectors import near_vectors
from rangewise.llm.warc import archive_pages, read_archives

ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _file(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> F.Column:
    """A document's fold by the checksum of its id, for held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number of sentencepiece ids of each document, with digests of the ids and of their decoding."""
    encoded = encode_pieces(_table(spark, data_dir, "documents"), _file(tokenizers, "piece_bpe_32k.model"))
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_file_contents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files and list what the files hold."""
    folder = new_folder(spark)
    write_token_files(_table(spark, data_dir, "documents"), folder, _file(tokenizers, "word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression ratios and verdict of each document."""
    return measure_quality(_table(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors of equal label with a cosine of at least 0.93."""
    return near_vectors(_table(spark, data_dir, "embeddings"), threshold=0.93)


def text_likelihoods(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probability of each document, learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents")
    scores = score_texts(docs, _fold(10) != 0, _file(tokenizers, "piece_bpe_32k.model"))
    return scores.withColumn("held_out", _fold(10) == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives with a record index and list the records read back."""
    folder = new_folder(spark)
    archive_pages(_table(spark, data_dir, "pages"), folder, ARCHIVE_DATE)
    return read_archives(spark, folder).drop("payload").withColumnRenamed("key", "page_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 per cent alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), size=4, percent=80)


def masked_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document before and after its addresses, keys and long numbers are masked."""
    return count_edited_tokens(masking_edits(_table(spark, data_dir, "documents")), _file(tokenizers, "byte_bpe_50k.tiktoken"))


def byte_pair_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number of byte-level BPE ids of each document, with digests of the packed ids and of their decoding."""
    encoded = encode_byte_pairs(_table(spark, data_dir, "documents"), _file(tokenizers, "byte_bpe_50k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
