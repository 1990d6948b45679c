"""Language of texts by compression: the language whose sample text helps most to compress it.

Each language gives a raw-content dictionary for zstandard. A text is compressed in chunks with
every dictionary, and the smallest total decides. Where the runner-up is almost as small, measured
against the size of the text, it is rejected: its language is unknown or it holds several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rangewise.llm.storage import with_key
from rangewise.llm.words import slices

SAMPLE_DOCS = 300
DICTIONARY_BYTES = 60_000
CHUNK_CHARS = 4_000
LEVEL, SHORTEST_MATCH = 6, 4
#: The least lead over the runner-up, as a share of the compressed size. Most texts in one known language lead by 0.1 and more.
LEAST_MARGIN = 0.05
UNKNOWN = "und"
#: ASCII white space counts as a space; other ASCII characters that aren't letters are left out, as layout is no language.
_TO_SPACE = bytes(32 if c in b"\t\n\v\f\r" else c for c in range(256))
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and chr(c) not in " \t\n\v\f\r")


def _letters(text: str) -> bytes:
    return text.lower().encode().translate(_TO_SPACE, _NO_LETTERS)


def fit_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    sample_docs: int = SAMPLE_DOCS, dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled``, made of at most ``sample_docs`` of its texts.

    The sample is bounded and the same in every run: the texts with the smallest hash of their key.
    The texts that a language has in the sample share ``dictionary_bytes`` equally. Each gives a
    stretch at a place set by the hash, as many texts begin alike. Rows without text or language are
    passed over; without any row left there are no languages. ``labelled`` is read twice.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "text")
    usable = labelled.select(labelled[key].alias("key"), labelled[text].alias("text"), labelled[lang].alias("lang"))
    usable = usable.where("lang is not null and text rlike '[\\\\p{L}]'")
    share = F.greatest(F.lit(1), F.floor(dictionary_bytes / F.least("texts", F.lit(sample_docs)))).cast("int")
    begin = F.pmod(F.xxhash64("key", F.lit("begin")), F.greatest(F.length("text") - F.col("share"), F.lit(0)) + 1).cast("int")
    rows = (
        usable.join(F.broadcast(usable.groupBy("lang").agg(F.count("*").alias("texts"))), "lang")
        .withColumn("share", share)
        .select("key", "lang", F.substring("text", begin + 1, F.col("share")).alias("text"))
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= sample_docs)
        .orderBy("lang", "n")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return {k: _letters("\n".join(v))[-dictionary_bytes:].rjust(8) for k, v in samples.items()}


_workers: dict[int, list[zstandard.ZstdCompressor]] = {}


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    number = hash(tuple(dictionaries.items()))
    if number not in _workers:
        _workers.clear()
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=CHUNK_CHARS, dict_size=DICTIONARY_BYTES, min_match=SHORTEST_MATCH,
            write_checksum=False, write_content_size=False, write_dict_id=False,
        )
        own = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in dictionaries.values()]
        for d in own:
            d.precompute_compress(compression_params=settings)
        _workers[number] = [zstandard.ZstdCompressor(dict_data=d, compression_params=settings) for d in own]
    return _workers[number]


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], least_score: float = 0.6, key: str = "doc_id", text: str = "text",
    least_margin: float = LEAST_MARGIN,
) -> DataFrame:
    """The language of every whole text: the key, ``lang_pred``, ``score`` and ``accepted``.

    ``score`` weighs each language by two to the power of minus the bytes that it needs beyond the
    smallest, so 0.5 is a tie of two. Texts below ``least_score`` aren't accepted, nor those where the
    runner-up needs less than ``least_margin`` more, as a share of the smallest size. A null text, one
    without a letter, or any text when there are no languages, gives ``und``, score 0, not accepted.
    Equal sizes go to the first language by name. Repeated rows are judged alike.
    """
    names = sorted(dictionaries)
    ordered = {k: dictionaries[k] for k in names}
    shared = docs.sparkSession.sparkContext.broadcast(ordered)
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value)
        for batch in slices(batches, "text"):
            found, scores, clear = [], [], []
            for content in batch.column("text").to_pylist():
                content = content or ""
                if not compressors or not any(map(str.isalpha, content)):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    clear.append(False)
                    continue
                chunks = [_letters(content[i : i + CHUNK_CHARS]) for i in range(0, len(content), CHUNK_CHARS)]
                sizes = np.array([sum(len(c.compress(x)) for x in chunks) for c in compressors])
                weights = 0.5 ** (sizes - sizes.min()).clip(max=1000.0)
                found.append(names[int(sizes.argmin())])
                scores.append(float(1 / weights.sum()))
                clear.append(len(sizes) == 1 or np.partition(sizes, 1)[1] >= (1 + least_margin) * sizes.min())
            score = pa.array(scores, pa.float64())
            accepted = pa.array([bool(c and s >= least_score) for c, s in zip(clear, scores)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(found, pa.string()), score, accepted], names=["key", "lang_pred", "score", "accepted"]
            )

    return rows.mapInArrow(run, with_key(rows, "lang_pred string, score double, accepted boolean")).withColumnRenamed("key", key)
