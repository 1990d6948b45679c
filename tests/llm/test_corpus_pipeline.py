"""Stages of the corpus pipeline. All texts are made up for the tests."""

import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from rangewise.llm import mixing
from rangewise.llm.storage import written

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(sizes: list[int]) -> list[str]:
    draw = random.Random(3)
    return [" ".join("".join(draw.choices("abcdeghinorst", k=5)) for _ in range(n)) for n in sizes]


def test_mix_meets_its_targets_with_a_very_long_document(spark):
    texts = _texts([30_000, *[200] * 120])
    rows = [(i, t, "en", "a" if i == 0 else "abc"[i % 3], len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    targets = {"abc"[int(r["key"]) % 3]: r["target"] for r in mixing.make_mix(docs).documents.collect()}
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    size = corpus_pipeline.CONTEXT_WORDS
    words, long, short = dict.fromkeys("abc", 0), 0, 0
    for r in mixed.collect():
        assert r["n_chars"] == len(r["text"])
        # A block is made of whole stretches of documents of its source, in their order.
        stretches = r["text"].split("\n")
        assert all(any(s in t for t in texts) for s in stretches) and stretches[0] in texts[r["doc_id"]]
        own = r["text"].split()
        short += len(own) != size
        words[r["source"]] += len(own)
        long += sum(len(s.split()) for s in stretches if s in texts[0])
    assert short <= 2 * len(words)  # the last block of a source, at most twice
    assert all(abs(words[k] - targets[k]) <= size for k in words)
    assert abs(long / 30_000 - targets["a"] / 38_000) < 0.1  # the long document is taken as often as its source


def test_blocks_of_the_mix_are_encoded_whole(spark, tokenizers):
    texts = _texts([700, 40, 1_500, 3])
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], COLUMNS)
    mixed = written(corpus_pipeline.mix(spark, docs, ""))
    library = SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    expected = sorted(library.encode(r["text"]) for r in mixed.collect())
    assert expected and expected == sorted(list(r["ids"]) for r in corpus_pipeline.encoding(spark, mixed, "").collect())
