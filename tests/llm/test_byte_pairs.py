"""The streaming byte-level encoder and decoder against the tokenizers library. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rangewise.llm import byte_pairs

PARTS = ["a", "A", " ", "  ", "\n", "'", "'s", "'ll", "1", "23", "==", "-----", "<|endoftext|>", "<|endo", "é", "日", "🙂", "\U00010ec5", "\x00", "the", " the", "ing"]


@pytest.fixture(scope="module")
def file(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    made = ["".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "\n\n", *made, *(t + draw.choice(["a", " ", "=", "ab", "日", "1", "\n"]) * 2000 + t for t in made[:25])]


def test_whole_texts_equal_the_library(spark, texts, file, library):
    rows = [(None if i == 3 else i, t, "clash") for i, t in enumerate([*texts, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(2)
    found = byte_pairs.encode_byte_pairs(docs, file)
    assert found.columns == ["doc_id", "ids", "decoded"] and found.count() == len(rows)
    for row in found.collect():
        ids = library.encode(rows[3 if row["doc_id"] is None else row["doc_id"]][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.encode_byte_pairs(docs.limit(0), file).count() == 0


@pytest.mark.parametrize("size", [1, 7, 300])
def test_any_pieces_of_a_text_give_the_same_ids(texts, file, library, size):
    merges = byte_pairs.worker_merges(file)
    for text in filter(None, texts):
        encoder, decoder = byte_pairs.Encoder(merges), byte_pairs.Decoder(merges)
        ids = b"".join(encoder.feed(text[at : at + size], at + size >= len(text)) for at in range(0, len(text), size))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(decoder.feed(ids[at : at + 4], at + 4 >= len(ids)) for at in range(0, len(ids), 4)) == text


def test_lookahead_suffices_in_the_smallest_windows(file, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "WINDOW", 0)
    merges, draw = byte_pairs.worker_merges(file), random.Random(2)
    for letters in ("ethaoinsrd", "-=*.#", "=", "th"):
        word = "".join(draw.choices(letters, k=6000))
        assert np.frombuffer(byte_pairs.Window(merges).feed(word.encode(), True), "<u4").tolist() == library.encode(word).ids


def test_lookahead_follows_chains_of_merges():
    assert byte_pairs.sufficient_lookahead([]) == 0
    assert byte_pairs.sufficient_lookahead([(b"a", b"b"), (b"c", b"a"), (b"d", b"ca")]) == 3  # a|b, then c|a, then d|ca
    with pytest.raises(ValueError):
        byte_pairs.sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])


def test_decoder_replaces_broken_characters(file, library):
    merges = byte_pairs.worker_merges(file)
    ids = [merges.byte_ids[b] for b in b"a\xf0\x9f\x99b\xff\xe6\x97"]
    assert byte_pairs.Decoder(merges).feed(np.array(ids, "<u4").tobytes(), True) == library.decode(ids)
