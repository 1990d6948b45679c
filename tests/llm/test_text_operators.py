"""Operators on texts against plain Python and the tokenizer libraries. All texts are made up for the tests."""

import base64
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rangewise.llm import language, lattice, mixing, minhash, pieces, quality, segments, storage, token_counts, token_files, words

WORD = re.compile(words.WORD)
ODD = [None, "", " ", "  x", "a b", "a b ", "line\nline\n\nline\n", "\x00nul\x1f sep", "é ß 日本語 🙂▁mark", "<s> </s> <|endoftext|>", "A" * 3000, "tab\there\r\nend"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeghinorst", k=draw.randint(1, 9))) for _ in range(400)]
    texts = [*ODD, *(" ".join(draw.choices(vocabulary, k=draw.randint(1, 300))) + draw.choice([".", "\n", "  "]) for _ in range(60))]
    for text in texts[20:30]:  # near copies and exact copies
        changed = text.split(" ")
        changed[-1] = "changed"
        texts += [" ".join(changed), text]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_pieces_equal_the_library(docs, texts, empty, tokenizers):
    file = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = pieces.encode_pieces(docs, file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["ids"] == library.encode(texts[r["doc_id"]])
        assert r["decoded"] == library.decode(r["ids"])
    assert pieces.encode_pieces(empty, file).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty, tokenizers):
    file, folder = f"{tokenizers}/word_bpe_49k.json", storage.new_folder(spark)
    token_files.write_token_files(docs, folder, file, end_id=1)
    library, start = Tokenizer.from_file(file), 0
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r["key"] for r in rows] == sorted(texts)
    for r in rows:
        want = library.encode(texts[r["key"]], add_special_tokens=False).ids + [1]
        assert np.frombuffer(r["ids"], "<u4").tolist() == want and (r["start"], r["n_tokens"]) == (start, len(want))
        start += len(want)
    folder = storage.new_folder(spark)
    token_files.write_token_files(empty, folder, file, end_id=1)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_ranks_of_every_length_are_packed():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    control, data = token_files.pack(ranks)
    assert len(data) == 1 + 1 + 2 + 2 + 3 + 4 + 4
    assert (token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(ranks)) == ranks).all()


def test_quality_counts(docs, texts, empty):
    for r in quality.measure_quality(docs).collect():
        text = texts[r["doc_id"]]
        own = WORD.findall(text)
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        often = Counter(runs)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeated = len({i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)})
        want = len(own), sum(map(len, own)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), repeated
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(own) < 50 or 100 * repeated > 50 * len(own)) and not (r["kept"] and r["base_failed"])
    assert quality.measure_quality(empty).count() == 0


def test_quality_rejects_repetition_and_noise(spark):
    draw = random.Random(2)
    noise = " ".join(base64.b64encode(draw.randbytes(60)).decode() for _ in range(90))  # encoded random bytes, as in a data dump
    lines = "\n".join(f"{i:02d} the same long line of words again with nothing new in it at all" for i in range(99))
    rows = spark.createDataFrame([(0, noise), (1, lines)], "doc_id long, text string")
    assert not any(r["kept"] for r in quality.measure_quality(rows).collect())


def test_quality_tells_random_characters_from_prose(spark):
    # Noise and clean prose of the same lengths, all made up: clean texts draw common words by rank, as languages do.
    draw = random.Random(6)
    spread = lambda letters, low, high: lambda: "".join(draw.choices(letters, k=draw.randint(low, high)))
    hexadecimal, latin = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    kinds = {"letters": spread(latin, 2, 9), "hex": spread(hexadecimal, 8, 8), "hex bytes": spread(hexadecimal, 2, 2), "long hex": spread(hexadecimal, 32, 32)}
    for name, letters in {"latin": "eeeetttaaooiinnsshrrdlucmfgpwyb", "cyrillic": "оооееаааиинннттссрвлкмдпуяыьгзбчйх"}.items():
        vocabulary = [spread(letters, 2, 9)() for _ in range(8_000)]
        ranks = [1 / (i + 3) for i in range(8_000)]
        kinds[name] = lambda vocabulary=vocabulary, ranks=ranks: draw.choices(vocabulary, ranks)[0]
    rows = []
    for size in (3_100, 5_000, 9_000, 17_000, 40_000):
        for kind, word in kinds.items():
            text = ""
            while len(text) < size:
                text += word() + " "
            rows.append((f"{kind} {size}", text))
    got = {r["doc_id"]: r["kept"] for r in quality.measure_quality(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {k for k, kept in got.items() if kept} == {k for k in got if k.split()[0] in ("latin", "cyrillic")}


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(own[j : j + 4]) for j in range(len(own) - 3)} or ({tuple(own)} if own else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        break
    found = minhash.near_duplicates(docs, size=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert minhash.near_duplicates(empty).count() == 0


def test_mix_meets_its_targets(docs, texts, empty):
    rows = mixing.mix_sources(docs, share=1.5).collect()
    again = mixing.mix_sources(docs.repartition(5), share=1.5).collect()
    assert sorted(rows) == sorted(again) and len(rows) == len(texts)
    sizes = {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert all(r["size"] == sizes[r["doc_id"]] and r["taken"] <= 2 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        own = by_source.setdefault("null" if r["doc_id"] % 9 == 0 else f"s{r['doc_id'] % 4}", [r["target"], r["source_size"], 0])
        own[2] += r["taken"]
    assert math.isclose(sum(t for t, _, _ in by_source.values()), 1.5 * sum(sizes.values()))
    assert all(t <= 2 * n + 1e-6 and abs(taken - t) <= 2 * mixing.BLOCK_WORDS for t, n, taken in by_source.values())
    assert mixing.mix_sources(empty).count() == 0


def test_mix_holds_the_texts_of_its_blocks(docs, texts):
    mix = mixing.make_mix(docs, share=1.5)
    blocks, again = {}, {}
    for r in mix.parts.collect():
        text = texts[r["row"]["doc_id"]]
        assert r["row"]["text"] in text and r["row"]["key"] == "clash"
        assert WORD.findall(r["row"]["text"]) == WORD.findall(text)[r["first"] : r["first"] + r["words"]]
        blocks.setdefault((r["shard"], r["place"]), []).append((r["at"], r["words"]))
        again.setdefault(r["document"], {})[r["first"]] = r["row"]["text"]
    short = 0
    for parts in blocks.values():  # the parts of a block follow each other and fill it
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        short += sum(n for _, n in parts) != mixing.BLOCK_WORDS
    assert short <= 2 * 5  # only the last block of each of the five sources
    whole = {r["document"]: texts[r["key"]] for r in mix.documents.collect() if r["document"]}
    complete = [k for k, v in again.items() if sum(len(WORD.findall(t)) for t in v.values()) == len(WORD.findall(whole[k]))]
    assert complete and all("".join(t for _, t in sorted(again[k].items())) == whole[k] for k in complete)


def test_texts_of_the_mix_stay_together_once_they_are_cut(docs):
    conf, setting = docs.sparkSession.conf, "spark.sql.requireAllClusterKeysForCoPartition"
    before = conf.get(setting)
    conf.set(setting, "false")
    try:
        mix = mixing.make_mix(docs, share=1.5)
        plan = mix.slices._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        conf.set(setting, before)
    cut = next(i for i, line in enumerate(plan) if "Generate" in line and "regexp_extract_all" in line)
    depth, above = plan[cut].index("Generate"), []
    for line in reversed(plan[:cut]):  # the steps that take in the cut texts
        at = next(i for i, c in enumerate(line) if c.isalpha())
        if at < depth:
            depth, above = at, [*above, line[at:]]
    assert above and not any(step.startswith("Exchange") for step in above)
    columns = ["shard", "place", "part.at", "part.first", "part.words", "part.document", "part.row.text"]
    listed = lambda rows: sorted(map(str, rows.select("shard", "place", F.explode("parts").alias("part")).select(columns).collect()))
    assert listed(mix.slices) == listed(mix.blocks)


def test_shuffle_is_a_permutation(spark):
    for n in (1, 2, 37):
        got = spark.range(n).select(mixing.shuffled(F.col("id"), F.lit(n), F.lit(1)).alias("x")).collect()
        assert sorted(r["x"] for r in got) == list(range(n))


def test_languages_of_held_out_texts(spark):
    # Made-up sentences from a few function words of each language.
    parts = {"en": "the and of with this that was from which they have been".split(), "de": "der die und nicht mit auf eine wurde haben sich auch noch".split()}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(parts[k], k=40)), k) for i in range(80) for k in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 %%", None), (92, "", "de")], "doc_id long, text string, lang string")
    known = language.fit_languages(docs.where("doc_id < 40"))
    got = {r["doc_id"]: r for r in language.identify_languages(docs, known).collect()}
    assert all(got[i]["lang_pred"] == k and got[i]["accepted"] for i, _, k in rows if i >= 40)
    assert all((got[i]["lang_pred"], got[i]["score"], got[i]["accepted"]) == ("und", 0.0, False) for i in (90, 91, 92))
    assert language.fit_languages(docs.limit(0)) == {}
    assert {r["lang_pred"] for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_few_long_texts_fill_the_sample_of_a_language(spark):
    draw = random.Random(8)
    header = "the same made up header of every text " * 20
    body = lambda: " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(3_000))
    docs = spark.createDataFrame([(i, header + body(), "en") for i in range(10)], "doc_id long, text string, lang string")
    sample = language.fit_languages(docs)["en"]
    assert 0.95 * language.DICTIONARY_BYTES < len(sample) <= language.DICTIONARY_BYTES and sample.count(b"made up header") < 100


def test_long_texts_in_no_single_known_language_are_rejected(spark):
    # Made-up words from the usual endings of each language; the last one isn't learned.
    parts = {
        "en": "the and ing tion of with th er ed ly that was".split(), "de": "der die und ung sch keit mit ein ich heit ver auf".split(),
        "fi": "ja on ssa lla kin tta nen oli ksi mme yys hän".split(),
    }
    draw = random.Random(9)
    write = lambda k, n: " ".join("".join(draw.choices(parts[k], k=draw.randint(1, 3))) for _ in range(n))
    known = language.fit_languages(spark.createDataFrame([(i, write(k, 60), k) for i in range(100) for k in ("en", "de")], "doc_id long, text string, lang string"))
    rows = [("en", write("en", 4_000)), ("de", write("de", 4_000)), ("unknown", write("fi", 4_000)), ("mixed", write("en", 2_400) + " " + write("de", 2_000))]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()
    assert {r["doc_id"]: r["accepted"] for r in got} == {"en": True, "de": True, "unknown": False, "mixed": False}


def test_likelihoods(docs, texts, empty, tokenizers):
    file, train = f"{tokenizers}/piece_bpe_32k.model", F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in lattice.score_texts(docs, train, file).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert math.isfinite(r["score"]) and r["score"] < 0
    assert lattice.score_texts(empty, train, file).count() == 0


def test_lattice_adds_all_segmentations():
    parts = [b" ", b"a", b"b", b"ab", b" a", b"bab"]
    weights = np.log(np.array([0.3, 0.2, 0.1, 0.15, 0.05, 0.2]))
    by_hand = lambda text: 1.0 if not text else sum(math.exp(w) * by_hand(text[len(p) :]) for p, w in zip(parts, weights) if text.startswith(p))
    own, word = lattice.Lattice(parts), np.frombuffer(b" abab", np.uint8)[None, :]
    edges = own.edges(word)
    assert math.isclose(math.exp(own.forward(edges, word.shape, weights)[0, -1]), by_hand(b" abab"))
    lengths = own.expected(edges, word.shape, weights, np.array([3])) @ np.array([len(p) for p in parts])
    assert math.isclose(lengths, 3 * 5)  # every segmentation covers all five bytes


def test_edited_token_counts(spark, texts, empty, tokenizers, monkeypatch):
    encoding = token_counts.worker_encoding(f"{tokenizers}/byte_bpe_50k.tiktoken")
    assert isinstance(encoding, tiktoken.Encoding)
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 5)
    draw = random.Random(4)
    for text in texts.values():
        text, tree = text[:200], token_counts.TokenTree(text[:200], encoding)
        for _ in range(8):
            a, b = sorted(draw.choices(range(len(text) + 1), k=2))
            new = draw.choice(["", " ", "x", "'s", " two words", "\n\n "])
            text = text[:a] + new + text[b:]
            tree.edit(a, b, new)
            assert "".join(tree.texts) == text and tree.n_tokens == len(encoding.encode_ordinary(text))
    # An address and a key that are made up for the test.
    rows = spark.createDataFrame([(1, "write to a.b@example.org or 10.0.0.1"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in token_counts.count_edited_tokens(token_counts.masking_edits(rows), f"{tokenizers}/byte_bpe_50k.tiktoken").collect()}
    assert got[1]["n_edits"] == 2 and got[1]["tokens_after"] == len(encoding.encode_ordinary("write to *** or ***"))
    assert (got[2]["n_edits"], got[2]["tokens_before"], got[2]["tokens_after"]) == (0, 0, 0)
    assert token_counts.count_edited_tokens(token_counts.masking_edits(empty), f"{tokenizers}/byte_bpe_50k.tiktoken").count() == 0


def test_known_segments_are_dropped_when_full(monkeypatch):
    monkeypatch.setattr(segments, "KEPT_SEGMENTS", 1)
    own = segments.SegmentIds(lambda found: segments.flatten([[len(s)] * 2 for s in found]))
    data = np.frombuffer(b"aa b ccc aa", np.uint8)
    starts, ends = np.array([0, 3, 5, 9]), np.array([2, 4, 8, 11])
    for _ in range(3):
        ids, sizes = own.look_up(data, starts, ends)
        assert ids.tolist() == [2, 2, 1, 1, 3, 3, 2, 2] and sizes.tolist() == [2] * 4
