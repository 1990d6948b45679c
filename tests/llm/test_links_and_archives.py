"""Components, near vectors, archives and the pipeline on made-up rows."""

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rangewise.llm import components, storage, vectors, warc


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = [*chain, (100, 101), (101, 100), (102, 100), (7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
    assert len(got) == 44
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("tile", [4096, 7])
def test_near_vectors_equal_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", tile)
    draw = np.random.default_rng(3)
    middle = draw.normal(size=(6, 12))
    rows = [(i, (middle[i % 6] + draw.normal(size=12) * 0.12 * (i % 4)).tolist(), i % 2, "x") for i in range(90)]
    odd = [None, [0.0] * 12, [None, *[1.0] * 11], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], []]
    rows += [(100 + i, v, 0, "x") for i, v in enumerate(odd)] + [(200, rows[0][1], None, "x"), (201, [v * 1e-200 for v in rows[0][1]], 0, "x")]
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, strip string")).collect()}
    sound = {i: (np.array(v) / np.abs(v).max(), g) for i, v, g, _ in rows if g is not None and (i < 100 or i == 201)}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    near = {i: {j for j in sound if j != i and sound[i][1] == sound[j][1] and cosine(sound[i][0], sound[j][0]) >= 0.93} for i in sound}
    assert sum(map(len, near.values())) > 100 and len(got) == len(rows)
    for i, r in got.items():
        reached, ahead = {i}, [i]
        while ahead:
            new = near.get(ahead.pop(), set()) - reached
            reached |= new
            ahead += new
        assert (r["n_links"], r["component_id"], r["kept"]) == (len(near.get(i, ())), min(reached), min(reached) == i)


def test_archives_round_trip(spark):
    page = "<p>" + "made-up page é " * 20
    rows = [(3, "http://a/b c", page), (1, None, page), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "x" * 3_000_000), (7, "u", "a\r\n\r\nb")]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), storage.new_folder(spark)
    warc.archive_pages(pages, folder, "2024-01-01T00:00:00Z")
    got = {r["key"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    for number, _, html in rows:
        r, payload = got[number], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = number == 3
        assert (r["record_type"], r["refers_to"], r["payload"]) == (("revisit", 1, None) if again else ("response", None, payload))
    files = {r["file"]: bytes(r["content"]) for r in warc._files(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/index").collect():  # a record is readable on its own
        record = gzip.decompress(files[r["file"]][r["offset"] : r["offset"] + r["length"]])
        assert record.startswith(b"WARC/1.1\r\n") and f"<urn:page:{r['key']}>".encode() in record
    assert sum(gzip.decompress(f).count(b"WARC/1.1\r\n") for f in files.values()) == len(rows)


def test_pipeline_stages(spark, tmp_path):
    draw = random.Random(8)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(600)]
    rows = [(i, " ".join(draw.choices(words, k=120)), "en", f"s{i % 3}", None) for i in range(40)]
    rows += [(50, rows[0][1], "en", "s1", 1), (51, None, "en", "s1", 1), (52, "too short", "en", None, 1), (53, "same " * 200, None, "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = storage.written(stage(spark, docs, str(tmp_path)))
        assert kept.columns == docs.columns, name
        docs = kept
    left = {r["doc_id"] for r in docs.collect()}
    assert left and left <= set(range(40))
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.size("ids") > 0).count() == docs.count()
    empty = docs.limit(0)
    assert all(stage(spark, empty, str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)
