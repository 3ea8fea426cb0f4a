"""The corpus jobs over a data folder, against plain Python; all texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tripflow.llm import jobs

WORDS = "river stone lantern quiet harbour copper window garden letter morning signal thunder velvet orchard".split()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(6)
    made = {i: " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 120))) for i in range(90)}
    return made | {90: None, 91: "", 92: "Ünlike <|endoftext|> others", 93: " ".join(rng.choice(WORDS) for _ in range(5000)), 94: made[3]}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    place = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 5 else None, "abc"[i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality long").write.parquet(f"{place}/labels.parquet")
    return place


def ids(name: str, text: str | None, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    return np.array([*Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_shards_list_sizes_and_checksums(spark, folder, texts):
    found = jobs.shard_documents(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {r.law for r in found} == {"bytes"} and all(0 <= r.shard < jobs.SHARDS for r in found)


def test_mix_takes_whole_copies(spark, folder, texts):
    found = jobs.mix_sources(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in found)


def test_packed_pieces_hold_the_ids(spark, folder, texts):
    for r in jobs.pack_documents(spark, folder).collect():
        own = ids("word_bpe_49k.json", texts[r.doc_id], 1)
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(own[r.start:r.start + r.length].tobytes()), len(own))
        assert r.offset + r.length <= jobs.SEQUENCE_TOKENS


def test_stored_tokens_are_read_back(spark, folder, texts):
    start = 0
    for r in jobs.store_tokens(spark, folder).orderBy("doc_id").collect():
        own = ids("byte_bpe_50k.json", texts[r.doc_id], 0)
        assert tuple(r) == (r.doc_id, start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_folds_follow_the_checksum_of_the_id(spark, folder, texts):
    for job, folds, fold in ((jobs.identify_languages, 3, 1), (jobs.score_documents, 7, 2), (jobs.rate_quality, 5, 0)):
        found = {r.doc_id: r.held_out for r in job(spark, folder).collect()}
        assert found == {i: zlib.crc32(str(i).encode()) % folds == fold for i in texts}
