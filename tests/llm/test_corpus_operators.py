"""Each corpus operator against a plain version of its rule, on rows made up here.

The texts are invented for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import (
    components, exact_dedup, language_id, mixing, near_dedup, packing, sharding, shingles,
    token_files, tokens, url_filter)

DOCS = "doc_id long, text string, lang string, source string, size string"
WORDS = "river stone lantern quiet harbour copper window garden letter morning signal thunder velvet orchard".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Odd texts, exact copies of one text and near copies of another, with a column named like one of the operators' own."""
    rng = random.Random(3)
    texts = [None, "", " ", "...", "one", "One", "one two", "ÄÖ é́ 漢字", "a" * 9000, sentence(rng, 6000)]
    texts += [sentence(rng, rng.randrange(5, 200)) for _ in range(60)]
    texts += ["the same text. Again!\nAnd again"] * 40
    base = sentence(rng, 150).split()
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(0, 12)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    sources = ["b", None, "a", "Z", ""]
    return [(i, t, "en" if i % 3 else None, sources[i % 5] if i % 2 else "b", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_ids(name: str, text: str | None, end: int, special: bool = False) -> list[int]:
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer(name))
    library.encode_special_tokens = not special
    return [*library.encode(text or "", add_special_tokens=False).ids, end]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sized(docs):
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), sharding.shard_key(F.col("text"), F.col("doc_id")).alias("key"),
                       F.lit("old").alias("shard"))


def test_shards_are_gapless_and_near_equal(docs, rows):
    found = sharding.shard_by_bytes(sized(docs), "key", "size", 6).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    sizes = {s: sum(r["size"] for r in found if r.shard == s) for s in range(6)}
    mean, most = sum(sizes.values()) / 6, max(r["size"] for r in found)
    assert all(abs(size - mean) <= most for size in sizes.values())
    for s in sizes:
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))


def test_one_text_held_by_all_records_is_cut_into_shards(spark):
    same = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    found = sharding.shard_by_bytes(sized(same), "key", "size", 4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in found) == [750] * 4


def test_written_shards_hold_their_records_in_slot_order(spark, docs, scratch):
    sharding.write_shards(sharding.shard_by_bytes(sized(docs), "key", "size", 3), f"{scratch}/shards")
    stored = spark.read.parquet(f"{scratch}/shards")
    assert stored.count() == docs.count()
    assert sorted(r.shard for r in stored.select("shard").distinct().collect()) == [0, 1, 2]


def test_exact_copies_match_grouping_by_text(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for r in exact_dedup.find_copies(docs).collect():
        text = rows[r.doc_id][1] or ""
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_chunks_join_to_the_text_and_survive_an_edit_before_them(spark):
    rng = random.Random(1)
    text = ". ".join(sentence(rng, 12) for _ in range(200))
    first, second = (r.c for r in spark.createDataFrame([(text,), ("Added. " + text,)], "t string").select(exact_dedup.chunks(F.col("t")).alias("c")).collect())
    assert "".join(first) == text and "".join(second) == "Added. " + text
    assert len(set(first) & set(second)) > len(first) // 2


def test_mix_reaches_targets_without_passing_twice_a_size(docs, rows):
    found = mixing.sample_mix(mixing.measured(docs), "size", "source", "doc_id", [3, 1, 2]).collect()
    assert len(found) == len(rows)
    by_source = {}
    for r in found:
        assert r["size"] == len((rows[r.doc_id][1] or "").encode().split()) and 0 <= r.copies <= 2
        by_source.setdefault(r.source, []).append(r)
    total = sum(r["size"] for r in found)
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert group[0].source_size == sum(r["size"] for r in group)
        assert group[0].target <= 2 * group[0].source_size
        assert abs(sum(r["size"] * r.copies for r in group) - group[0].target) <= max(r["size"] for r in group)
    levels = sorted({(s is None, s or "") for s in by_source})
    open_levels = {round(by_source[None if null else s][0].target / [3, 1, 2][i % 3], 6) for i, (null, s) in enumerate(levels)
                   if by_source[None if null else s][0].target < 2 * by_source[None if null else s][0].source_size - 1e-9}
    assert len(open_levels) <= 1


def test_mixed_documents_repeat_as_often_as_they_are_taken(docs):
    taken = mixing.sample_mix(mixing.measured(docs), "size", "source", "doc_id", [3, 1, 2]).agg(F.sum("copies")).first()[0]
    mixed = mixing.mix_documents(docs, [3, 1, 2])
    assert mixed.count() == taken and mixed.columns == docs.columns


def test_pieces_hold_each_id_once_and_fit_their_sequences(docs, rows):
    pieces = packing.cut_documents(docs, tokenizer("word_bpe_49k.json"), 1, 256).cache()
    by_doc = {}
    for p in pieces.collect():
        by_doc.setdefault(p.doc_id, []).append(p)
    for doc_id, text, *_ in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == packed(whole_ids("word_bpe_49k.json", text, 1))
        assert own[0].doc_tokens == sum(p.length for p in own)
    sequences = {}
    for p in packing.pack(pieces.drop("ids"), 256).collect():
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 256


def test_first_fit_takes_the_first_bin_with_room():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.integers(1, 101, 400))[::-1]
    free, want = [], []
    for n in lengths:
        at = next((i for i, room in enumerate(free) if room >= n), len(free))
        if at == len(free):
            free.append(100)
        want.append((at, 100 - free[at]))
        free[at] -= n
    bins, offsets = packing.first_fit(lengths, 100)
    assert list(zip(bins.tolist(), offsets.tolist())) == want


@pytest.mark.parametrize("special", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_those_of_the_whole_text(name, special):
    texts = ["", "  a  b\n\n c ", "don't 's 'll !?. a.b's", "x\x1cb \x1c", "foo.Bar,baz! 12", "é é 漢字 İ", "a   b", "<|endoftext|> x", "x <|endoftext|> y z<|endoftext|>.  <|endoftext|>\n"]
    ids, ends = tokens.PieceEncoder(tokenizer(name), special).encode(texts, 7)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [whole_ids(name, t, 7, special) for t in texts]


def test_words_are_remembered_up_to_the_given_number():
    few, many = (tokens.PieceEncoder(tokenizer("byte_bpe_50k.json"), most_pieces=n) for n in (3, 100))
    for text in ("a b c d", "e f g h", "a b c d"):
        for encoder in (few, many):
            assert encoder.encode([text], 7)[0].tolist() == whole_ids("byte_bpe_50k.json", text, 7)
    assert (len(few.known), len(many.known)) == (4, 8)


def test_token_files_encode_each_word_once(monkeypatch):
    """The words are made up: more than packing remembers, in two portions of text."""
    learnt = []
    monkeypatch.setattr(tokens.PieceEncoder, "_learn", lambda self, pieces, learn=tokens.PieceEncoder._learn: (learnt.append(len(pieces)), learn(self, pieces)))
    text = "".join(f" {i:x}" for i in range(tokens.MOST_PIECES + 1))
    encoder = tokens.PieceEncoder(tokenizer("byte_bpe_50k.json"), most_pieces=token_files.MOST_PIECES)
    first, again = encoder.encode([text], 0)[0], encoder.encode([text], 0)[0]
    assert learnt == [tokens.MOST_PIECES + 1] and (first == again).all()


def test_token_blocks_round_trip():
    rng = np.random.default_rng(4)
    for ids in (np.zeros(0, int), np.zeros(700, int), rng.integers(0, 2**32, 999), rng.integers(0, 50_000, 5000),
                np.where(rng.random(3000) < 0.01, 2**15 - 1, rng.integers(0, 9, 3000)), np.arange(257)):
        assert token_files.decode_block(*token_files.encode_block(ids.astype("uint32")), len(ids)).tolist() == ids.tolist()


def test_token_files_keep_order_and_ids(spark, docs, rows, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer("byte_bpe_50k.json"), 0)
    start = 0
    for r, (doc_id, text, *_) in zip(token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect(), rows, strict=True):
        ids = whole_ids("byte_bpe_50k.json", text, 0)
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (doc_id, start, len(ids), packed(ids))
        start += len(ids)


def test_rules_decide_and_aliases_follow(spark):
    """The pages and sites are made up."""
    html = '<html><head><link rel="canonical" href="{}"></head></html>'.format
    pages = spark.createDataFrame([
        (1, "http://bad.test/x", None), (2, "https://alias.test/a?b#c", html("//bad.test/x")), (3, "http://GOOD.test/ok", html("/y")),
        (4, "http://mixed.test/m", html("http://bad.test/z")), (5, "http://good.test/q", html("http://mixed.test/m")),
        (6, None, None), (7, "no url", "<p>"), (8, "http://free.test", "<meta http-equiv='refresh' content='0; url=http://alias.test/a?b'>"),
        (9, "http://reload.test/r", "<meta http-equiv='refresh' content='60; url=/r'>" + html("http://bad.test/r")),
    ], "page_id long, url string, html string")
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/"), ("block", "good.test", "/ok")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {
        1: ("bad.test", "/x", "bad.test/", "block"), 2: ("alias.test", "/a", None, "block"), 3: ("good.test", "/ok", "good.test/ok", "block"),
        4: ("mixed.test", "/m", None, "allow"), 5: ("good.test", "/q", "good.test/", "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("free.test", "", None, "block"),
        9: ("reload.test", "/r", None, "block")}


def test_components_match_union_find(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 600)] + [(None, 3)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted((x, find(x)) for x in parent)


def test_languages_of_held_out_texts(spark):
    """Two invented languages with words of their own."""
    rng = random.Random(5)
    parts = {"aa": ["ba", "lo", "mi", "ke"], "zz": ["strz", "grk", "wolp", "tschn"]}
    made = [(i, " ".join("".join(rng.choice(parts[l]) for _ in range(3)) for _ in range(rng.randrange(3, 40))), l) for i, l in enumerate(["aa", "zz", "zz"] * 60)]
    labelled = spark.createDataFrame(made[:120] + [(900, None, "aa"), (901, "...", "zz"), (902, "baba", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(labelled)
    asked = spark.createDataFrame(made[120:] + [(903, None, None), (904, "12 !", "aa"), (905, "漢字漢字", "aa")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(asked, model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in made[120:])
    assert [(found[i].lang_pred, found[i].score, found[i].rejected) for i in (903, 904)] == [("und", 0.0, True)] * 2
    assert found[905].rejected and all(0 <= r.score <= 1 for r in found.values())


def test_clusters_add_up_every_training_text(spark):
    """Invented texts, more than fit one portion, in two languages of different size."""
    rng = random.Random(8)
    made = [("".join(rng.choices("abcde " if i % 9 else "vwxyz ", k=30)), "aa" if i % 9 else "zz") for i in range(3000)]
    model = language_id.fit_languages(spark.createDataFrame(made, "text string, lang string"))
    texts = np.array([text for text, _ in made], object)
    vectors = language_id.weighted(language_id.trigram_counts(texts.tolist()), model.idf)
    for lang in ("aa", "zz"):
        own = vectors[[l == lang for _, l in made]]
        centroids = model.centroids[model.languages == lang]
        closest = (own @ centroids.T).argmax(axis=1)
        means = language_id.scaled(np.stack([own[closest == i].sum(axis=0) for i in range(len(centroids))]))
        assert len(centroids) == 4 and ((means * centroids).sum(axis=1) > 0.97).all()


def test_unknown_languages_are_rejected_at_any_length(spark):
    """An invented language to learn, and texts of random letters of the same and other scripts."""
    rng = random.Random(12)

    def text(letters, n):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 5))) for _ in range(n))

    known = ["ba", "lo", "mi", "ke", "tru", "san", "vel", "do"]
    labelled = [(i, text(known, rng.randrange(20, 400)), "aa") for i in range(200)]
    model = language_id.fit_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    for letters in ("abcdefghijklmnopqrstuvwxyz", [chr(c) for c in range(0x430, 0x450)], [chr(c) for c in range(0x4E00, 0x5200)]):
        assert model.nearest([text(letters, n) for n in (200, 1000, 3000)])[3].all()
    assert not model.nearest([text(known, n) for n in (2, 3, 5, 10, 200, 3000)] + ["balo " * 5000])[3].any()


def shingle_set(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_match_comparing_all_pairs(docs, rows, n):
    sets = [shingle_set(r[1], n) for r in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, words=n).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_near_links_to_classes_reached_through_others(spark, monkeypatch):
    """Four texts that each resemble the next; all share a bucket, and the middle two another one."""
    signatures = near_dedup.signatures
    bands = F.when(F.col("doc_id").isin(2, 3), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))).cast("array<long>")
    monkeypatch.setattr(near_dedup, "signatures", lambda texts, words: signatures(texts, words).withColumn("bands", bands))
    rows = [(i, " ".join(f"w{k}" for k in range(10 * i, 10 * i + 100))) for i in (1, 2, 3, 4)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    assert {r.component_id for r in found} == {1}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(6)
    common = rng.integers(0, 2**63, 300, dtype="uint64")
    sets = [np.unique(np.concatenate([common, rng.integers(0, 2**63, 100, dtype="uint64")])) for _ in range(30)]
    signed = shingles.super_minhash(sets, 240)
    assert (signed < np.uint64(240 << 32)).all()
    agree = [(signed[i] == signed[j]).mean() for i in range(30) for j in range(i)]
    assert np.mean(agree) == pytest.approx(0.6, abs=0.02)
    few = shingles.super_minhash([common[:3], common[:3]], 240)
    assert (few[0] == few[1]).all() and len(np.unique(few[0])) == 240


def vocabulary_of(seed):
    """Invented words that begin alike, some of them longer than the exact contexts reach, with counts in two groups."""
    rng = random.Random(seed)
    words = {b"", "naïve".encode(), b"a\x01b", b"a!", b"x" * 40, b"x" * 39 + b"y", *[bytes(rng.choices(b"abc", k=rng.randrange(1, 7))) for _ in range(150)]}
    words = sorted(words, key=lambda w: w + b" ")
    return words, np.array([[rng.randrange(4), rng.randrange(3) * rng.randrange(9)] for _ in words])


def all_counts(words, so_far):
    """For each byte of each word; the bytes that a word shares with the one before have that one's counts."""
    new, found, last = so_far.counts(slice(None)).transpose(0, 2, 1)[:, :, :2], [], np.zeros((9, 0, 2))
    for i, w in enumerate(words):
        own = new[:, so_far.word == i]
        last = np.concatenate([last[:, :len(w) + 1 - own.shape[1]], own], axis=1)
        assert last.shape[1] == len(w) + 1
        found.append(last)
    return np.concatenate(found, axis=1)


def test_repeated_rows_are_all_answered(spark, docs):
    twice = docs.union(docs)
    n = twice.count()
    assert exact_dedup.find_copies(twice).count() == n
    assert near_dedup.near_duplicates(twice).count() == n
    assert sharding.shard_by_bytes(sized(twice), "key", "size", 5).count() == n
    assert mixing.sample_mix(mixing.measured(twice), "size", "source", "doc_id", [3, 1, 2]).count() == n


def test_near_groups_hold_rows_that_share_an_id(spark):
    rng = random.Random(9)
    a, b = sentence(rng, 60), sentence(rng, 60)
    rows = [(5, a), (5, b), (9, a + " more"), (7, b + " more"), (8, sentence(rng, 60))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(5, 5), (5, 5), (7, 5), (8, 8), (9, 5)]


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    rng = random.Random(10)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == sorted([a, b, c, d])
    near = spark.createDataFrame([(0, a + " more"), *rows, (None, d + " more")], "doc_id long, text string")
    found = near_dedup.drop_near_duplicates(near).collect()
    assert sorted(r.text.removesuffix(" more") for r in found) == sorted([a, b, c, d])
    assert (0, a + " more") in found


def test_text_hashes_tell_checksums_apart(spark):
    found = spark.createDataFrame([("ä", 1), (None, 1)], "t string, i long").select(sharding.shard_key(F.col("t"), F.col("i")).alias("k")).collect()
    assert [r.k >> 31 for r in found] == [zlib.crc32("ä".encode()), 0]


def test_columns_named_like_an_operators_own_come_back_unchanged(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 30) for _ in range(20)]
    names = ["row", "digest", "id", "name", "band", "slice", "place", "group", "range", "part", "key", "_row", "_group", "text_sha256"]
    rows = [(i, t, "a" if i % 3 else "b", *[f"{n} {i}" for n in names]) for i, t in enumerate(texts + texts[:4])]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *[f"`{n}` string" for n in names]]))
    sized = docs.withColumns({"length": F.lit(9).cast("long"), "start": F.lit(0).cast("long"), "at": F.xxhash64("doc_id").bitwiseAND(F.lit(1 << 40))})
    found = {
        "mix": mixing.sample_mix(sized, "length", "source", "doc_id", [1.0]),
        "mixed": mixing.mix_documents(docs, [1.0]),
        "copies": exact_dedup.drop_copies(docs),
        "near": near_dedup.drop_near_duplicates(docs),
        "shards": sharding.shard_by_bytes(sized, "at", "length", 3),
        "packed": packing.pack(sized, 20),
    }
    for name, frame in found.items():
        kept = frame.collect()
        assert kept and all([r[n] for n in names] == [f"{n} {r.doc_id}" for n in names] for r in kept), name
    assert {r.doc_id for r in found["copies"].collect()} == set(range(4, 24))
    assert {r.doc_id for r in found["near"].collect()} == set(range(20))
