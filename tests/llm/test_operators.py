"""The training-data operators against brute force, on small rows made up for these tests."""

import base64
import collections
import hashlib
import itertools
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cutover.llm import (
    byte_pairs, common, exact_dedup, jaccard, licences, neighbours, packing, personal_data, quality, sharding, token_files,
)
from cutover.llm.word_encoder import END_ID, WordEncoder, default_tokenizer_file
from cutover.sources.workspace import Workspace

WORDS = [f"w{n}" for n in range(400)]


def _text(seed: int, count: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def _near(text: str, place: int) -> str:
    words = text.split()
    words[place] = "changed"
    return " ".join(words)


BASE = _text(0, 150)
TEXTS = [
    None, "", " \n", "One two.", "one  TWO.", "Onetwo.", "x" * 30_000, "漢字 é naïve don't <|endoftext|> 12345 ...",
    BASE, BASE, BASE.upper(), *(_near(BASE, 8 * n) for n in range(12)), *(_text(n) for n in range(1, 12)), _text(3), "🙂" * 50,
    "Intro line.\nReleased under the MIT License.\nMore words.", "a\n\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Clashing names on purpose: operators must not trip over columns that they do not use.
    rows = [(n, text, "keep", 1, n) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, size int, row bigint").repartition(3)


@pytest.fixture(scope="module")
def encoded():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID], "<u4") for t in TEXTS]


def test_word_encoder_equals_the_tokenizer(encoded):
    encode = WordEncoder(default_tokenizer_file())
    assert [encode((t or "").encode()) for t in TEXTS] == [ids[:-1].tobytes() for ids in encoded]


def test_words_of_letters_are_encoded_without_the_whole_tokenizer():
    encode = WordEncoder(default_tokenizer_file())
    tokenizer = encode._known._tokenizer
    text = "Plain Überöffentlich, ÀÉÎ naïve*** ß&&& xİ, word."
    expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    asked = []

    class Counting:
        def encode(self, word, **options):
            asked.append(word)
            return tokenizer.encode(word, **options)

    encode._known._tokenizer = Counting()
    assert encode(text.encode()) == expected
    assert sorted(asked) == ["&&&", "***", ",", ".", "xİ,"]


def test_frequent_words_are_kept_when_the_memory_is_full():
    encode = WordEncoder(default_tokenizer_file())
    encode(b"fr-equent")
    encode._known._tokenizer = None  # any word that is not remembered and has more than letters fails from here on
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    for start in range(0, 300_000, 50_000):
        words = letters[np.arange(start, start + 50_000)[:, None] // 26 ** np.arange(4) % 26]
        encode(" ".join(["fr-equent", *map("".join, words)]).encode())
    assert len(encode._known) + len(encode._known._earlier) <= 300_000


def test_token_files_hold_all_ids_in_order(spark, docs, encoded):
    folder = Workspace.isolated(spark, "shards").path("shards")
    repeated = docs.union(docs.where("doc_id = 8"))
    manifest = token_files.write_token_files(repeated, "doc_id", "text", folder, default_tokenizer_file())
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    expected = [*range(9), 8, *range(9, len(TEXTS))]
    assert [r["key"] for r in rows] == expected
    assert [bytes(r["ids"]) for r in rows] == [encoded[n].tobytes() for n in expected]
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(encoded[n]) for n in expected)])[:-1].tolist()
    shards = [token_files.TokenShard(r["path"]) for r in manifest.collect()]
    assert sum(len(shard.get(8)) for shard in shards) == 2 and not any(shard.get(10**6) for shard in shards)
    assert token_files.write_token_files(docs.where("false"), "doc_id", "text", folder, default_tokenizer_file()).isEmpty()


def test_perfect_hash_numbers_every_key_once():
    hashes = token_files.key_hashes(range(5000))
    found = token_files.PerfectHash.of(hashes)
    assert sorted(found(hashes)) == list(range(5000))
    assert (found(token_files.key_hashes(range(5000, 9000))) == -1).all()


def test_packed_pieces_rebuild_every_text(docs, encoded):
    rows = packing.pack_documents(docs, "doc_id", "text", default_tokenizer_file(), capacity=64).collect()
    texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        texts[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {k: b"".join(ids for _, ids in sorted(v)) for k, v in texts.items()} == {n: ids.tobytes() for n, ids in enumerate(encoded)}
    for pieces in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist()
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0


def test_words_that_occur_once_do_not_pile_up():
    encode = WordEncoder(default_tokenizer_file())
    for start in range(0, 400_000, 1000):
        encode(b" ".join(b"%d" % n for n in range(start, start + 1000)))
    assert len(encode._known) <= 300_000


def test_sketches_are_made_of_few_texts_at_once():
    class Rows:
        schema = {"id": T.StructField("id", T.LongType())}

        def mapInArrow(self, function, schema):
            return function

    texts = pa.table({"id": range(5000), "text_hash": range(5000), "text": [f"text {n}" for n in range(5000)]})
    made = list(jaccard._sets(Rows(), whole=False)(texts.to_batches()))
    assert sum(batch.num_rows for batch in made) == 5000 and max(batch.num_rows for batch in made) <= 500
    assert not common._in_worker  # no words stay in memory for later tasks


def test_exact_duplicates(docs):
    groups = collections.defaultdict(list)
    for n, text in enumerate(TEXTS):
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()].append((-len(text or ""), n))
    expected = {(n, min(g)[1], len(g), n == min(g)[1], digest) for digest, g in groups.items() for _, n in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs, "doc_id", "text").collect()} == expected
    kept = exact_dedup.keep_distinct_texts(docs.union(docs), "doc_id", "text")
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(n for n, _, _, stays, _ in expected if stays)
    assert kept.columns == docs.columns and exact_dedup.duplicate_groups(docs.where("false"), "doc_id", "text").isEmpty()


def test_shards_are_even_and_gapless(spark):
    # One key holds a third of the rows.
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("group"), (F.col("id") % 7 + 1).alias("bytes"))
    placed = sharding.shard_by_bytes(rows, 8, F.col("bytes"), F.col("group"), [F.col("id")]).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3000 and placed["id"].is_unique and sizes.max() - sizes.min() <= 14
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in placed.groupby("shard"))
    assert sharding.shard_by_bytes(rows.where("false"), 8, F.col("bytes"), F.col("group"), [F.col("id")]).isEmpty()


def test_licences(docs):
    found = sorted((r["doc_id"], r["licence"]) for r in licences.licence_notices(docs, "doc_id", "text").collect())
    last = len(TEXTS)
    assert found == [(last - 2, "MIT"), (last - 1, "CC-BY-NC-4.0"), (last - 1, "MIT")]


def test_every_licence_rule(spark):
    texts = ["Some words.\n" + "\n".join(licences.SENTENCES[name] for name in names) + "\nMore words." for _, names in licences.RULES]
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), "i", "t").collect()
    assert sorted((r["i"], r["licence"]) for r in found) == [(n, licence) for n, (licence, _) in enumerate(licences.RULES)]


@pytest.mark.parametrize("capitals", [False, True])
def test_every_licence_rule_in_wrapped_lines(spark, capitals):
    rows, expected = [], []
    for mark, width in itertools.product(("", "# ", " * ", "// ", ";; ", "dnl "), (50, 72)):
        for licence, names in licences.RULES:
            notice = " ".join(licences.SENTENCES[name] for name in names)
            lines = ["Copyright 2020 Somebody", *textwrap.wrap(notice.upper() if capitals else notice, width), "", "More words"]
            expected.append((len(rows), licence))
            rows.append((len(rows), "\n".join((mark + line).rstrip() for line in lines)))
    found = licences.licence_notices(spark.createDataFrame(rows, "i int, t string"), "i", "t").collect()
    assert sorted((r["i"], r["licence"]) for r in found) == expected


def test_bsd_notice_as_usually_wrapped(spark):
    notice = """/*
 * Copyright (c) 2020, Somebody
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2) Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
 * IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
 * DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE.
 */"""
    texts = spark.createDataFrame([(1, notice), (2, notice.replace("\n", "\r\n"))], "i int, t string")
    found = licences.licence_notices(texts, "i", "t").collect()
    assert sorted((r["i"], r["licence"]) for r in found) == [(1, "BSD-2-Clause"), (2, "BSD-2-Clause")]


def test_byte_pairs_equal_tiktoken(docs):
    import tiktoken

    with open(byte_pairs.default_rank_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.encode_texts(docs, "doc_id", "text", byte_pairs.default_rank_file()).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_near_duplicates(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in TEXTS]
    least = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    least[a] = min(least[a], least[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs, "doc_id", "text").collect()}
    assert got == {n: (len(one), least[n]) for n, one in enumerate(sets)}


def test_quality_model_on_held_out_rows(spark):
    good = [(n, _text(n, 80) + ".", 1) for n in range(0, 120)]
    bad = [(n, " ".join(w.upper() + "!!" for w in _text(n, 80).split()), 0) for n in range(120, 200)]
    rows = spark.createDataFrame([*good, *bad, (900, None, None), (901, "", None)], "doc_id int, text string, quality int")
    labels = rows.where("quality is not null and doc_id % 2 = 0").select("doc_id", "quality")
    kept = {r["doc_id"] for r in quality.keep_good_texts(rows, labels, "doc_id", "text", "quality").collect()}
    assert kept - {900, 901} == set(range(120))
    assert quality.keep_good_texts(rows, labels.where("false"), "doc_id", "text", "quality").count() == 202


def test_personal_data(spark):
    fruits = "apple banana cherry damson elder figs grape".split()
    rows = [(n, f"{f} mister Zorblatt wrote from zor@corp.example about {f}") for n, f in enumerate(fruits)]
    rows += [(50 + n, "plain words about nothing") for n in range(60)]
    rows += [(200, "call +1 (555) 010-9999 or 10.0.0.1 not 10.0.0.999, card 4111 1111 1111 1111"), (201, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(table, "doc_id", "text").collect()}
    assert [kind for kind, _, _ in found[200]] == ["ip", "card", "phone"] and found[50] == found[201] == []
    assert ("email", 33, 49) in found[0] and ("removed_term", 13, 21) in found[0]
    clean = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(table, "doc_id", "text").collect()}
    assert "Zorblatt" not in clean[0] and "[EMAIL]" in clean[0] and "apple" in clean[0]
    assert clean[50] == "plain words about nothing" and clean[201] is None


def test_terms_of_a_fixed_signature_are_found(spark):
    # Made-up people: one signs different texts with the same block, the other stands in copies of one text.
    rows = [(n, f"{_text(n)} regards from Zorblatt zor@corp.example") for n in range(5)]
    rows += [(10 + n, f"{_text(10)} regards from Quimby qui@corp.example") for n in range(5)]
    rows += [(20 + n, f"{_text(20 + n)} regards from nobody") for n in range(60)]
    clean = {r["i"]: r["t"] for r in personal_data.remove_personal_data(spark.createDataFrame(rows, "i int, t string"), "i", "t").collect()}
    assert not any("Zorblatt" in clean[n] for n in range(5)) and all("regards from" in text for text in clean.values())
    assert all("Quimby [EMAIL]" in clean[10 + n] for n in range(5))


def test_terms_far_from_their_entity_are_found_everywhere(spark):
    # A made-up person, named far from the address and twice more.
    rows = [(n, f"Zorblatt {_text(n)} zor@corp.example {_text(50 + n)} ZORBLATT, zorblatt") for n in range(5)]
    rows += [(20 + n, f"{_text(20 + n)} of nobody") for n in range(60)]
    table = spark.createDataFrame(rows, "i int, t string")
    found = {r["i"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(table, "i", "t").collect()}
    for n, text in rows:
        places = [("removed_term", *m.span()) for m in re.finditer("zorblatt", text, re.I)]
        assert [span for span in found[n] if span[0] != "email"] == places
    clean = personal_data.remove_personal_data(table, "i", "t").collect()
    assert len(clean) == len(rows) and not any("zorblatt" in r["t"].lower() for r in clean)


def test_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 16))
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    table = spark.createDataFrame(rows, "i bigint, v array<double>")
    found = neighbours.nearest_neighbours(table, "i", "v", F.col("i") % 100 == 0).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(near["i"]))
        assert np.allclose(near["score"], distance[near["i"]]) and sorted(near["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * 150
    few = neighbours.nearest_neighbours(table.where("i < 4"), "i", "v", F.col("i") == 0)
    assert sorted(r["i"] for r in few.collect()) == [1, 2, 3]


@pytest.mark.parametrize("unit", [1e-200, 0.1, 1e200])
def test_possible_nearest_rows_hold_all_ties(unit):
    rows = np.random.default_rng(6).integers(-1, 2, (400, 4)) * unit
    query, row = neighbours.possible_nearest(rows[:7], rows, 5)
    with np.errstate(over="ignore"):
        distance = np.sqrt(np.square(rows - rows[:7, None]).sum(axis=2))
    nearest = distance <= np.sort(distance, axis=1)[:, [4]]
    held = np.zeros_like(nearest)
    held[query, row] = True
    assert held[nearest].all() and (unit != 0.1 or held.sum() == nearest.sum())


def test_neighbours_of_equal_vectors_and_repeated_ids(spark):
    # More equal rows than a block holds; ties go to the smaller id, and rows without id take no part.
    rows = [(n // 2, [1.0, 2.0, 2.0]) for n in range(10_000)] + [(None, [1.0, 2.0, 2.0]), (9000, [1.0, 2.0, 2.5]), (9001, [-1.0, 0.0, 3.0])]
    table = spark.createDataFrame(rows, "i bigint, v array<float>")
    found = neighbours.nearest_neighbours(table, "i", "v", F.col("i").isin(3, 9000), 5).orderBy("query_id", "rank", "i").collect()
    assert [(r["i"], r["score"]) for r in found if r["query_id"] == 3] == [(i, 0.0) for i in (0, 0, 0, 0, 1, 1, 1, 1, 2, 2)]
    assert [(r["i"], r["score"]) for r in found if r["query_id"] == 9000] == [(i, 0.5) for i in (0, 0, 1, 1, 2)]


def test_each_vector_is_hashed_in_one_row(spark):
    # Equal coordinates leave several axes at the same distance; the first of them counts, however many are asked for.
    vectors = np.array([[1.0, 0.0, 0.0], [1.0, 1.0, 0.0], [-3.0, 1.0, 2.0]])
    table = spark.createDataFrame([(v.tolist(),) for v in vectors], "vector array<double>")
    axes = [neighbours.nearest_axes(vectors / np.abs(vectors).max(axis=1, keepdims=True), seed, 3) for seed in range(neighbours.TABLES)]
    for probes in (1, 3):
        hashed = {tuple(r["vector"]): r["buckets"] for r in neighbours._hashed(table, probes).collect()}
        assert hashed == {tuple(v): [int(b) for table in axes for b in table[n][:probes]] for n, v in enumerate(vectors)}
