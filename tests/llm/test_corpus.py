"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests, personal data included.
"""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesloom.llm import (
    byte_pairs,
    decontamination,
    fingerprints,
    jaccard,
    language,
    licenses,
    private_data,
    quality,
    sharding,
    token_files,
)

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "si", "to") for b in ("d", "ft", "n", "rk", "s", "x", "zz")]


def passage(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows and a column that clashes with a result's name."""
    near = passage(1, 80)
    rows = [(1, near), (2, near + " end"), (3, near.upper()), (3, near.upper()), (4, None), (5, ""), (6, "one"),
            (7, passage(2, 5000)), (None, passage(3, 30)), (8, "MIT License, and GNU General\nPublic License é\U0001F600"),
            (9, "mail a@b.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.1 999.1.1.1")]
    return spark.createDataFrame([(i, t, "s" if i != 4 else None, "x") for i, t in rows], "doc_id long, text string, source string, score string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_license_places(docs, no_docs):
    got = by_id(licenses.scan_licenses(docs))
    assert (got[8]["n_base"], got[8]["first_word"], got[8]["last_word"], got[8]["base_labels"]) == (2, 0, 3, "gpl,mit")
    assert got[4]["n_words"] == 0 and got[4]["first_word"] is None and got[1]["labels"] == ""
    assert licenses.scan_licenses(no_docs).count() == 0


def test_benchmark_passages_survive_an_edit(spark, docs, no_docs):
    items = [(i, passage(100 + i, 20 + 7 * i)) for i in range(8)] + [(8, None), (9, "too short")]
    edited = [(i, passage(50, 40) + " " + re.sub(r"^\w+", "changed", t) + " " + passage(51, 40)) for i, t in items[:8]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(edited, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(i, i, 40) for i in range(8)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.find_benchmark_passages(no_docs, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.where("false")).count() == 0


def test_every_similar_passage_is_found():
    def shingles(words):
        return Counter(zip(*(words[i:] for i in range(5))))

    rng, items, texts, expected = random.Random(4), [], [], set()
    for i in range(240):
        item = rng.choices(WORDS, k=rng.randint(15, 180))
        n, edited = len(item), list(item)
        for _ in range(rng.randint(1, 3)):
            at, run = rng.randrange(n), rng.randint(0, n // 12)
            edited[at:at + run] = rng.choices(WORDS, k=rng.choice([0, run, run, 1]))
        text = rng.choices(WORDS, k=rng.choice([0, 20])) + edited + rng.choices(WORDS, k=rng.choice([0, 20]))
        wanted = shingles(item)
        places = (shingles(text[max(0, s):s + n]) for s in range(-n // 4, len(text) - n // 2))
        if max((wanted & p).total() / (wanted | p).total() for p in places) >= 0.8:
            expected.add((i, i))
        items.append((i, " ".join(item)))
        texts.append(" ".join(text))
    found = decontamination.find_items(decontamination._words(pa.array(texts)), decontamination.build_index(items))
    assert len(expected) > 80 and set(found) == expected


def test_private_data(docs, no_docs):
    got = by_id(private_data.find_private_data(docs))[9]
    assert got["spans"] == "email:5:12,phone:16:33,card:40:59,ip:66:74"
    assert by_id(private_data.redact_private_data(docs))[9]["text"] == "mail [EMAIL] or [PHONE], card [CARD], host [IP] 999.1.1.1"
    assert private_data.redact_private_data(docs).columns == docs.columns
    assert private_data.find_private_data(no_docs).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, no real accounts.
    number = "DE89 3704 0044 0532 0130 00"
    texts = [f"{number} BIC COBADEFFXXX", "DE89370400440532013000 2024", f"to NL22 {number} 15 EUR", f"{number}1", "NO93 8601 1117 947 OSLO", "DE88370400440532013000"]
    got = private_data.redact_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == ["[IBAN] BIC COBADEFFXXX", "[IBAN] 2024", "to NL22 [IBAN] 15 EUR", texts[3], "[IBAN] OSLO", texts[5]]


def test_jaccard_links(docs):
    got = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in jaccard.link_documents(docs, 3, 90).collect()}
    assert {i: c for (i, _), c in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, None: None, 8: 8, 9: 9}
    assert got[4, 0] == 4 and got[6, 1] == 6


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c, d = (passage(i, 60) for i in range(200, 204))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (None, a + " end", "x"),  # repeated rows, and a copy without an id
            (None, b, "x"), (None, b, "x"), (None, b + " end", "x"),  # a group without ids
            (2, c, "x"), (3, c + " end", "x"), (3, d, "x"),  # an id of both a copy and a text of its own
            (4, None, "x"), (4, None, "x"), (None, " ", "x")]
    got = jaccard.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, text_id string")).collect()
    assert len(got) == 7 and {(1, a), (2, c), (3, d), (4, None), (None, " ")} < {(r["doc_id"], r["text"]) for r in got}
    assert len([r for r in got if r["text"] in (b, b + " end")]) == 1


def test_shards_keep_the_mixture(spark):
    rows = spark.range(1000).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 3 = 0, 'a', concat('b', id % 7)) AS source")
    got = sharding.interleaved_shards(rows).join(rows.select("doc_id", "source"), "doc_id").toPandas()
    assert got.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(125))).all()
    counts = got.groupby(["source", "shard"]).size().unstack()
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 2


def test_fingerprints(docs, no_docs):
    texts = docs.where("doc_id != 3").select("doc_id", "text")
    got, source = by_id(fingerprints.fingerprint_documents(texts)), {r["doc_id"]: r["text"] or "" for r in texts.collect()}
    ids = sorted(source)
    for a, b in zip(ids, ids[1:] + ids[:1]):
        half = len(source[a]) // 2
        assert got[a]["edited_sha256"] == hashlib.sha256((source[a][:len(source[a]) - half] + source[b][:half]).encode()).hexdigest()
    assert got[1]["near_next"] > 0.9 and got[2]["near_next"] < 0.1
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_texts_in_no_known_language_are_dropped(docs, no_docs):
    filters = [np.zeros((w, 256, language.FILTERS), np.float32) for w in language.WIDTHS]
    dense = np.zeros((language.FILTERS * len(filters), 3), np.float32)
    unsure, sure = (language.Network(["a", "b", "c"], filters, dense, np.array([x, 0, 0], np.float32)) for x in (0, 3))
    kept = lambda net: {r["doc_id"] for r in language.drop_unidentified(docs, net).collect()}
    assert kept(unsure) == {6} and kept(sure) == {None, 1, 2, 3, 6, 7, 8, 9}
    for table, rows in ((no_docs, 0), (docs, 9)):  # nothing to learn from
        unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
        assert language.drop_unidentified(unlabelled, language.train_on(unlabelled)).count() == rows


def test_models_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    named = language.document_languages(spark, tables).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = quality.document_quality(spark, tables).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_token_files_round_trip(docs, spark):
    from tokenizers import Tokenizer

    from salesloom.sources.tables import new_work_dir
    file, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_work_dir(spark, "tokens")
    token_files.write_tokens(docs, file, folder)
    got, start = token_files.read_tokens(spark, folder).orderBy("start").collect(), 0
    encoder = Tokenizer.from_file(file)
    want = sorted(((r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    for r, (_, text) in zip(got, want, strict=True):
        assert (r["start"], r["n_tokens"]) == (start, len(encoder.encode(text, add_special_tokens=False).ids) + 1)
        start += r["n_tokens"]


def test_byte_pairs_equal_the_library(docs):
    import tiktoken
    file = byte_pairs.rank_file()
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    got = byte_pairs.encode_texts(docs, byte_pairs.read_ranks(file)).collect()
    assert sorted((r["doc_id"] or 0, r["ids"]) for r in got) == sorted((r["doc_id"] or 0, library.encode_ordinary(r["text"] or "")) for r in docs.collect())


def test_words_that_come_again_are_folded_once(monkeypatch):
    """However many other words come between. All words are made up for the test."""
    folded, fold = [], byte_pairs.fold_word
    monkeypatch.setattr(byte_pairs, "fold_word", lambda word, ranks: folded.append(word) or fold(word, ranks))
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 5)
    ranks = {bytes([b]): b for b in range(256)} | {b"ag": 256, b"aga": 257}
    rows = [["again", *(f"word{n}{i}" for i in range(4))] for n in range(9)]
    batches = [pa.RecordBatch.from_arrays([pa.array([n]), pa.array([words])], ["doc_id", "words"]) for n, words in enumerate(rows)]
    got = [b.column("ids")[0].as_py() for b in byte_pairs._encode(iter(batches), ranks)]
    assert all(ids[:3] == [257, ord("i"), ord("n")] for ids in got)
    assert folded.count(b"again") == 1 and len(folded) == 37


def test_byte_pairs_round_trip_and_long_words(spark, no_docs):
    import tiktoken
    ranks = byte_pairs.read_ranks(byte_pairs.rank_file())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    texts = ["".join(rng.choices(["ab", "the", "aaaa", "é", "\U0001F600", " ", "\n", "'s", "12", "zq", "\x00", "#"], k=rng.randint(0, 60))) for _ in range(700)]
    texts += [None, "", "a" * 100_000, "".join(rng.choices("abcdefgh", k=100_000))]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for r in byte_pairs.decode_ids(byte_pairs.encode_texts(frame, ranks), ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert bytes(r["decoded"]) == text.encode()
        assert len(text) > 50_000 or r["ids"] == library.encode_ordinary(text)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(no_docs, ranks), ranks).count() == 0


def test_quality_without_labels_and_numbers_that_are_no_letters(docs, no_docs):
    none = quality.train_on(docs, docs.selectExpr("doc_id", "CAST(NULL AS INT) AS quality"))
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(no_docs, quality.train_on(no_docs, no_docs.selectExpr("doc_id", "1 AS quality"))).count() == 0
    assert [language.LETTER.search(t) is not None for t in ("²", "½ ①", "Ⅷ_", "é", "1 ß")] == [False, False, False, True, True]
