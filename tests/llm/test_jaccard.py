"""Links between near copies against brute force. All texts are made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from salesloom.llm import jaccard


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    """Pairs at the edge of the similarity, of every small size and some large ones."""
    rng = np.random.default_rng(percent)
    for n in [*range(2, 150), 999, 20_000]:
        for _ in range(20 if n < 150 else 3):
            every = np.unique(rng.integers(0, 2**64, 2 * n, dtype=np.uint64))
            shared = int(rng.integers(1, n + 1))
            own = shared * (100 - percent) // percent  # n-grams that only one of the two has
            cut = int(rng.integers(0, own + 1))
            every = rng.permutation(every[:shared + own]) if rng.random() < 0.5 else rng.permutation(every)[:shared + own]
            a, b = np.sort(every[:shared + cut]), np.sort(np.concatenate([every[:shared], every[shared + cut:]]))
            if len(a) + len(b) > 2 * shared:
                assert np.intersect1d(jaccard.signatures(a, percent), jaccard.signatures(b, percent)).size


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, words, percent):
    rng, texts = random.Random(words), []
    names = ["w%d" % i for i in range(3000)]
    shared = rng.choices(names, k=60)
    for length in [3, 5, 12, 30, 60, 120, 300] * 3:
        base = rng.choices(names, k=length) + (shared if length > 100 else [])
        texts.append(base)
        for _ in range(14):  # edited copies of the text and of its other copies
            copy = list(texts[-1] if rng.random() < 0.5 else base)
            for _ in range(rng.randint(0, 1 + length // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(names)
            texts.append(copy)
    sets = [{tuple(t[i:i + words]) for i in range(max(1, len(t) - words + 1))} for t in texts]
    name = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and name[a] != name[b]:
            low, high = sorted((name[a], name[b]))
            name = [low if x == high else x for x in name]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_documents(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), name[i]) for i in range(len(texts))}
    assert 21 < len(set(name)) < len(texts)


def test_signatures_take_little_room():
    """Every signature is shuffled, so it leaves the upper bytes of its number empty."""
    ngrams = np.sort(np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64))
    assert 100 < len(jaccard.signatures(ngrams, 80)) and jaccard.signatures(ngrams, 80).max() < 2**jaccard.SIGNATURE_BITS


def test_links_read_each_text_of_a_pair_once(spark):
    """Repeated rows and rows without an id count once; texts outside all pairs are not read."""
    a, b, c = (" ".join(words) for words in ("abcdefghijklmnopqrst", "abcdefghijklmnopqrsx", "abcdefghijxxxxqrstuv"))
    rows = [(1, a, 11, 18)] * 3 + [(None, b, 12, 18)] * 2 + [(3, c, 13, 18), (4, "not in a pair", 14, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id long, n long").selectExpr("*", "xxhash64(text) AS text_id")
    pairs = spark.createDataFrame([(11, 12, 18, 18), (11, 13, 18, 18)], "a long, b long, n_a long, n_b long")
    jaccard.work_root(spark)
    links = jaccard._links(pairs, docs.select("doc_id", "text", "text_id"), docs.drop("text"), 3, 80)
    assert [tuple(r) for r in links.collect()] == [(11, 12)]
