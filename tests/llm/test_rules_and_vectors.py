"""Quality rules and embedding operators against brute-force versions.

All texts, labels and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from salesloom.llm import rules, vector_codes, whitening

DOCS = "doc_id long, text string, lang string, n_words string"
VECTORS = "vec_id long, embedding array<float>, label int, code string"


def counted(text):
    """The counts of one text, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [s for s in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_text_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b", "a b c a b c", "A b c a b c", "é\U0001F600 ## x\n\né\U0001F600 ## x\r\n x", "same\nsame \nsame\nsame", "z" * 300_000]
    texts += ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "#", " ", "\x0b"], k=rng.randint(1, 400))) for _ in range(200)]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)] + [(3, "one", "en", "clash"), (None, "one", "en", "clash")]
    docs = spark.createDataFrame(rows, DOCS)
    got = rules.apply_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    want = sorted((i if i is not None else -1, *counted(t)) for i, t, _, _ in rows)
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got) == want
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) and r["kept"] != r["base_failed"] for r in got)
    assert rules.apply_rules(docs.where("false"), spark.createDataFrame([(1, 1)], "doc_id long, quality int")).count() == 0


@pytest.mark.parametrize("n,share,error", [(10, 0.2, 0.05), (400, 0.01, 0.02), (1000, 0.05, 0.001), (50, 0.3, 0.5)])
def test_most_errors_is_the_exact_binomial_bound(n, share, error):
    tail = [sum(math.comb(n, j) * share**j * (1 - share)**(n - j) for j in range(k + 1)) for k in range(int(n * share) + 1)]
    assert rules.most_errors(n, share, error) == sum(t <= error for t in tail) - 1


def test_cutoffs_keep_good_documents_of_every_stratum(spark):
    """Symbols mark low quality in one language and are usual in the other; a third has too few labels."""
    rng, rows, labels = random.Random(7), [], []
    for i in range(6000):
        lang, good = ("aa", "bb", "cc")[0 if i % 2 else 1 if i % 98 else 2], i % 5 > 0
        often = 0.3 if lang == "bb" or not good else 0.0
        rows.append((i, " ".join("word%d" % rng.randrange(10**6) + "#" * (rng.random() < often) for _ in range(60)), lang, ""))
        labels += [(i, int(good))]
    labels += [(1, 0), (2, None)]  # labelled both ways, and not labelled
    kept = {r["doc_id"]: r["kept"] for r in rules.apply_rules(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    share = {key: np.mean([kept[i] for i, _, lang, _ in rows if (lang, i % 5 > 0) == key]) for key in [("aa", True), ("aa", False), ("bb", True), ("cc", True), ("cc", False)]}
    assert share["aa", False] < 0.05 and share["cc", False] == 1
    assert min(share["aa", True], share["bb", True], share["cc", True]) >= 1 - rules.MOST_REJECTED


def vectors(spark, n, size, seed):
    """Random vectors with copies, and rows that no operator can use."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=size).round(3).tolist(), int(rng.integers(3)) or None, "x") for i in range(n)]
    rows += [(n + i, rows[i % 7][1], 1, "x") for i in range(50)] + [rows[5]]
    odd = [(-1, None, 1, "x"), (-2, [], 1, "x"), (-3, [None] * size, 1, "x"), (-4, [math.nan] * size, 1, "x"), (-5, [math.inf] * size, 1, "x"), (-6, [1.0] * (size + 1), 1, "x")]
    return rows, spark.createDataFrame(rows + odd, VECTORS)


def test_whitening(spark):
    rows, frame = vectors(spark, 400, 20, 1)
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    variance, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    want = np.abs((x - sums / n) @ directions[:, ::-1][:, :16] / np.sqrt(variance[::-1][:16]))
    got = whitening.whiten(frame).toPandas().sort_values(["vec_id", "component"])
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert len(got) == 16 * len(rows) and np.abs(np.abs(table.loc[[rows[i][0] for i in order]].to_numpy()) - want[order]).max() < 1e-8
    deviation = {r[0]: int(((n * v - sums)**2).sum()) for r, v in zip(rows, x)}
    assert set(got["n"]) == {n} and all(deviation[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    assert np.allclose(got["explained"][got["vec_id"] == 0], variance[::-1][:16] / variance.sum()) and got["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    flat = [(i, [float(i % 3), 1.0, 2.0 * (i % 3)], None, "") for i in range(9)]
    got = whitening.whiten(spark.createDataFrame(flat, VECTORS)).collect()
    assert {r["component"] for r in got} == {1} and len(got) == 9 and got[0]["explained"] == pytest.approx(1)
    for few in (flat[:1], []):
        assert whitening.whiten(spark.createDataFrame(few, VECTORS)).count() == 0


def k_means(rows):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    parts = np.pad(x, ((0, 0), (0, -x.shape[1] % 4))).reshape(len(x), 4, -1)
    books = parts[sorted(range(len(rows)), key=lambda i: (rows[i][0], x[i].tolist()))[:256]].copy()
    for turn in range(5):
        distances = ((parts[:, None] - books[None])**2).sum(axis=-1)
        code = distances.argmin(axis=1)
        for p, j in [(p, j) for p in range(4) for j in range(len(books))] if turn < 4 else []:
            if (code[:, p] == j).any():
                books[j, p] = parts[code[:, p] == j, p].sum(axis=0) // (code[:, p] == j).sum()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    return ["".join(f"{c:02x}" for c in r) for r in code], distances.min(axis=1).sum(axis=1), digest


@pytest.mark.parametrize("n,size", [(900, 8), (40, 6), (600, 16)])
def test_vector_codes(spark, n, size):
    rows, frame = vectors(spark, n, size, n)
    code, error, digest = k_means(rows)
    totals = Counter()
    for r, e in zip(rows, error):
        totals[r[2]] += int(e)
    got = sorted(tuple(r) for r in vector_codes.compress(frame).collect())
    assert got == sorted((r[0], c, int(e), totals[r[2]], digest) for r, c, e in zip(rows, code, error))
    assert vector_codes.compress(frame.where("false")).count() == 0


def test_bounds_spare_comparisons_and_large_numbers_stay_exact():
    rng = np.random.default_rng(4)
    parts = rng.integers(-50, 50, (500, 4)) + 1000 * rng.integers(0, 8, (500, 1))
    history = [np.array([[[1000 * j] * 4 for j in range(8)]])]
    code, bound, made = np.zeros(500, int), np.zeros(500), np.full(500, -1)
    vector_codes.assign(parts, history, 0, code, bound, made)
    history.append(history[0] + rng.integers(-9, 9, history[0].shape))
    error = vector_codes.assign(parts, history, 0, code, bound, made)
    assert (made == 0).all() and (error == ((parts[:, None] - history[1][0])**2).sum(axis=2).min(axis=1)).all()
    large = np.array([[2**30 + 1, 0], [2**30, 0]])
    code, bound, made = np.zeros(2, int), np.zeros(2), np.full(2, -1)
    assert vector_codes.assign(large, [large[None, ::-1]], 0, code, bound, made).tolist() == [0, 0] and code.tolist() == [1, 0]
