"""Clustering, compression and passage search against brute force on small rows built here."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from larder.llm import centroids, contamination, queries, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def vector_rows(count, size, seed):
    """Made up for the test: grouped points, many copies of one, and vectors that take no part."""
    draw = random.Random(seed)
    middles = [[draw.uniform(-2, 2) for _ in range(size)] for _ in range(5)]
    rows = [(i, [m + draw.gauss(0, 0.3) for m in middles[i % 5]], draw.choice([0, 1, 2, None])) for i in range(count)]
    rows += [(count + i, [0.25] * size, None) for i in range(60)]
    odd = [None, [], [0.5] * (size - 1), [None] + [0.5] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return rows + [(10_000 + i, vector, 1) for i, vector in enumerate(odd)] + [(20_000, [0.0] * size, 2), (20_001, [0.0] * size, 2)]


def kept(rows, size, scale):
    usable = [r for r in rows if r[1] and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, [math.floor(scale * x) for x in vector], label) for i, vector, label in usable]


def nearest(point, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centres]
    return min(range(len(centres)), key=lambda i: (distances[i], i)), min(distances)


def moved_means(points, centres):
    members = [[] for _ in centres]
    for point in points:
        members[nearest(point, centres)[0]].append(point)
    return [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else c for own, c in zip(members, centres, strict=True)]


def test_clusters_equal_brute_force(spark, tmp_path):
    rows = vector_rows(700, 64, 3)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    points = kept(rows, 64, 64)
    centres = [p for _, p, _ in sorted(points, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]]
    for _ in range(3):
        centres = moved_means([p for _, p, _ in points], centres)
    expected = {i: nearest(p, centres) for i, p, _ in points}
    inertia = [sum(d for c, d in expected.values() if c == k) for k in range(16)]
    found = {r.vec_id: r for r in queries.vector_clusters_query(spark, str(tmp_path)).collect()}
    assert {i: (r.cluster, r.distance) for i, r in found.items()} == expected
    for row in found.values():
        text = ",".join(map(str, centres[row.cluster]))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (row.cluster_inertia, row.inertia) == (inertia[row.cluster], sum(inertia))


def test_boxes_leave_out_far_centroids_but_never_the_nearest():
    draw = np.random.default_rng(5)
    for _ in range(200):
        points, centres = draw.integers(-20, 20, (30, 3)) + 15, draw.integers(-60, 60, (12, 3))
        near = set(centroids.candidates(points.min(axis=0), points.max(axis=0), centres).tolist())
        assert {nearest(p, centres.tolist())[0] for p in points.tolist()} <= near
    far = np.array([[0, 0], [100, 100]])
    assert centroids.candidates(np.array([-1, -1]), np.array([1, 1]), far).tolist() == [0]


def test_the_curve_passes_every_cell_once_by_single_steps():
    side = 1 << centroids.CURVE_BITS
    for size in (2, 3):
        cells = np.stack(np.meshgrid(*[np.arange(side)] * size), axis=-1).reshape(-1, size)
        keys = centroids.curve_keys(cells, 0, side - 1)
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_vector_codes_equal_brute_force(spark, tmp_path):
    rows = vector_rows(500, 32, 4)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    points = kept(rows, 32, 256)
    books = []
    for part in range(16):
        cut = [p[2 * part : 2 * part + 2] for _, p, _ in points]
        book = [p[2 * part : 2 * part + 2] for _, p, _ in sorted(points)[:64]]
        for _ in range(2):
            book = moved_means(cut, book)
        books.append(book)
    expected, label_errors = {}, {}
    for i, p, label in points:
        codes = [nearest(p[2 * part : 2 * part + 2], books[part]) for part in range(16)]
        error = sum(d for _, d in codes)
        expected[i] = ("".join(f"{c:02x}" for c, _ in codes), error, label)
        label_errors[label] = label_errors.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = queries.vector_codes_query(spark, str(tmp_path)).collect()
    assert len(found) == len(expected)
    for row in found:
        code, error, label = expected[row.vec_id]
        assert (row.code, row.error, row.label_error, row.codebooks_sha256) == (code, error, label_errors[label], digest)


def test_few_repeated_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int, cluster string, code string"
    empty = spark.createDataFrame([], schema)
    assert centroids.cluster_vectors(empty, size=4).rows.collect() == []
    assert vector_codes.compress_vectors(empty).rows.collect() == []
    few = spark.createDataFrame([(None, [0.5] * 16, 1, "x", "y"), (7, [0.5] * 16, 1, "x", "y"), (7, [0.5] * 16, 1, "x", "y")], schema)
    clustered = centroids.cluster_vectors(few, size=16)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in clustered.rows.collect()) == [(0, 0, 0), (7, 0, 0), (7, 0, 0)]
    coded = vector_codes.compress_vectors(few).rows.collect()
    assert [(bytes(r.code), r.error, r.row.code) for r in coded] == [(bytes(16), 0, "y")] * 3
    with pytest.raises(ValueError, match="no 3 equal parts"):
        vector_codes.compress_vectors(few, parts=3)


def words_of(text):
    return WORD.findall((text or "").translate(CAPITALS))


def passages_by_hand(text, items, window=10):
    words = words_of(text)
    hit, named = set(), set()
    for item, question in items:
        own = words_of(question)
        for i in range(max(len(own) - window, 0) + 1 if own else 0):
            part = own[i : i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    named |= {str(item)} - {"None"}
    return len(words), len(hit), named


def test_passages_of_test_items_equal_brute_force(spark, tmp_path):
    """Texts and questions are made up for the test."""
    draw = random.Random(11)
    some = lambda n: [draw.choice(["Été", "b", "ab", "a", "字", "X1", "straße", "İ"]) for _ in range(n)]
    questions = [" ".join(some(n)) for n in (1, 2, 9, 10, 11, 25, 40, 40)]
    items = [*enumerate(questions), (7, "never seen anywhere"), (30, None), (31, ""), (32, "?!"), (None, questions[5]), (40, questions[4])]
    glue = ["  ", "\n", ", ", "-", "\x85 "]
    texts = [None, "", " .. ", questions[6], questions[6].upper(), "x" + questions[6]]
    for _ in range(60):
        words = some(draw.randrange(12)) + draw.choice(questions).split()[draw.randrange(4) :] + some(draw.randrange(9))
        texts.append("".join(w + draw.choice(glue) for w in words))
    texts.append(" ".join([*some(4_000), questions[7]]))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, item long, items string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame = spark.createDataFrame(items, "item_id long, text string")
    frame.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.contamination_query(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for row in found:
        n_words, n_hit, named = passages_by_hand(texts[row.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (n_words, n_hit, len(named), digest), texts[row.doc_id][:200]
        assert row.contaminated == (n_hit > 0)
        for run in row.passages:
            passage = texts[row.doc_id][run.start : run.stop].translate(CAPITALS)
            words = words_of(texts[row.doc_id])[run.first_word : run.first_word + run.n_words]
            assert words_of(passage) == words and passage.startswith(words[0]) and passage.endswith(words[-1])
    # Small automatons, one after the other, find the same.
    parted = contamination.find_passages(docs, frame, automaton_chars=400).collect()
    same = lambda rows: sorted((r.doc_id, r.n_words, r.passages) for r in rows)
    assert same(parted) == same(found)


def test_nothing_to_search_or_to_search_for(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert [(r.doc_id, r.n_words, r.passages, r["items"]) for r in contamination.find_passages(docs, items).collect()] == [(1, 2, [], [])]
    assert contamination.find_passages(docs.limit(0), items).collect() == []
