"""The corpus queries over whole tables: columns derived from the operators, held-out accuracy and odd rows."""

import re
import zlib
from collections import defaultdict

import pytest

from larder.llm import queries
from larder.sources.tables import read_table
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return read_table(spark, folder, "documents").collect()


def share(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_licence_columns(spark, folder, documents):
    texts = {r.doc_id: r.text for r in documents}
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    rows = queries.license_scan_query(spark, folder).collect()
    assert len(rows) == len(documents)
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        hits = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p]
        places = [i for i, _ in hits]
        expected = (len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_mix_columns(spark, folder, documents):
    sizes = defaultdict(int)
    for r in documents:
        sizes[r.source] += len(WORD.findall(r.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, open_names, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_names:
        total = sum(weights[n] for n in open_names)
        full = {n for n in open_names if left * weights[n] / total >= 2 * sizes[n]}
        for name in full or open_names:
            targets[name] = 2 * sizes[name] if full else left * weights[name] / total
        left -= sum(targets[n] for n in full)
        open_names = open_names - full if full else set()
    source = {r.doc_id: r.source for r in documents}
    rows = queries.source_mix_query(spark, folder).collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert row.source_size == sizes[source[row.doc_id]] and row.target == pytest.approx(targets[source[row.doc_id]])
        assert 0 <= row.taken <= 2 * row["size"]
    assert sorted(rows) == sorted(queries.source_mix_query(spark, folder).collect())


def test_languages_of_documents_that_were_not_learned_from(spark, folder, documents):
    langs = {r.doc_id: r.lang for r in documents}
    rows = [r for r in queries.language_query(spark, folder).collect() if r.held_out]
    assert {r.doc_id for r in rows} == {i for i in langs if share(i, 4) == 2}
    told = [r for r in rows if langs[r.doc_id] is not None and r.lang_pred != "und"]
    assert sum(r.lang_pred == langs[r.doc_id] for r in told) >= 0.95 * len(told) > 0


def test_scores_counts_and_near_duplicates_cover_every_document(spark, folder, documents):
    ids = sorted(r.doc_id for r in documents)
    scores = queries.ngram_scores_query(spark, folder).collect()
    assert sorted(r.doc_id for r in scores) == ids and all(r.held_out == (share(r.doc_id, 5) == 1) and r.score < 0 for r in scores)
    counts = queries.token_counts_query(spark, folder).collect()
    assert sorted(r.doc_id for r in counts) == ids and all(r.over_limit == (r.n_tokens > 4096) for r in counts)
    rated = queries.quality_rules_query(spark, folder).collect()
    assert sorted(r.doc_id for r in rated) == ids and not any(r.kept and r.base_failed for r in rated)
    classes = queries.similar_documents_query(spark, folder).collect()
    assert sorted(r.doc_id for r in classes) == ids and all(r.component_id <= r.doc_id for r in classes)
