"""Stages of the corpus pipeline on small rows built here."""

import random

import pytest

import corpus_pipeline

#: Made up for the test: languages with a few hundred words of their own syllables.
SYLLABLES = {
    "aa": "ka to mi ru se no ha yo",
    "bb": "sch ein ung ver ich tel gen auf",
    "cc": "tion ous ment que ble eur ois aux",
    "dd": "zyw prz cki wlo dzi kow jsz gry",
}


def texts_in(lang: str, count: int, words: int, seed: int) -> list[str]:
    rng, parts = random.Random(lang), SYLLABLES[lang].split()
    vocabulary = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(300)]
    rng = random.Random(seed)
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]


@pytest.fixture(scope="module")
def labelled():
    return [(text, lang) for lang in ("aa", "bb", "cc") for text in texts_in(lang, 60, 200, 1)]


def kept(spark, rows):
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, text string, lang string")
    return {r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()}


def test_language_stage_keeps_what_the_learned_languages_explain(spark, labelled):
    rng = random.Random(3)
    gibberish = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60))
    three = " ".join(texts_in(lang, 1, 60, 2)[0] for lang in ("aa", "bb", "cc"))
    rows = [(texts_in("aa", 1, 60, 2)[0], None), (three, None), ("Ok", None)]
    others = [(texts_in("dd", 1, 60, 2)[0], None), (gibberish, None), ("12 !", None), (None, None)]
    assert kept(spark, labelled + rows + others) == set(range(len(labelled) + len(rows)))


def test_language_stage_keeps_all_texts_with_letters_if_none_is_labelled(spark):
    assert kept(spark, [("some words", None), ("x", None), ("12 !", None), (None, None)]) == {0, 1}


def frame(spark, rows):
    """Documents made up for the test, with a column that the stages have no use for."""
    docs = [(i, text, lang, source, len(text or ""), "kept") for i, (text, lang, source) in enumerate(rows)]
    return spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, quality string")


def test_quality_stage_drops_poor_texts_and_cleans_the_others(spark):
    prose = texts_in("aa", 3, 80, 5)
    rows = [prose[0], f"{prose[1]}\nhome | about | news | contact", "too short", None, "", "same words here " * 40]
    docs = frame(spark, [(text, "aa", "web") for text in rows])
    found = {r.doc_id: r for r in corpus_pipeline.of_good_quality(spark, docs, "").collect()}
    assert {i: r.text for i, r in found.items()} == {0: prose[0], 1: prose[1]}
    assert found[1].n_chars == len(prose[1]) and found[1].quality == "kept"


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark):
    one, other = texts_in("aa", 2, 120, 6)
    near = one.rsplit(" ", 2)[0] + " changed ending"
    docs = frame(spark, [(text, "aa", None) for text in (other, one, near, one, None, "", other + " more", None)])
    repeated = docs.union(docs.where("doc_id IN (0, 4)"))
    found = corpus_pipeline.without_near_duplicates(spark, repeated, "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 4, 5, 7]


def test_mix_stage_repeats_and_thins_sources(spark):
    texts = texts_in("aa", 300, 20, 7)
    docs = frame(spark, [(text, "aa", "large" if i % 3 else "small") for i, text in enumerate(texts)])
    taken = {r.source: r["count"] for r in corpus_pipeline.mixed_to_weights(spark, docs, "").groupBy("source").count().collect()}
    # Weights 3 and 1 would give the large source 337 of 450 texts and the small one 113.
    assert abs(taken["large"] - 337.5) < 40 and abs(taken["small"] - 112.5) < 25


def test_the_whole_pipeline_encodes_what_its_stages_keep(spark, labelled, tmp_path):
    import os

    import tiktoken

    from larder.llm import bpe

    rows = [(text, lang, "web") for text, lang in labelled]
    junk = [("short", "aa", "web"), (None, None, None), (labelled[0][0], "aa", "web"), (texts_in("dd", 1, 90, 3)[0], None, "web")]
    docs = frame(spark, rows + junk)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One source with a share of 150% takes every text once or twice.
    assert {r.doc_id for r in found} == set(range(len(labelled))) and len(found) > 1.3 * len(labelled)
    ranks = bpe.codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).ranks
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    assert all(r.ids == library.encode_ordinary(labelled[r.doc_id][0]) for r in found)
