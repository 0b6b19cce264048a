"""Corpus operations against brute-force versions and exact round trips on small rows built here."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import bpe, language, licenses, mixing, neighbours, ngram_model, quality, shingle_join, token_counts, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STORY = " ".join(f"word{i % 83} and{i % 7}" for i in range(300))
#: Made up for the test: ordinary, empty, missing, repeated, very long and odd texts.
TEXTS = [
    "The licence of this file: MIT License. It's here, isn't it?  \n\n Yes!",
    None,
    "",
    " \n\t ",
    "x",
    "été 字字 🙂 12,5 kg　\x85 ▁▁ a",
    STORY,
    STORY,
    STORY.replace("word5 ", "other "),
    "a" * 3000,
    "<|endoftext|> is ordinary text",
    "Licensed under the Apache License, Version 2.0. General  Public LICENSE; licensed under CC BY-NC 4.0",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operations use themselves."""
    rows = [(i, t, "en", ("a", None, "b")[i % 3], i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, id string")


def by_id(frame, name="doc_id"):
    return {row[name]: row for row in frame.collect()}


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs):
    import tiktoken

    ranks = bpe.codec(path("byte_bpe_50k.tiktoken")).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, path("byte_bpe_50k.tiktoken"))
    digests = by_id(bpe.round_trip_digests(docs, path("byte_bpe_50k.tiktoken")))
    decoded = by_id(bpe.decode_ids(encoded, path("byte_bpe_50k.tiktoken")))
    for i, row in by_id(encoded).items():
        ids = library.encode_ordinary(TEXTS[i] or "")
        assert row.ids == ids
        assert decoded[i].text == (TEXTS[i] or "")
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()


def test_token_counts_equal_the_whole_encoding(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    for i, row in by_id(token_counts.count_tokens(docs, path("piece_bpe_32k.model"))).items():
        assert row.n_tokens == len(library.encode(TEXTS[i] or ""))
        assert row.n_bytes == len((TEXTS[i] or "").encode())


def test_token_files_read_back_as_written(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    files = token_files.write_token_files(docs, path("byte_bpe_50k.json"), 2)
    field = T.StructField("crc", T.LongType())
    crc = lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),)
    rows = by_id(token_files.decode_frames(token_files.read_blocks(spark, files), files, crc, [field]), "id")
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert (rows[i].start, rows[i].n_tokens, rows[i].crc) == expected
        start += len(ids)
    assert token_files.read_document(spark, files, 4).first().tokens[-1] == 2


def test_token_files_are_read_from_their_folder_alone(spark, tmp_path):
    """Texts made up for the test: enough short ones to train a dictionary."""
    from tokenizers import Tokenizer

    draw = random.Random(9)
    words = ["river", "stone", "Été", "12", "market", "of", "the", "quiet", "字"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(200))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    written = token_files.write_token_files(docs, path("byte_bpe_50k.json"), 2, f"{tmp_path}/files", dictionary_bytes=4096)
    opened = token_files.open_token_files(spark, f"{tmp_path}/files")
    assert opened == written and opened.dictionary
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for i in (0, 399, 799):
        (row,) = token_files.read_document(spark, opened, i).collect()
        assert row.tokens == [*library.encode(texts[i], add_special_tokens=False).ids, 2]


def test_licence_phrases_and_templates(docs):
    rows = by_id(licenses.scan_licenses(docs))
    assert [tuple(x) for x in rows[0].phrases] == [("mit", 5)]
    assert [tuple(x) for x in rows[11].phrases] == [("apache", 3), ("gpl", 8)]
    assert [x.label for x in rows[11].spans if x.coverage == 1.0] == ["cc-by-nc"]
    assert all(not row.phrases and not row.spans for i, row in rows.items() if i not in (0, 11))


def test_licences_with_strayed_words_and_close_relatives(spark):
    """Licence notices as they are, and one with words that strayed in."""
    wording = dict(licenses.TEMPLATES)
    cut = wording["mit"].index("subject to the following")
    strayed = wording["mit"][:cut] + "(the above copyright notice applies) " + wording["mit"][cut:]
    texts = {f"// {text}\n code": [label] for label, text in wording.items()}
    texts |= {strayed: ["mit"], f"{wording['isc']} x y z {strayed} {strayed}": ["isc", "mit", "mit"], wording["mit"][: cut // 2]: []}
    older = wording["gpl"].replace("version 3", "version 2").replace("program", "file")
    texts[older] = ["gpl"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = by_id(licenses.scan_licenses(docs))
    assert {text: [x.label for x in rows[i].spans] for i, text in enumerate(texts)} == texts


def test_licence_phrases_equal_brute_force(spark):
    """Texts made up for the test, from words of the phrases."""
    draw = random.Random(12)
    words = ["MIT", "mit", "License", "license", "Apache", "general", "public", "é", "7"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "\n", "-", ", "]) for _ in range(draw.randrange(40))) for _ in range(200)]
    rows = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [
            (label, at)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(found))
            if found[at : at + len(phrase.split())] == phrase.split()
        ]
        assert rows[i].n_words == len(found) and sorted(tuple(x) for x in rows[i].phrases) == sorted(places)


def test_creative_commons_notices_in_their_usual_wordings(spark):
    """Lines made up for the test, in wordings that web pages use."""
    lines = {
        "Licensed under CC BY 3.0": ["cc-by"],
        "Licensed under CC BY-SA 3.0": ["cc-by-sa"],
        "Licensed under CC BY-SA 4.0.": ["cc-by-sa"],
        "This text is licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "Released under CC BY-NC-ND 4.0": ["cc-by-nc-nd"],
        "Photo: A. Smith, CC-BY-ND-2.5": ["cc-by-nd"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
        "Text is available under the Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": ["cc-by-nc-nd"],
        "Terms: https://creativecommons.org/licenses/by-nc/2.0/": ["cc-by-nc"],
        "Licensed under a Creative Commons License": ["cc"],
        "Data under CC0 1.0": ["cc0"],
        "The letter went to Ann, cc by mail to Bob": [],
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    rows = by_id(licenses.scan_licenses(docs))
    assert {text: [x.label for x in rows[i].spans] for i, text in enumerate(lines)} == lines
    assert (rows[1].spans[0].first_word, rows[1].spans[0].last_word) == (0, 6)


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    rows = by_id(shingle_join.similar_classes(docs), "id")
    assert {i: (len(sets[i]), component[i]) for i in sets} == {i: (r.n_shingles, r.component_id) for i, r in rows.items()}


def test_linked_classes_merge_and_others_stay(spark):
    classed = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6)], "node long, component long")
    links = spark.createDataFrame([(2, 3), (5, 4), (5, 3)], "node long, hub long")
    merged = shingle_join.merged_classes(classed, links)
    assert {r.node: r.component for r in merged.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6}
    assert shingle_join.merged_classes(classed, links.limit(0)).count() == 6


def test_chains_of_near_duplicates_match_all_pairs(spark):
    """Texts made up for the test: each changes a few words of an earlier one, so that links form long chains."""
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(400)}" for _ in range(80)] for _ in range(6)]
    for _ in range(150):
        text = list(rng.choice(texts[-20:]))
        for _ in range(rng.randint(1, 3)):
            text[rng.randrange(len(text))] = f"w{rng.randrange(400)}"
        texts.append(text)
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in texts]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = by_id(shingle_join.similar_classes(docs), "id")
    assert component == [rows[i].component_id for i in range(len(texts))]
    assert 1 < len(set(component)) < len(texts)


def test_quality_measures_match_counting(docs):
    rows = {row.doc.doc_id: row.quality for row in quality.rate_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(repeated))
        assert rows[i].word_chars == sum(map(len, words))


def test_quality_rejects_navigation_and_keeps_prose(spark):
    prose = " ".join(f"Item{i} near{i} place{i} holds{i}." for i in range(20))
    rows = [(1, prose), (2, " | ".join(f"item{i}" for i in range(80))), (3, prose + "\nAll rights reserved.")]
    rated = {r.doc.doc_id: r.quality for r in quality.rate_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [rated[i].kept for i in (1, 2, 3)] == [True, False, True]
    assert rated[3].clean_text == prose


def test_quality_cuts_stock_phrases_but_not_their_words(spark):
    """Lines made up for the test."""
    recipe = [
        "Put each cookie on a cold plate.",
        "",
        "The old mill was powered by water.",
        "'Now click here,' said the teacher.",
        "They wrote the privacy policy in May.",
        "",
        " ".join(f"Step{i} takes{i} time{i}." for i in range(20)),
    ]
    stock = [
        "We use cookies to improve this site.",
        "Accept all cookies",
        "Proudly powered by WordPress",
        "Click here to subscribe",
        "Privacy Policy | Terms of Service",
        "© 2020 Example. All rights reserved.",
        "Subscribe to our weekly newsletter!",
    ]
    text = "\n".join([*stock[:4], *recipe, *stock[4:]])
    rated = quality.rate_quality(spark.createDataFrame([(1, text)], "doc_id int, text string"), most_lost=0.9).first().quality
    assert rated.clean_text == "\n".join(recipe)
    assert rated.kept


def test_quality_cuts_footers_of_any_language(spark):
    """Texts and footers made up for the test."""
    footers = ["Alle Rechte vorbehalten, 2024", "Tous droits réservés", "Todos los derechos reservados"]
    body = lambda i: " ".join(f"Word{i}x{j} stands{j} here{i}." for j in range(20))
    texts = [f"{body(i)}\n\nLine {'abcdefghijklmnopqrstuvwxyz'[i % 26] * (1 + i // 26)} ends it.\n{footers[i % 3].replace('2024', str(2000 + i))}" for i in range(36)]
    # Forty copies of one text: their last line is no footer.
    texts += [body(99) + "\nSo ended the story."] * 40 + [None, "", "Alle Rechte vorbehalten, 2024"]
    rows = quality.rate_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    rated = {r.doc.doc_id: r.quality for r in rows}
    for i in range(36):
        assert rated[i].clean_text == texts[i].rpartition("\n")[0] and rated[i].kept
    assert all(rated[i].clean_text == texts[i] for i in range(36, 76))
    assert rated[78].clean_text == texts[78]
    assert quality.widespread_lines(spark.createDataFrame([], "text string")) == []


def test_mix_targets_and_copies(docs):
    weights = mixing.cyclic_weights(mixing.source_sizes(docs))
    rows = mixing.with_copies(docs, weights).collect()
    targets = {r.doc.source: (r.source_size, r.target) for r in rows}
    total = sum(size for size, _ in targets.values())
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * size + 1e-6 for size, t in targets.values())
    assert all(np.floor(r.target / r.source_size) <= r.copies <= np.ceil(r.target / r.source_size) for r in rows)
    mixed = mixing.mixed_documents(docs, weights)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


@pytest.mark.parametrize("order", [2, 3])
def test_ngram_probabilities_of_all_next_tokens_sum_to_one(docs, order):
    folder = ngram_model.train(docs, order=order)
    model = ngram_model.ngram_model(folder)
    found = [model.file(f"words-{i}.keys") for i in range(model.slices)]
    tokens = np.append(np.concatenate([x for x in found if x is not None]), np.uint64(12345))
    for context in (tokens[:2], tokens[[5, 7]], [ngram_model.START] * 2, np.array([999, 998], np.uint64)):
        before = np.tile(np.array(context, np.uint64), (len(tokens), 1))[:, 3 - order :]
        _, scores = model.token_scores(np.column_stack([before, tokens]))
        assert (10**scores).sum() == pytest.approx(1.0)
    rows = by_id(ngram_model.score(docs, folder))
    assert (rows[1].n_tokens, rows[6].n_tokens) == (1, len(WORD.findall(STORY)) + 1)


def kneser_ney_by_hand(texts, order):
    """The model written as its textbook recursion over tuples of words."""
    split = lambda text: ["<s>"] * (order - 1) + text.lower().split() + ["</s>"]
    uses = {order: Counter(tuple(t[i : i + order]) for t in map(split, texts) for i in range(len(t) - order + 1))}
    for length in range(order - 1, 0, -1):
        uses[length] = Counter(gram[1:] for gram in uses[length + 1])
    taken = {}
    for length, counts in uses.items():
        classes = Counter(counts.values())
        share = ngram_model.discounts(np.array([classes[k] for k in (1, 2, 3, 4)]))
        taken[length] = lambda n, share=share: share[min(n, 3) - 1] if n else 0.0

    def chance(gram):
        length = len(gram)
        if not gram:
            return 1 / (len(uses[1]) + 1)
        after = {g: n for g, n in uses[length].items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        total, own = sum(after.values()), uses[length][gram]
        spare = sum(taken[length](n) for n in after.values())
        return (own - taken[length](own)) / total + spare / total * chance(gram[1:])

    def score(text):
        tokens = split(text)
        return sum(math.log10(chance(tuple(tokens[i : i + order]))) for i in range(len(tokens) - order + 1))

    return score


@pytest.mark.parametrize("order", [2, 3])
def test_ngram_scores_equal_the_model_written_out(spark, order):
    """Sentences made up for the test."""
    draw = random.Random(8)
    texts = [" ".join(draw.choice(["the", "The", "cat", "dog", "sat", "on", "mat"]) for _ in range(draw.randrange(9))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, "the bird sat"])), "doc_id int, text string")
    rows = by_id(ngram_model.score(docs, ngram_model.train(docs.where("doc_id < 60"), order=order)))
    by_hand = kneser_ney_by_hand(texts, order)
    counts = Counter(word for text in texts for word in [*text.lower().split(), "</s>"])
    for i, text in enumerate([*texts, "the bird sat"]):
        tokens = [*text.lower().split(), "</s>"]
        base = sum(math.log10((counts[t] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for t in tokens)
        assert rows[i].score == pytest.approx(by_hand(text)) and rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(tokens), counts.total())


def test_counts_beyond_32_bits_stay_whole(tmp_path):
    many = 5_000_000_000
    grams = np.array([[3, 4], [3, 5]], np.uint64)
    batch = ngram_model.sliced(1, grams, np.array([many, 7]), np.zeros(2, np.int64))
    shorter = ngram_model.level_writer(str(tmp_path), 1, 2, True)(pa.Table.from_batches([batch, batch]))
    ngram_model.level_writer(str(tmp_path), 1, 1, False)(shorter)
    np.save(f"{tmp_path}/slices.npy", np.array([1, 2]))
    model = ngram_model.NgramModel(str(tmp_path))
    assert model.tokens == 2 * many + 14
    count, scores = model.token_scores(grams)
    assert count.tolist() == [2 * many, 14] and 10 ** scores[0] == pytest.approx(1.0)


def test_languages_and_mixtures(spark):
    english = "the cat and the dog went to the market with their friends to buy some bread"
    french = "le chat et le chien sont partis au marché avec leurs amis pour acheter du pain"
    rows = [(0, english, "en"), (1, french, "fr"), (2, "123 !", None), (3, None, "en"), (4, f"{english} {french}", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.train_language_model(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", language.language_of(model, F.col("text")).alias("found")).collect()}
    assert [found[i].lang for i in range(4)] == ["en", "fr", "und", "und"]
    assert sorted(found[4].languages) == ["en", "fr"]


def test_neighbours_find_nearly_all_of_the_nearest(spark):
    points = np.random.default_rng(5).normal(size=(600, 16)).astype(np.float32)
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    odd = [(None, [9.0] * 16), (2**60 + 1, [-9.0] * 16), (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, 2.0]), (904, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = points.astype(float) @ points[query].astype(float)
        scores[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-scores)[:10].tolist()))
    assert {r.query_id for r in found} == set(range(0, 600, 20))
    assert hits >= 0.9 * 300


def all_nearest(points, query, k):
    scores = points @ points[query]
    scores[query] = -np.inf
    return np.lexsort((np.arange(len(points)), -scores))[:k].tolist()


def test_no_near_vector_is_missed_among_many_components(spark):
    points = np.random.default_rng(8).normal(size=(2000, 256))
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id < 20"), k=10).orderBy("rank").collect()
    assert all([r.vec_id for r in found if r.query_id == i] == all_nearest(points, i, 10) for i in range(20))


def test_repeated_vectors_take_one_place_among_the_nearest(spark):
    points = np.random.default_rng(6).normal(size=(80, 8))
    rows = [(i, x.tolist()) for i, x in enumerate(points)] * 3
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id < 5"), k=10, visit=1.0).orderBy("rank").collect()
    assert all([r.vec_id for r in found if r.query_id == i] == all_nearest(points, i, 10) for i in range(5))


def test_short_vectors_are_ranked_by_their_exact_scores(spark):
    points = np.random.default_rng(7).normal(size=(80, 8)) * 1e-8
    points[70:] = points[9]
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id < 10"), k=10, visit=1.0).orderBy("rank").collect()
    for i in range(10):
        scores = [sum(a * b for a, b in zip(x, points[i], strict=True)) for x in points]
        nearest = sorted((j for j in range(80) if j != i), key=lambda j: (-scores[j], j))[:10]
        assert [(r.vec_id, r.score) for r in found if r.query_id == i] == [(j, scores[j]) for j in nearest]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert bpe.encode_texts(none, path("byte_bpe_50k.tiktoken")).count() == 0
    assert shingle_join.similar_classes(none).count() == 0
    assert ngram_model.score(docs, ngram_model.train(none)).agg(F.sum("score")).first()[0] == 0
    assert mixing.mixed_documents(none, mixing.cyclic_weights(mixing.source_sizes(none))).count() == 0
    files = token_files.write_token_files(none, path("byte_bpe_50k.json"), 2)
    assert token_files.read_blocks(spark, files).count() == 0
