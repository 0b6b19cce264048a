"""Near-duplicate search and the grade predictor, checked by verification and held-out accuracy."""

import collections
import math
import random

from pyspark.sql import functions as F

from larder.operators.similarity import candidate_pairs, near_duplicates
from larder.plans.prediction import (
    HASH_FEATURES,
    grade_features,
    nutriscore_predictor_query,
    predict_grades,
    train_grade_model,
    verified_products,
)
from larder.plans.models import snapshot
from larder.plans.text import near_duplicate_names_query
from larder.schema import LETTER_GRADES
from larder.sources.tables import read_table
from tests.conftest import data_dir


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def similarity(a, b):
    return 1 - levenshtein(a, b) / max(len(a), len(b))


def test_near_duplicates_are_verified_and_obvious_pairs_found(spark):
    names = [
        "chocolat noir 70 pourcent", "chocolat noir 70 pourcents", "chocolat noir 80 pourcent",
        "jus d'orange bio", "jus d orange bio", "soupe de legumes", "tarte aux pommes", "tarte aux poires",
        "yaourt nature", "eau minerale",
    ]
    got = near_duplicates(spark.createDataFrame([(n,) for n in names], "k string"), "k", 0.85).collect()
    pairs = {(r.key_a, r.key_b): r.similarity for r in got}
    for (a, b), s in pairs.items():
        assert a < b and abs(s - similarity(a, b)) < 1e-9 and s >= 0.85
    assert ("chocolat noir 70 pourcent", "chocolat noir 70 pourcents") in pairs
    assert ("jus d orange bio", "jus d'orange bio") in pairs
    assert all("eau minerale" not in p for p in pairs)


def test_near_duplicates_equal_all_pairs_by_brute_force(spark):
    rng = random.Random(11)
    texts = {"".join(rng.choice("aab c") for _ in range(rng.randint(1, 14))) for _ in range(300)}
    texts |= {"abab" * 3, "abab" * 3 + "a", "baba" * 3, "x", "y", "xy"}
    texts = sorted(texts)
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    for threshold in (0.85, 0.7, 0.5):
        got = {(r.key_a, r.key_b): r.similarity for r in near_duplicates(df, "k", threshold).collect()}
        expected = {
            (a, b): similarity(a, b)
            for i, a in enumerate(texts)
            for b in texts[i + 1:]
            if similarity(a, b) >= threshold - 1e-12
        }
        assert got.keys() == expected.keys(), threshold
        assert all(abs(got[p] - expected[p]) < 1e-9 for p in expected)


def test_long_texts_of_the_same_syllables_are_compared_only_if_they_nearly_agree(spark):
    """The long names are made up for the test."""
    rng = random.Random(5)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    texts = ["".join(rng.choice(syllables) for _ in range(rng.randint(300, 330))) for _ in range(60)]
    texts.append(texts[0][:200] + "xyz" + texts[0][240:])
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("length", F.length("text"))
    assert {frozenset(r) for r in candidate_pairs(df, 0.85).collect()} == {frozenset((0, 60))}
    (pair,) = near_duplicates(df, "text", 0.85).collect()
    assert {pair.key_a, pair.key_b} == {texts[0], texts[60]}


def test_near_duplicate_names_on_the_catalog_are_true_pairs(spark):
    rows = near_duplicate_names_query(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r.name_a <= r.name_b and similarity(r.name_a, r.name_b) >= 0.85 - 1e-9
        assert min(r.products_a, r.products_b) >= (2 if r.name_a == r.name_b else 1)


def planted_products(spark, n=600):
    """Made-up products whose category decides the grade four times in five; names are noise."""
    rng = random.Random(7)
    grade_of = {"Condiments": "e", "Dairies": "a", "Meats": "d", "Beverages": "c", "Snacks": "b"}
    words = ["bio", "nature", "light", "original", "fondant", "classic", "mini", "extra"]
    rows = []
    for i in range(n):
        category = rng.choice(sorted(grade_of))
        grade = grade_of[category] if rng.random() < 0.8 else rng.choice(LETTER_GRADES)
        name = " ".join(rng.sample(words, 2)) if i % 17 else None
        brand = rng.choice(["Alpha", "Beta, Gamma", "", None])
        countries = rng.choice([["en:france"], ["en:spain", "en:france"], [], None])
        rows.append((f"p{i}", name, brand, f"{category}, Other", countries, grade))
    return spark.createDataFrame(
        rows, "product_id string, product_name string, brands string, categories string, "
        "countries_sold array<string>, nutriscore_grade string"
    )


def test_grade_predictor_beats_the_majority_grade_on_held_out_products(spark):
    graded = planted_products(spark)
    held_out = F.pmod(F.xxhash64("product_id"), F.lit(5)) == 0
    train, test = graded.where(~held_out), graded.where(held_out)
    model = train_grade_model(train)
    scored = predict_grades(model, test)
    accuracy = scored.select(F.avg((F.col("predicted_grade") == F.col("nutriscore_grade")).cast("double"))).first()[0]
    majority = test.groupBy("nutriscore_grade").count().orderBy(F.desc("count")).first()["count"] / test.count()
    assert accuracy > max(majority, 0.7)
    assert scored.where(F.col("confidence").isNull() | (F.col("confidence") > 1)).count() == 0


def test_grades_learned_from_the_laboratory_hold_for_other_products(spark):
    current = snapshot(spark, data_dir("sf0.1"))
    products = verified_products(current, read_table(spark, data_dir("sf0.1"), "verified_grades"))
    held_out = F.pmod(F.xxhash64("product_id"), F.lit(5)) == 0
    scored = predict_grades(train_grade_model(products.where(~held_out)), products.where(held_out)).cache()
    accuracy = scored.select(F.avg((F.col("predicted_grade") == F.col("nutriscore_grade")).cast("double"))).first()[0]
    majority = scored.groupBy("nutriscore_grade").count().agg(F.max("count")).first()[0] / scored.count()
    assert accuracy > majority + 0.1


def brute_force_grades(train_rows, test_rows, smoothing=1.0):
    """Multinomial naive Bayes over the same tokens, counted by hand."""
    classes = sorted({g for _, g in train_rows})
    priors = {c: sum(1 for _, g in train_rows if g == c) for c in classes}
    counts = {c: collections.Counter() for c in classes}
    for tokens, g in train_rows:
        counts[g].update(tokens)
    vocabulary = HASH_FEATURES
    totals = {c: sum(counts[c].values()) for c in classes}
    predicted = []
    for tokens in test_rows:
        def score(c):
            prior = math.log((priors[c] + smoothing) / (len(train_rows) + smoothing * len(classes)))
            return prior + sum(
                math.log((counts[c][t] + smoothing) / (totals[c] + smoothing * vocabulary)) for t in tokens
            )
        predicted.append(max(classes, key=score))
    return predicted


def test_grade_predictor_matches_naive_bayes_counted_by_hand(spark):
    graded = planted_products(spark, n=200)
    held_out = F.pmod(F.xxhash64("product_id"), F.lit(4)) == 0
    train, test = graded.where(~held_out), graded.where(held_out)
    model = train_grade_model(train)
    hashed = lambda df: grade_features(df).select("product_id", "features", "nutriscore_grade").collect()
    as_tokens = lambda v: [i for i, x in zip(v.indices, v.values) for _ in range(int(x))]
    train_rows = [(as_tokens(r.features), r.nutriscore_grade) for r in hashed(train)]
    test_hashed = sorted(hashed(test), key=lambda r: r.product_id)
    expected = brute_force_grades(train_rows, [as_tokens(r.features) for r in test_hashed])
    got = {r.product_id: r.predicted_grade for r in predict_grades(model, test).collect()}
    assert [got[r.product_id] for r in test_hashed] == expected


def test_grade_predictor_runs_over_the_catalog(spark):
    rows = nutriscore_predictor_query(spark, data_dir("odd")).collect()
    assert rows
    assert all(r.predicted_grade in LETTER_GRADES and 0 < r.confidence <= 1 for r in rows)
    assert all(r.nutriscore_grade in (None, "", "unknown") for r in rows)
