"""Learn the nutrition grade from a product's categories, brands, countries and name words.

Tokens are hashed into a sparse vector and a multinomial naive Bayes model is
trained on the products whose grade a laboratory verified, since the grades of the feed
often disagree with what a product is; training is one distributed aggregation pass.  The
model then predicts a grade for current products whose grade is missing, empty or
'unknown'.
"""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import brand_keys, country_set, kept_pieces
from larder.plans.models import snapshot
from larder.schema import LETTER_GRADES
from larder.sources.tables import read_table
from larder.workspace import new_work_dir

HASH_FEATURES = 1 << 18
SMOOTHING = 1.0


def _prefixed(values: Column, prefix: str) -> Column:
    return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.concat(F.lit(prefix), v))


def grade_features(products: DataFrame) -> DataFrame:
    """Add ``tokens``: prefixed category pieces, brand keys, countries and lower-cased name words."""
    words = F.filter(F.split(F.lower(F.col("product_name")), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    tokens = F.concat(
        _prefixed(F.transform(kept_pieces(F.col("categories")), F.lower), "cat:"),
        _prefixed(brand_keys(F.col("brands")), "brand:"),
        _prefixed(country_set(F.col("countries_sold")), "country:"),
        _prefixed(words, "word:"),
    )
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES)
    return hashed.transform(products.withColumn("tokens", tokens))


def grade_label(grade: Column) -> Column:
    """0..4 for grades a..e, NULL otherwise."""
    return (F.array_position(F.array(*[F.lit(g) for g in LETTER_GRADES]), grade) - 1).cast("double")


def train_grade_model(labelled: DataFrame) -> NaiveBayesModel:
    """Fit the grade model on products with a letter grade."""
    data = grade_features(labelled).withColumn("label", grade_label(F.col("nutriscore_grade")))
    return NaiveBayes(smoothing=SMOOTHING, modelType="multinomial").fit(data.where(F.col("label") >= 0))


def predict_grades(model: NaiveBayesModel, products: DataFrame) -> DataFrame:
    """Add ``predicted_grade`` and ``confidence`` (the model's probability of that grade)."""
    scored = model.transform(grade_features(products))
    letters = F.array(*[F.lit(g) for g in LETTER_GRADES])
    return scored.select(
        *products.columns,
        F.element_at(letters, F.col("prediction").cast("int") + 1).alias("predicted_grade"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def verified_products(products: DataFrame, verified: DataFrame) -> DataFrame:
    """Products with their latest verified grade as ``nutriscore_grade``; those never verified are left out."""
    latest = F.max(F.struct("verified_at", "verification_id", "grade")).alias("latest")
    grades = verified.groupBy("product_id").agg(latest).select("product_id", F.col("latest.grade").alias("nutriscore_grade"))
    return products.drop("nutriscore_grade").join(grades, "product_id")


def nutriscore_predictor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted nutrition grade for every current product whose grade is missing, empty or unknown."""
    folder = new_work_dir(spark, "graded-products")
    snapshot(spark, data_dir).select(
        "product_id", "product_name", "brands", "categories", "countries_sold", "nutriscore_grade"
    ).write.parquet(folder)
    current = spark.read.parquet(folder)
    model = train_grade_model(verified_products(current, read_table(spark, data_dir, "verified_grades")))
    model.write().save(new_work_dir(spark, "grade-model"))
    missing = current.where(
        F.col("nutriscore_grade").isNull() | F.col("nutriscore_grade").isin("", "unknown")
    )
    return predict_grades(model, missing).select("product_id", "nutriscore_grade", "predicted_grade", "confidence")
