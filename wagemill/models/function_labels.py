"""Naive Bayes classifier that predicts an occupation's function from its name."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets. Feature hashing bounds the model size without dropping any tokens.
NUM_FEATURES = 2**18


def hash_name_features(name: Column) -> Column:
    """Tokenise a name and return its distinct token hashes, ignoring case and whitespace.

    An empty token is appended to every name so that the vocabulary is never empty.
    """
    tokens = F.regexp_extract_all(
        F.lower(F.upper(name)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    hashes = F.transform(
        F.array_append(tokens, ""),
        lambda token: F.pmod(F.xxhash64(token), NUM_FEATURES),
    )
    return F.array_distinct(hashes).cast("array<string>")


def classify_function(catalog: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Predict the function of unlabelled occupations and of those held out for testing."""
    needs_prediction = (
        F.isnull("scm_function")
        if held_out is None
        else F.isnull("scm_function") | held_out
    )
    tokenised = catalog.withColumn(
        "words", hash_name_features(F.col("occupation_name"))
    )
    training_df = tokenised.filter(~needs_prediction)
    scoring_df = tokenised.filter(needs_prediction)

    classes = sorted(
        name for (name,) in training_df.select("scm_function").distinct().collect()
    )
    prediction = F.lit(None).cast("string")
    if classes:
        # Keep all observed features only. Smoothing unobserved ones would favour small classes.
        vectorizer = CountVectorizer(
            inputCol="words", outputCol="features", vocabSize=NUM_FEATURES
        )
        label = F.array_position(F.lit(classes), F.col("scm_function")) - 1
        model = Pipeline(stages=[vectorizer, NaiveBayes()]).fit(
            training_df.withColumn("label", label)
        )
        scoring_df = model.transform(scoring_df)
        prediction = F.get(F.lit(classes), F.col("prediction").cast("int"))
    return scoring_df.select(
        "occupation_code", "scm_function", prediction.alias("predicted_function")
    )
