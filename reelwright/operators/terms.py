"""Term counting and weighting. Each row stores its terms in the array column ``terms``."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The size of the hashed feature space, and of a count-based vocabulary.
FEATURE_COUNT = 1 << 18


def count_terms(rows: DataFrame) -> DataFrame:
    """Return each ``term`` with its total ``occurrences`` and ``doc_freq`` (rows containing it).

    This needs only one shuffle of partial counts. Most rows have no duplicate terms and contribute
    to both counts at once; the rest are emitted twice, with and without their duplicates.
    """

    def flag_terms(
        terms: Column, adds_occurrence: Column, adds_doc_freq: Column
    ) -> Column:
        return F.struct(
            terms.alias("terms"),
            adds_occurrence.alias("occurs"),
            adds_doc_freq.alias("in_row"),
        )

    terms = F.col("terms")
    distinct_terms = F.col("distinct")
    has_duplicates = F.size(distinct_terms) < F.size(terms)
    flagged_terms = F.array(
        flag_terms(distinct_terms, ~has_duplicates, F.lit(True)),
        flag_terms(F.when(has_duplicates, terms), F.lit(True), F.lit(False)),
    )
    return (
        rows.select(terms, F.array_distinct(terms).alias("distinct"))
        .select(F.inline(flagged_terms))
        .select(F.explode(terms).alias("term"), "occurs", "in_row")
        .groupBy("term")
        .agg(
            F.count_if("occurs").alias("occurrences"),
            F.count_if("in_row").alias("doc_freq"),
        )
    )


def idf(doc_freq: Column, doc_count: int) -> Column:
    """Return the smoothed inverse document frequency, which is 0 for a term in every document."""
    return F.log((doc_count + 1) / (doc_freq + 1))


def with_feature_index(rows: DataFrame, features: int = FEATURE_COUNT) -> DataFrame:
    """Add ``feature_index``, the index of each ``term`` in the hashed feature space."""
    hashed_df = _apply_hashing_tf(rows, F.array("term"), features)
    return hashed_df.select(
        *rows.columns, F.col("hashed.indices")[0].alias("feature_index")
    )


def hash_terms(rows: DataFrame, features: int = FEATURE_COUNT) -> DataFrame:
    """Replace ``terms`` with their feature indices, merging terms whose hashes collide."""
    repeated_indices = F.zip_with(
        "hashed.indices",
        "hashed.values",
        lambda index, count: F.array_repeat(index, count.cast("int")),
    )
    hashed_df = _apply_hashing_tf(rows, F.coalesce("terms", F.array()), features)
    return hashed_df.withColumn("terms", F.flatten(repeated_indices)).select(
        rows.columns
    )


def _apply_hashing_tf(rows: DataFrame, terms: Column, features: int) -> DataFrame:
    # HashingTF uses standard MurmurHash3 for strings; the SQL function hash() does not.
    hashing_tf = HashingTF(
        inputCol="unhashed", outputCol="hashed", numFeatures=features
    )
    vectors_df = hashing_tf.transform(rows.withColumn("unhashed", terms))
    return vectors_df.withColumn("hashed", F.unwrap_udt("hashed"))
