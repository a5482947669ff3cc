"""Licence notice detection with a trained paragraph classifier, using only DataFrame and MLlib operations.

A multinomial logistic regression on sparse word n-grams predicts a paragraph's licence family or labels it
unknown. It is trained on the ``NOTICES``, augmented with word dropout and surrounding background text from
the corpus; that background text and the ``LOOKALIKES`` form the unknown class. Platt scaling on held-out
examples then calibrates the probability of that class. A prediction is accepted only if the paragraph is
also similar to a notice of the predicted family.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmeter.llm.frames import sample_by_hash, let, literal_rows, row_key, stored
from playmeter.llm.licence_templates import LOOKALIKES, NOTICES

UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)

MAX_GRAM_WORDS = 3
BACKGROUND_PARAGRAPHS = 2_000
VARIANTS_PER_TEXT = 40
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6


@dataclass(frozen=True)
class LicenceModel:
    """The n-gram vocabulary, the classifier, and the Platt scaling parameters for its known-vs-unknown log-odds."""

    vocabulary: CountVectorizerModel
    classifier: LogisticRegressionModel
    slope: float = 1.0
    intercept: float = 0.0

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Classify ``words``, adding the most likely known ``family``, its ``probability`` and ``known_log_odds``."""
        vectorized = self.vocabulary.transform(
            paragraphs.withColumn("grams", _extract_ngrams(F.col("words")))
        )
        scored = self.classifier.transform(vectorized).withColumn(
            "chances", vector_to_array("probability")
        )
        known_probs = F.slice("chances", 2, len(NOTICES))
        total_prob = F.aggregate(known_probs, F.lit(1e-12), lambda acc, x: acc + x)
        max_prob = F.array_max(known_probs)
        log_odds = self.intercept + self.slope * (
            F.log(total_prob) - F.log(F.col("chances")[0] + 1e-12)
        )
        return scored.select(
            *paragraphs.columns,
            F.get(
                F.lit(list(FAMILIES)),
                F.array_position(known_probs, max_prob).cast("int"),
            ).alias("family"),
            (max_prob / total_prob / (1 + F.exp(-log_odds))).alias("probability"),
            log_odds.alias("known_log_odds"),
        )


def train_licence_model(
    docs: DataFrame, background_paragraphs: int = BACKGROUND_PARAGRAPHS
) -> LicenceModel:
    """Fit the classifier, using one paragraph from each of up to ``background_paragraphs`` hash-sampled documents."""
    spark = docs.sparkSession
    texts = [
        (FAMILIES.index(family), text)
        for family, notices in NOTICES.items()
        for _, text in notices
    ]
    seed_examples = literal_rows(
        spark, texts + [(0, text) for text in LOOKALIKES], "label", "text"
    )
    seed_examples = seed_examples.select(
        "label", _tokenize(F.col("text")).alias("words")
    )
    ngrams = seed_examples.agg(
        F.array_sort(
            F.array_distinct(F.flatten(F.collect_list(_extract_ngrams(F.col("words")))))
        )
    ).first()[0]
    vocabulary = CountVectorizerModel.from_vocabulary(
        ngrams, "grams", "features", binary=True
    )

    examples = stored(
        _build_training_examples(
            seed_examples, _sample_background(docs, background_paragraphs)
        ).coalesce(1)
    )
    training_df = vocabulary.transform(
        examples.filter("NOT held_out").withColumn(
            "grams", _extract_ngrams(F.col("words"))
        )
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    base_model = LicenceModel(vocabulary, estimator.fit(training_df))
    calibration_df = base_model.classify(examples.filter("held_out")).select(
        (F.col("label") > 0).cast("double").alias("label"),
        array_to_vector(F.array("known_log_odds")).alias("features"),
    )
    calibrator = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(
        calibration_df
    )
    return LicenceModel(
        vocabulary,
        base_model.classifier,
        float(calibrator.coefficients[0]),
        calibrator.intercept,
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence families in each document.

    A paragraph ends at a blank line, or at a line break after a full stop, ``!`` or ``?``. Its predicted
    family is confirmed if it contains the keyword of one of that family's notices and at least
    ``min_similarity`` of that notice's bigrams. Paragraphs with no keyword cannot be confirmed and are skipped.

    Returns, per input row: ``doc_id``; ``family``, ``probability`` and ``similarity`` of its most probable notice;
    all its ``families``; and its ``notices`` with their zero-based ``paragraph`` indices. A text without a
    confirmed notice, such as a null or empty one, has the family ``unknown``, two nulls and two empty arrays.
    """
    candidates = stored(
        docs.select(
            row_key(docs), _find_candidate_paragraphs(docs["text"]).alias("paragraphs")
        )
    )
    paragraphs = candidates.select("row", F.inline("paragraphs"))
    predictions = model.classify(
        paragraphs.select("row", "paragraph", _tokenize(F.col("text")).alias("words"))
    )
    scored = (
        stored(predictions)
        .filter(F.col("probability") >= min_probability)
        .join(F.broadcast(_build_templates(docs.sparkSession)), "family")
        .withColumn(
            "similarity", let(_ngrams_of_size(F.col("words"), 2), _best_similarity)
        )
    )
    notice = F.struct(
        "paragraph",
        "family",
        F.round("probability", 6).alias("probability"),
        "similarity",
    )
    notices_per_doc = (
        scored.filter(F.col("similarity") >= min_similarity)
        .groupBy("row")
        .agg(
            F.max_by(notice, F.struct("probability", -F.col("paragraph"))).alias(
                "surest"
            ),
            F.sort_array(F.collect_set("family")).alias("families"),
            F.sort_array(F.collect_set(notice)).alias("notices"),
        )
    )
    return (
        candidates.select("row")
        .join(notices_per_doc, "row", "left")
        .select(
            F.col("row.id").alias("doc_id"),
            F.coalesce("surest.family", F.lit(UNKNOWN)).alias("family"),
            "surest.probability",
            "surest.similarity",
            F.coalesce("families", F.array()).alias("families"),
            F.coalesce("notices", F.array()).alias("notices"),
        )
    )


def _split_paragraphs(text: Column) -> Column:
    return F.split(
        F.coalesce(text, F.lit("")), r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)\s*+"
    )


def _find_candidate_paragraphs(text: Column) -> Column:
    keywords = sorted(
        {keyword for notices in NOTICES.values() for keyword, _ in notices}
    )
    pattern = rf"(?i)(?<![a-z0-9])(?:{'|'.join(keywords)})(?![a-z0-9])"
    indexed = F.transform(
        _split_paragraphs(text),
        lambda x, i: F.struct(i.alias("paragraph"), x.alias("text")),
    )
    return F.filter(indexed, lambda paragraph: paragraph["text"].rlike(pattern))


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams_of_size(words: Column, size: int) -> Column:
    ngrams = F.transform(
        words, lambda _, start: F.array_join(F.slice(words, start + 1, size), " ")
    )
    return F.array_distinct(
        F.slice(ngrams, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    )


def _extract_ngrams(words: Column) -> Column:
    return let(
        words,
        lambda tokens: F.concat(
            *(_ngrams_of_size(tokens, n) for n in range(1, MAX_GRAM_WORDS + 1))
        ),
    )


def _build_templates(spark: SparkSession) -> DataFrame:
    """Build one row per family, with the keyword and bigrams of each of its notices."""
    rows = [
        (family, keyword, text)
        for family, notices in NOTICES.items()
        for keyword, text in notices
    ]
    bigrams = let(
        _tokenize(F.col("text")), lambda words: _ngrams_of_size(words, 2)
    ).alias("pairs")
    notices = literal_rows(spark, rows, "family", "mark", "text")
    return notices.groupBy("family").agg(
        F.collect_list(F.struct("mark", bigrams)).alias("templates")
    )


def _best_similarity(pairs: Column) -> Column:
    def score_template(template: Column) -> Column:
        containment = F.size(F.array_intersect(template["pairs"], pairs)) / F.size(
            template["pairs"]
        )
        return F.when(F.array_contains("words", template["mark"]), containment)

    return F.array_max(F.transform("templates", score_template))


def _sample_background(docs: DataFrame, count: int) -> DataFrame:
    """Sample up to ``count`` paragraphs as ``prose`` with a zero-based ``slot``, excluding possible licence text."""
    texts = docs.select(F.xxhash64(row_key(docs)).alias("draw"), "text")
    paragraph = let(
        _split_paragraphs(F.col("text")),
        lambda parts: parts[F.pmod("draw", F.size(parts)).cast("int")],
    )
    paragraphs = sample_by_hash(
        texts.select("draw", paragraph.alias("text")), count, docs.count()
    )
    background = paragraphs.filter(
        ~F.col("text").rlike("(?i)licen[cs]|right|recht|droit|derecho|permi|domain|©")
    )
    row_index = F.row_number().over(Window.orderBy("draw")) - 1
    return stored(
        background.select(
            row_index.alias("slot"), _tokenize(F.col("text")).alias("prose")
        )
    )


def _build_training_examples(
    seed_examples: DataFrame, background: DataFrame
) -> DataFrame:
    """Augment the seed examples and add the background paragraphs as the unknown class.

    Returns ``label``, ``words`` and ``held_out``, which flags 20% of the examples.
    """
    variants = seed_examples.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS_PER_TEXT - 1)))
    )
    row_hash = F.xxhash64("words", "variant")
    keyed = stored(
        variants.withColumns(
            {
                "draw": row_hash,
                "slot": F.pmod(row_hash, F.lit(max(background.count(), 1))),
            }
        )
    )
    variant = F.col("variant")
    context = F.coalesce("prose", F.array())
    # Apply 10% word dropout to every other variant, and embed two in three variants in background text.
    retained_words = F.filter(
        "words", lambda _, i: (variant % 2 == 0) | (F.xxhash64("draw", i) % 10 != 0)
    )
    offset = F.pmod("draw", F.size(context) + 1).cast("int")
    embedded = F.concat(
        F.slice(context, 1, offset),
        retained_words,
        F.slice(context, offset + 1, F.size(context)),
    )
    augmented = keyed.join(F.broadcast(background), "slot", "left").select(
        "label",
        F.when(variant % 3 == 0, retained_words).otherwise(embedded),
        variant % 5 == 4,
    )
    negatives = background.select(F.lit(0), "prose", F.col("slot") % 5 == 4)
    return augmented.union(negatives).toDF("label", "words", "held_out")
