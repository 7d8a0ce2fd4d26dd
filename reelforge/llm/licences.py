"""Detects licence notices with a paragraph classifier and confirms them against templates.

The classifier is a multinomial logistic regression over the unigrams and bigrams of known notices. Its
``unknown`` class is learned from corpus paragraphs and calibrated on held-out examples. MLlib fits it on a
bounded training set; inference uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.expressions import let, literal
from reelforge.llm.corpus import hash_sample
from reelforge.llm.licence_texts import (
    FAMILIES,
    SENTENCE_TEMPLATES,
    PROPRIETARY,
    UNKNOWN_TEMPLATE,
    LicenceTemplate,
)
from reelforge.runtime import materialize, stored_size

UNKNOWN = "unknown"
# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
# N-grams consisting only of stop words are excluded from the vocabulary.
_STOP_WORDS = "a an and any are as at be by can for in into is it may no of on or that the this to with you".split()
_NUM_VARIANTS = 2 * len(SENTENCE_TEMPLATES)
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
_LABEL_SMOOTHING = 0.01


class LicenceModel(NamedTuple):
    """Calibrated weights indexed by feature and class, with ``unknown`` as class 0.

    ``templates`` holds each class's names and full notices as feature indices. ``notices`` holds only the latter.
    """

    classes: list[str]
    grams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]
    notices: list[list[list[int]]]

    def logits(self, features: Column) -> Column:
        """Compute the per-class logits for an array of feature indices."""
        weights = literal(self.weights, "array<array<double>>")
        intercepts = literal(self.intercepts, "array<double>")
        return F.aggregate(
            features,
            intercepts,
            lambda acc, idx: F.zip_with(acc, weights[idx], lambda a, b: a + b),
        )

    def template_share(
        self, features: Column, label: Column, in_full: bool = False
    ) -> Column:
        """Return the largest fraction of any template of class ``label`` that ``features`` covers.

        If ``in_full`` is set, only full notices are considered.
        """
        templates = literal(
            self.notices if in_full else self.templates, "array<array<array<int>>>"
        )[label]
        return F.array_max(
            F.transform(
                templates, lambda t: F.size(F.array_intersect(t, features)) / F.size(t)
            )
        )


def train_licence_model(
    docs: DataFrame,
    families: Mapping[str, LicenceTemplate] = FAMILIES,
    max_negatives: int = 2_000,
) -> LicenceModel:
    """Train the classifier on variants of each family's templates and up to ``max_negatives`` paragraphs of ``docs``.

    Paragraphs are sampled by hash and labelled unknown, excluding any that contain a template. They are also
    added as context to half of the variants. A quarter of all examples is held out to fit a temperature and a
    logit offset for ``unknown``.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *families]
    template_df = _build_template_table(spark, [UNKNOWN_TEMPLATE, *families.values()])
    variants = materialize(_generate_variants(template_df))
    has_content_word = (
        F.size(F.array_except(F.split("gram", " "), F.lit(_STOP_WORDS))) > 0
    )
    ngram_df = (
        variants.select(F.explode(_extract_ngrams("text")).alias("gram"))
        .filter(has_content_word)
        .distinct()
    )
    vocabulary = {ngram: idx for idx, (ngram,) in enumerate(sorted(ngram_df.collect()))}
    templates = [[] for _ in classes]
    notices = [[] for _ in classes]
    for label, is_name, ngrams in (
        template_df.filter("label > 0")
        .select("label", "is_name", _extract_ngrams("text"))
        .collect()
    ):
        if features := sorted(
            {vocabulary[ngram] for ngram in ngrams if ngram in vocabulary}
        ):
            templates[label].append(features)
            notices[label] += [] if is_name else [features]

    examples = _examples(docs, variants, list(vocabulary), templates, max_negatives)
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "grams", "vector", binary=True
    )
    train_df = vectorizer.transform(
        examples.filter("NOT held_out").coalesce(1).sortWithinPartitions("example")
    )
    lr_model = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=50,
    ).fit(train_df)
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    intercepts = lr_model.interceptVector.toArray().tolist()
    model = LicenceModel(
        classes, list(vocabulary), weights, intercepts, templates, notices
    )
    return _calibrate_model(model, examples.filter("held_out"))


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_template_share: float = 0.8,
) -> DataFrame:
    """Classify every paragraph and return one row for each whose predicted class is a licence family.

    The columns are ``doc_id``, ``paragraph`` (zero-based), ``family``, ``probability``, ``template_share``,
    ``confirmed`` and ``is_full_notice``. Paragraphs without features are treated as unknown. For the rest,
    only feature indices are shuffled, not the text.
    """
    paragraphs = docs.select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    hashed = paragraphs.withColumn("digest", F.xxhash64("text"))
    feature_df = _with_features(hashed, ["doc_id", "paragraph", "digest"], model.grams)

    def predict(probabilities: Column) -> Column:
        label = (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast(
            "int"
        )
        prediction = F.struct(
            F.lit(model.classes)[label].alias("family"),
            F.array_max(probabilities).alias("probability"),
            model.template_share(F.col("features"), label).alias("template_share"),
            model.template_share(F.col("features"), label, in_full=True).alias(
                "notice_share"
            ),
        )
        return F.when(label > 0, F.array(prediction))

    scored = feature_df.select(
        "doc_id",
        "paragraph",
        F.inline(let(_softmax(model.logits(F.col("features"))), predict)),
    )
    confirmed = (F.col("probability") >= min_probability) & (
        F.col("template_share") >= min_template_share
    )
    is_full_notice = (F.col("notice_share") >= min_template_share).eqNullSafe(True)
    return scored.withColumns(
        {"confirmed": confirmed, "is_full_notice": is_full_notice}
    ).drop("notice_share")


def find_licences(
    docs: DataFrame, model: LicenceModel, **thresholds: float
) -> DataFrame:
    """Return the declared ``licences``, the most likely ``licence`` and those only ``mentioned``, per ``doc_id``.

    Only a document's highest-priority evidence declares licences: a full notice, then a licence name, then a
    reservation of rights. Neither a rights reservation above a grant nor a licence cited in it counts as declared.

    With no evidence, as for null or empty text, ``licence`` is ``unknown`` and the numeric columns are null.
    Probability ties go to the earlier paragraph. Rows that share an id, including null, are treated as one
    document. ``thresholds`` are passed to ``classify_paragraphs``.
    """
    rank = (
        F.when(F.col("family") == PROPRIETARY, 3)
        .when(F.col("is_full_notice"), 1)
        .otherwise(2)
    )
    confirmed = (
        classify_paragraphs(docs, model, **thresholds)
        .filter("confirmed")
        .withColumn("rank", rank)
    )
    notice = F.struct(
        "rank",
        -F.col("probability"),
        "paragraph",
        "family",
        "probability",
        "template_share",
    )
    findings = confirmed.select(
        "doc_id", notice.alias("notice"), F.struct("rank", "family").alias("finding")
    )
    summary = (
        findings.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.min("notice").alias("best"), F.collect_set("finding").alias("all"))
    )
    declared = F.filter("all", lambda finding: finding["rank"] == F.col("best.rank"))[
        "family"
    ]
    return summary.select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
        "best.probability",
        "best.template_share",
        "best.paragraph",
        F.sort_array(declared).alias("licences"),
        F.sort_array(F.array_except("all.family", declared)).alias("mentioned"),
    )


def _tokenise(text_col: str) -> Column:
    normalised = F.replace(F.lower(text_col), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(text_col: str) -> Column:
    def append_bigrams(words: Column) -> Column:
        bigrams = F.zip_with(
            words,
            F.slice(words, 2, F.size(words)),
            lambda left, right: F.concat_ws(" ", left, right),
        )
        return F.concat(words, bigrams)

    return let(_tokenise(text_col), append_bigrams)


def _with_features(df: DataFrame, keys: list[str], ngrams: list[str]) -> DataFrame:
    """Extract sorted ``features`` indices from each row's ``text``, dropping rows with none.

    The vocabulary comes from the templates, which bounds the broadcast size.
    """
    indexed_ngrams = F.posexplode(literal(ngrams, "array<string>")).alias(
        "number", "gram"
    )
    vocabulary = df.sparkSession.range(1).select(indexed_ngrams)
    matches = df.select(*keys, F.explode(_extract_ngrams("text")).alias("gram")).join(
        F.broadcast(vocabulary), "gram"
    )
    return matches.groupBy(*keys).agg(
        F.sort_array(F.collect_set("number")).alias("features")
    )


def _softmax(logits: Column) -> Column:
    def normalise(exp_scores: Column) -> Column:
        total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(exp_scores, lambda x: x / denominator),
        )

    def exponentiate(scores: Column) -> Column:
        return let(
            F.array_max(scores),
            lambda max_score: F.transform(
                scores, lambda score: F.exp(score - max_score)
            ),
        )

    return let(let(logits, exponentiate), normalise)


def _build_template_table(
    spark: SparkSession, templates_by_label: list[LicenceTemplate]
) -> DataFrame:
    rows = [
        {"label": label, "text": text, "is_name": text in template.names}
        for label, template in enumerate(templates_by_label)
        for text in (*template.names, *template.notices)
    ]
    return spark.range(1).select(
        F.inline(
            literal(rows, "array<struct<label: int, text: string, is_name: boolean>>")
        )
    )


def _generate_variants(template_df: DataFrame) -> DataFrame:
    """Augment the templates by inserting each name into every sentence template.

    Each notice gets the same number of variants, with 10% word dropout applied to most variants of long notices.
    """
    exploded = template_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(_NUM_VARIANTS - 1))).alias("variant")
    )
    variant = F.col("variant")
    words = F.split("text", " ")
    affixes = literal(SENTENCE_TEMPLATES, "array<array<string>>")[
        (variant / 2).cast("int")
    ]
    skip_dropout = (variant < 2) | (F.size(words) < 10)
    sampled_words = F.filter(
        words,
        lambda word, pos: skip_dropout | (F.xxhash64(word, pos, variant) % 10 != 0),
    )
    text = F.when(
        F.col("is_name"), F.concat_ws(" ", affixes[0], "text", affixes[1])
    ).otherwise(F.array_join(sampled_words, " "))
    return exploded.select(
        "label",
        "variant",
        F.xxhash64("text", variant).alias("example"),
        text.alias("text"),
    )


def _examples(
    docs: DataFrame,
    variants: DataFrame,
    ngrams: list[str],
    templates: list,
    max_negatives: int,
) -> DataFrame:
    paragraphs = docs.select(
        "doc_id", F.explode(F.split("text", _PARAGRAPH_BREAK)).alias("text")
    )
    sampled = hash_sample(paragraphs, max_negatives, "doc_id", "text").select(
        F.xxhash64("text").alias("example"), "text"
    )
    notices = literal(
        [template for class_templates in templates for template in class_templates],
        "array<array<int>>",
    )
    is_notice = F.exists(
        notices,
        lambda template: F.size(F.array_except(template, F.col("features"))) == 0,
    )
    negatives = materialize(
        _with_features(sampled, ["example"], ngrams)
        .filter(~is_notice)
        .withColumn("label", F.lit(0))
    )

    bucket = F.pmod("example", F.lit(stored_size(negatives).rows // 4 + 1))
    contexts = negatives.groupBy(bucket.alias("slot")).agg(
        F.min_by("features", "example").alias("around")
    )
    notices = _with_features(variants, ["example", "label", "variant"], ngrams)
    augmented = notices.withColumn(
        "slot", F.when(F.col("variant") % 2 == 1, bucket)
    ).join(contexts, "slot", "left")
    features = F.coalesce(F.array_union("features", "around"), "features").alias(
        "features"
    )
    examples = augmented.select("example", "label", features).unionByName(negatives)
    feature_names = F.transform(
        "features", lambda idx: literal(ngrams, "array<string>")[idx]
    )
    return materialize(
        examples.withColumns(
            {"grams": feature_names, "held_out": F.xxhash64("example") % 4 == 0}
        )
    )


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Apply the temperature and ``unknown`` logit offset that minimise held-out log loss, found by grid search."""
    grid = [
        {"temperature": t, "offset": offset}
        for t in _TEMPERATURES
        for offset in _UNKNOWN_OFFSETS
    ]
    grid_params = F.inline(
        literal(grid, "array<struct<temperature: double, offset: double>>")
    )
    trials = held_out.select(
        "label", model.logits(F.col("features")).alias("logits")
    ).select("*", grid_params)

    def calibrate_logit(logit: Column, label: Column) -> Column:
        return logit / F.col("temperature") + F.when(
            label == 0, F.col("offset")
        ).otherwise(0.0)

    def cross_entropy_term(probability: Column, label: Column) -> Column:
        target = F.when(label == F.col("label"), 1 - _LABEL_SMOOTHING).otherwise(
            _LABEL_SMOOTHING / len(model.classes)
        )
        return -target * F.log(probability + 1e-300)

    losses = F.transform(
        _softmax(F.transform("logits", calibrate_logit)), cross_entropy_term
    )
    loss = F.sum(F.aggregate(losses, F.lit(0.0), lambda acc, x: acc + x))
    scored = trials.groupBy("temperature", "offset").agg(F.round(loss, 6).alias("loss"))
    temperature, offset, _ = scored.orderBy(
        "loss", "temperature", "offset"
    ).first() or (1.0, 0.0, None)
    weights = [[weight / temperature for weight in row] for row in model.weights]
    intercepts = [
        value / temperature + offset * (label == 0)
        for label, value in enumerate(model.intercepts)
    ]
    return model._replace(weights=weights, intercepts=intercepts)
