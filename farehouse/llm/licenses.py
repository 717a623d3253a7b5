"""Paragraph-level licence detection that runs no Python on the executors.

A multinomial logistic regression over sparse word unigrams and bigrams classifies each paragraph as a licence family or
``unknown``. Its temperature and the ``unknown`` class bias are calibrated on held-out examples. A prediction is
confirmed only if the paragraph also contains most of one of the family's templates, which also identifies the version.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exists,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from farehouse.llm.license_templates import (
    NOTICE_TEMPLATES,
    LICENSES,
    HARD_NEGATIVES,
    OTHER_LICENSE_NAMES,
    PROPRIETARY,
    UNKNOWN,
    License,
)
from farehouse.llm.tables import (
    bounded_sample,
    select_id_and_text,
    read_documents,
    row_key,
)
from farehouse.operators.projection import with_columns_computed_once
from farehouse.sources.workspace import (
    delete_materialized,
    materialize,
    materialize_measured,
)

# Maximum number of corpus paragraphs sampled as examples of the unknown class.
MAX_BACKGROUND_EXAMPLES = 4_000

MIN_PROBABILITY = 0.5
MIN_CONTAINMENT = 0.8

# A paragraph ends at a blank line, or at a line break after the end of a sentence. Wrapped lines stay together.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)\s*|\s*\n)"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"

_PARAGRAPHS_PER_DOCUMENT = 4
_EXAMPLES_PER_FAMILY = 200
_WORD_DROPOUT_PERCENT = 8
_HELD_OUT_PERCENT = 20

# Unigrams found in more than this fraction of background paragraphs are dropped as stop words, unless a template
# needs them.
_STOP_WORD_SHARE = 0.005

_TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated licence classifier. Its size depends only on the licence list, not on the corpus.

    Feature ``i`` is the n-gram with hash ``grams[i]`` and adds ``weights[i]`` to the logits of the ``families``, the
    first of which is ``unknown``. ``templates`` lists each template's ``identifier`` and ``features``, by family.
    """

    families: list[str]
    grams: list[int]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[dict]]


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _create_examples_df(
    spark: SparkSession, rows: list[dict], fields: str
) -> DataFrame:
    """Create a DataFrame from literal rows, with the row index in ``example``."""
    indexed_rows = posexplode(_nested_literal(rows, f"array<struct<{fields}>>")).alias(
        "example", "row"
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(indexed_rows)
        .select(col("example").cast("bigint"), "row.*")
    )


def split_paragraphs(text: Column | str) -> Column:
    """Split text into an array of paragraphs. Findings refer to them by zero-based index."""
    return split(text, _PARAGRAPH_BREAK_PATTERN)


def _split_words(text: Column | str) -> Column:
    return array_remove(split(lower(text), _NON_WORD_PATTERN), "")


def _extract_ngrams(df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``words`` into ``gram`` hashes: each word alone and, flagged ``paired``, with the next word if any."""
    unigram = xxhash64("word")
    bigram = xxhash64("word", get("words", col("place") + 1))
    words = df.select(*keys, "words", posexplode_outer("words").alias("place", "word"))
    return words.select(
        *keys, posexplode(array(unigram, bigram)).alias("paired", "gram")
    )


def _compute_containment(template: Column, features: Column | str) -> Column:
    return F.size(array_intersect(template, features)) / F.size(template)


def _build_synthetic_examples(
    spark: SparkSession, licenses: Sequence[License], families: list[str]
) -> DataFrame:
    """Build ``example``, ``label`` and ``words`` from notices and templated names, with and without word dropout."""
    texts = {family: [] for family in families}
    for family, _, names, notices in [
        *licenses,
        License(UNKNOWN, UNKNOWN, OTHER_LICENSE_NAMES, HARD_NEGATIVES),
    ]:
        texts[family] += [
            *(
                template.format(name)
                for template, name in product(NOTICE_TEMPLATES, names)
            ),
            *notices,
        ]
        texts[family] += (f"Copyright (c) the authors. {notice}" for notice in notices)
    rows = [
        {
            "label": label,
            "text": text,
            "variants": max(_EXAMPLES_PER_FAMILY // len(family_texts), 2),
        }
        for label, family_texts in enumerate(texts.values())
        for text in family_texts
    ]
    variants = _create_examples_df(
        spark, rows, "label: int, text: string, variants: int"
    )
    variants = variants.withColumn("variant", explode(sequence(lit(0), "variants")))

    def should_keep_word(_: Column, index: Column) -> Column:
        return (col("variant") == 0) | (
            pmod(F.hash("example", "variant", index), 100) >= _WORD_DROPOUT_PERCENT
        )

    words = F.filter(_split_words("text"), should_keep_word).alias("words")
    return variants.select(
        xxhash64("example", "variant").alias("example"), "label", words
    )


def _sample_background_examples(
    docs: DataFrame, template_ngrams: list[list[int]], size: int
) -> DataFrame:
    """Sample corpus paragraphs that resemble no template, returning ``example``, ``label`` and ``grams``."""
    sample = bounded_sample(
        select_id_and_text(docs),
        size // _PARAGRAPHS_PER_DOCUMENT,
        xxhash64("doc_id", "text"),
    )
    sample = sample.select(explode(split_paragraphs("text")).alias("text")).withColumn(
        "example", xxhash64("text")
    )
    sample = (
        sample.distinct()
        .orderBy("example")
        .limit(size)
        .withColumn("words", _split_words("text"))
    )
    matches_template = exists(
        _nested_literal(template_ngrams, "array<array<bigint>>"),
        lambda template: _compute_containment(template, "grams") > 0.5,
    )
    examples = (
        _extract_ngrams(sample, "example")
        .groupBy("example")
        .agg(collect_set("gram").alias("grams"))
    )
    return examples.where(~matches_template).withColumn("label", lit(0))


def fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class bias that best fit ``rawPrediction`` to ``label``."""
    grid = [
        {"temperature": temperature, "bias": bias}
        for temperature, bias in product(_TEMPERATURES, _UNKNOWN_BIASES)
    ]
    trials = held_out.select(
        "label", vector_to_array("rawPrediction").alias("logits")
    ).select(
        "*",
        inline(
            _nested_literal(grid, "array<struct<temperature: double, bias: double>>")
        ),
    )
    logits = transform(
        "logits",
        lambda logit, i: logit / trials.temperature
        + (i == 0).cast("int") * trials.bias,
    )
    likelihoods = with_columns_computed_once(trials, logits=logits).groupBy(
        "temperature", "bias"
    )
    likelihoods = likelihoods.agg(
        F.sum(log(_softmax_probability(col("logits"), col("label")))).alias(
            "likelihood"
        )
    )
    return likelihoods.orderBy(
        desc(F.round("likelihood", 6)), "temperature", "bias"
    ).first()[:2]


def _softmax_probability(logits: Column, label: Column) -> Column:
    return 1 / aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - logits[label])
    )


def train_license_model(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    max_background: int = MAX_BACKGROUND_EXAMPLES,
) -> LicenseModel:
    """Train the classifier on ``licenses``, using at most ``max_background`` paragraphs of ``docs`` as negatives."""
    spark = docs.sparkSession
    families = [UNKNOWN, *dict.fromkeys(license.family for license in licenses)]
    template_texts = [
        (license, text)
        for license in licenses
        for text in (*license.names, *license.notices)
    ]
    templates_df = _create_examples_df(
        spark, [{"text": text} for _, text in template_texts], "text: string"
    ).withColumn("words", _split_words("text"))
    templates_df = (
        _extract_ngrams(templates_df, "example")
        .where("paired = 1")
        .groupBy("example")
        .agg(collect_set("gram"))
    )
    template_ngrams = [ngrams for _, ngrams in sorted(templates_df.collect())]

    background = _sample_background_examples(docs, template_ngrams, max_background)
    background, metrics = materialize_measured(
        background, "background", size=count("*")
    )
    synthetic = _extract_ngrams(
        _build_synthetic_examples(spark, licenses, families), "example", "label"
    )
    stop_words = background.select(
        explode("grams").alias("gram"), lit(0).alias("paired")
    ).groupBy("gram", "paired")
    stop_words = stop_words.count().where(
        col("count") > _STOP_WORD_SHARE * metrics["size"] + 2
    )
    feature_ngrams = (
        synthetic.select("gram", "paired")
        .distinct()
        .join(stop_words, ["gram", "paired"], "left_anti")
    )
    vocabulary = sorted(
        {row.gram for row in feature_ngrams.collect()}.union(*template_ngrams)
    )

    examples = (
        synthetic.groupBy("example", "label")
        .agg(collect_set("gram").alias("grams"))
        .unionByName(background)
    )
    examples = materialize(
        examples.repartition(1).sortWithinPartitions("example"), "license-examples"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "terms", "features", binary=True
    )
    vectors = vectorizer.transform(
        examples.withColumn("terms", col("grams").cast("array<string>"))
    )
    is_held_out = pmod("example", 100) < _HELD_OUT_PERCENT
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = regression.fit(vectors.where(~is_held_out))
    temperature, bias = fit_calibration(model.transform(vectors.where(is_held_out)))
    delete_materialized(background, examples)

    templates = {family: [] for family in families}
    for (license, _), ngrams in zip(template_texts, template_ngrams):
        templates[license.family].append(
            {
                "identifier": license.identifier,
                "features": list(map(vocabulary.index, ngrams)),
            }
        )
    unknown_intercept, *family_intercepts = (
        model.interceptVector.toArray() / temperature
    ).tolist()
    weights = (model.coefficientMatrix.toArray().T / temperature).tolist()
    return LicenseModel(
        families,
        vocabulary,
        weights,
        [unknown_intercept + bias, *family_intercepts],
        list(templates.values()),
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Split full documents into paragraphs and return those classified as a licence family rather than ``unknown``.

    The columns are ``doc_id``, ``row_key``, ``paragraph``, ``family``, ``probability``, the ``identifier`` and
    ``containment`` of the family's best-matching template, and ``confirmed``, which is true when both thresholds are
    met. Containment ties go to the longest template. Duplicate rows are counted once.
    """
    keys = ("doc_id", "row_key", "paragraph")
    texts = select_id_and_text(docs).select("doc_id", row_key(), "text")
    texts = texts.select(
        "doc_id",
        "row_key",
        posexplode(split_paragraphs("text")).alias("paragraph", "text"),
    )
    vocabulary = _create_examples_df(
        docs.sparkSession, [{"gram": ngram} for ngram in model.grams], "gram: bigint"
    )
    features_df = (
        _extract_ngrams(texts.withColumn("words", _split_words("text")), *keys)
        .join(broadcast(vocabulary), "gram")
        .groupBy(*keys)
        .agg(sort_array(collect_set(col("example").cast("int"))).alias("features"))
    )
    weights = _nested_literal(model.weights, "array<array<double>>")
    logits = aggregate(
        "features",
        _nested_literal(model.intercepts, "array<double>"),
        lambda acc, feature: zip_with(
            acc, weights[feature], lambda total, weight: total + weight
        ),
    )
    label = (array_position("logits", array_max("logits")) - 1).cast("int")
    predictions = (
        with_columns_computed_once(features_df, logits=logits)
        .withColumn("label", label)
        .where(col("label") > 0)
    )

    def score_template(template: Column) -> Column:
        containment = _compute_containment(template.features, "features").alias(
            "containment"
        )
        return struct(
            containment,
            F.size(template.features),
            template.identifier.alias("identifier"),
        )

    templates = _nested_literal(
        model.templates,
        "array<array<struct<identifier: string, features: array<int>>>>",
    )
    best_match = array_max(transform(templates[col("label")], score_template))
    scored_df = with_columns_computed_once(
        predictions,
        best=best_match,
        probability=_softmax_probability(col("logits"), col("label")),
    )
    is_confirmed = (col("probability") >= min_probability) & (
        col("best.containment") >= min_containment
    )
    family = _nested_literal(model.families, "array<string>")[col("label")].alias(
        "family"
    )
    match_columns = "probability", "best.identifier", "best.containment"
    return scored_df.select(
        *keys, family, *match_columns, is_confirmed.alias("confirmed")
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, **thresholds: float
) -> DataFrame:
    """Return ``doc_id``, ``license``, all confirmed ``families`` and per-paragraph ``findings`` for every row.

    ``license`` is the family of the first confirmed paragraph. Any other licence takes precedence over a proprietary
    notice, since licence notices often begin with a reservation of rights. Documents with no confirmed paragraph,
    including null or empty ones, are ``unknown``.
    """
    finding = struct(
        "paragraph", "family", "identifier", "probability", "containment", "confirmed"
    )
    findings_df = (
        classify_paragraphs(docs, model, **thresholds)
        .groupBy("row_key")
        .agg(collect_list(finding).alias("all"))
    )
    joined_df = (
        select_id_and_text(docs)
        .select("doc_id", row_key())
        .join(findings_df, "row_key", "left")
    )
    joined_df = joined_df.withColumn("findings", sort_array(coalesce("all", array())))
    families = array_distinct(
        F.filter("findings", lambda finding: finding.confirmed).family
    )
    license = coalesce(
        get(array_remove(families, PROPRIETARY), 0), get(families, 0), lit(UNKNOWN)
    )
    return joined_df.select(
        "doc_id", license.alias("license"), families.alias("families"), "findings"
    )


def scan_corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a licence model on the corpus and detect each document's licence."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs))
