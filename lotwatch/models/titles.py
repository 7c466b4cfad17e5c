"""Suggest a vehicle model for misspelt or abbreviated titles that match no rule."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import fold_case
from lotwatch.functions.titles import DEFAULT_RULES, TitleRules
from lotwatch.models.features import HELD_OUT, fit, words
from lotwatch.operators.cleaning import classify_make_model
from lotwatch.scaling.workspace import checkpoint

# Character trigrams of each word, which are robust to most typos. The empty term ensures that
# a text with no words still has a feature to score.
_TRIGRAMS_SQL = """array_distinct(concat(array(''), flatten(transform(
    transform(words, word -> concat(' ', word, ' ')),
    word -> transform(sequence(1, length(word) - 2), i -> substr(word, i, 3))
))))"""


def _with_terms(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("words", words("text"))
    return tokenized.withColumn("terms", F.expr(_TRIGRAMS_SQL)).drop("words", "text")


def title_model_suggestions(
    listings: DataFrame, rules: TitleRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest a vehicle model for every title using naive Bayes trained on rule-labelled titles.

    Training data is augmented with a copy of each title with the rule's keyword masked, so the
    classifier learns the remaining features. Held-out titles are scored masked to evaluate this.
    ``confidence`` is the predicted probability times the fraction of the title's terms that are
    in the vocabulary, so untracked makes get low confidence.
    """
    models = list(dict.fromkeys(family.model for family in rules.families))
    keywords = {
        family.model: family.texts[0].lower() for family in reversed(rules.families)
    }
    label_index = F.array_position(F.lit(models), F.col("rule_model")).cast("int") - 1
    dataset = (
        classify_make_model(listings.filter("title <> ''"), rules)
        .selectExpr(
            "vin",
            "title",
            "if(matched, model, NULL) AS rule_model",
            f"if(matched, if({HELD_OUT}, 'held_out', 'train'), 'unmatched') AS role",
        )
        .withColumns({"label": label_index, "whole": fold_case("title")})
        .withColumn(
            "masked",
            F.replace("whole", F.get(F.lit([keywords[m] for m in models]), "label")),
        )
    )
    examples = (
        dataset.filter("role = 'train'")
        .selectExpr("double(label) AS label", "explode(array(whole, masked)) AS text")
        .groupBy("label", "text")
        .agg(F.expr("double(count(*)) AS weight"))
    )
    training = checkpoint(_with_terms(examples))
    base_cols = ["vin", "role", "rule_model"]
    if training.isEmpty():
        return dataset.selectExpr(
            *base_cols, "string(NULL) AS suggested_model", "double(NULL) AS confidence"
        )

    classify = fit(NaiveBayes(weightCol="weight"), training)
    # NaiveBayes reindexes the labels seen in training consecutively, in ascending order.
    seen_labels = training.agg(F.sort_array(F.collect_set("label"))).first()[0]
    scoring_input = dataset.withColumn(
        "text", F.expr("if(role = 'held_out', masked, whole)")
    )
    coverage = F.size(F.unwrap_udt("features")["values"]) / F.size("terms")
    probability = F.array_max(vector_to_array(F.col("probability")))
    suggestion = F.get(
        F.lit([models[int(label)] for label in seen_labels]), F.expr("int(prediction)")
    )
    return classify(_with_terms(scoring_input)).select(
        *base_cols,
        suggestion.alias("suggested_model"),
        (probability * coverage).alias("confidence"),
    )
