"""Classify drug dose forms and flag products as single-ingredient or combination."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, upper, when

from termloom.functions.checks import first_matching_label
from termloom.policy import Policy
from termloom.sources.scratch import materialize
from termloom.vocabulary import HAS_DOSE_FORM, MAPS_TO, Vocabulary


def classify_dose_form(name: Column, policy: Policy) -> Column:
    """Return the first group with a phrase in ``name``, else 'Other'. Null names return null."""
    upper_name = upper(name)
    rules = {
        group: upper_name.rlike("|".join(map(re.escape, phrases)))
        for group, phrases in policy.dose_form_groups.items()
    }
    return when(name.isNotNull(), first_matching_label(rules, otherwise="Other"))


def get_dose_forms(vocabulary: Vocabulary) -> DataFrame:
    """Return one row per dose form edge, with the form's name and group if the form is known."""
    return label_dose_forms(
        vocabulary.edges(HAS_DOSE_FORM, "concept_id", "dose_form_id"), vocabulary
    )


def label_dose_forms(edges: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the dose form name and group to edges from ``concept_id`` to ``dose_form_id``."""
    # There are few distinct dose forms, so label them first to avoid shuffling the edges.
    forms = (
        vocabulary.concept.selectExpr(
            "concept_id AS dose_form_id", "concept_name AS dose_form"
        )
        .join(edges.select("dose_form_id").distinct(), "dose_form_id")
        .withColumn("dfg_name", classify_dose_form(col("dose_form"), vocabulary.policy))
    )
    labelled = edges.join(materialize(forms), "dose_form_id", "left")
    return labelled.select("concept_id", "dose_form_id", "dose_form", "dfg_name")


def get_ingredient_ids(vocabulary: Vocabulary) -> DataFrame:
    """Return the ids of all ingredient concepts as ``ingredient_id``."""
    ingredients = vocabulary.concept.filter("concept_class_id = 'Ingredient'")
    return ingredients.selectExpr("concept_id AS ingredient_id")


def count_ingredients(vocabulary: Vocabulary) -> DataFrame:
    """Count the ingredient ancestors (including itself) of each ``concept_id`` that has any."""
    return (
        vocabulary.closure(ancestor="ingredient_id", descendant="concept_id")
        .join(get_ingredient_ids(vocabulary), "ingredient_id", "left_semi")
        .groupBy("concept_id")
        .agg(count("*").alias("ingredient_count"))
    )


def combination_flag() -> Column:
    """Derive SINGLE, COMBINATION or null from a code's class and its target's ingredient count."""
    return first_matching_label(
        {
            "COMBINATION": expr(
                "concept_class_id = 'Multiple Ingredients' OR ingredient_count > 1"
            ),
            "SINGLE": expr("ingredient_count = 1"),
        }
    )


def get_combination_flags(vocabulary: Vocabulary) -> DataFrame:
    """Return the 'Maps to' edges of single-ingredient and combination products, with their flag."""
    sources = vocabulary.concept.selectExpr(
        "concept_id AS source_concept_id", "concept_class_id"
    )
    counts = count_ingredients(vocabulary).withColumnRenamed(
        "concept_id", "target_concept_id"
    )
    return (
        vocabulary.edges(MAPS_TO, "source_concept_id", "target_concept_id")
        .join(sources, "source_concept_id")
        .join(materialize(counts), "target_concept_id", "left")
        .select(
            "source_concept_id",
            "target_concept_id",
            expr("coalesce(ingredient_count, 0) AS ingredient_count"),
            combination_flag().alias("combinationyesno"),
        )
        .filter("combinationyesno IS NOT NULL")
    )
