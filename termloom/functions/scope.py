"""Policy rules expressed as predicates on the concept table's columns."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from termloom.policy import Policy


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def is_valid() -> Column:
    """Check that a concept or edge has not been retired."""
    return expr("invalid_reason IS NULL OR invalid_reason = ''")


def is_allowed_vocabulary(
    policy: Policy, domain: str = "domain_id", vocabulary: str = "vocabulary_id"
) -> Column:
    """Check whether the policy allows the vocabulary for the domain."""
    domain_id = col(domain)
    vocabulary_id = col(vocabulary)
    return any_of(
        (domain_id == name) & vocabulary_id.isin(*vocabularies)
        for name, vocabularies in policy.domain_vocabularies.items()
    )


def is_searchable(policy: Policy) -> Column:
    """Match valid concepts in allowed vocabularies. Drugs must be in ATC or a searchable class."""
    is_searchable_class = col("concept_class_id").isin(
        *policy.search_drug_classes, *policy.atc_classes
    )
    is_exempt = expr("domain_id != 'Drug' OR vocabulary_id = 'ATC'")
    return (
        is_allowed_vocabulary(policy) & is_valid() & (is_exempt | is_searchable_class)
    )


def has_drug_class(classes: Iterable[str]) -> Column:
    """Match drugs in the given classes and all non-drug concepts."""
    return (col("domain_id") != "Drug") | col("concept_class_id").isin(*classes)


def is_code_set_eligible(policy: Policy) -> Column:
    """Check hierarchical code set eligibility. Retired codes qualify, as old records use them."""
    return is_allowed_vocabulary(policy) & has_drug_class(policy.build_drug_classes)


def is_lab_test(policy: Policy) -> Column:
    vocabulary_id = col("vocabulary_id")
    class_id = col("concept_class_id")
    return (col("domain_id") == "Measurement") & any_of(
        (
            (vocabulary_id == name) & (class_id == lab_class)
            if lab_class
            else vocabulary_id == name
        )
        for name, lab_class in policy.lab_test_classes.items()
    )
