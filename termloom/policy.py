"""Configuration of the vocabularies and concept classes in scope for each step."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Vocabularies used for searches and builds, by domain. Other domains, including Device, have none.
DOMAIN_VOCABULARIES = {
    "Condition": ("ICD10CM", "SNOMED", "ICD9CM"),
    "Observation": ("ICD10CM", "SNOMED", "LOINC", "CPT4", "HCPCS"),
    "Drug": ("RxNorm", "NDC", "CPT4", "CVX", "HCPCS", "ATC"),
    "Measurement": ("LOINC", "CPT4", "SNOMED", "HCPCS"),
    "Procedure": ("CPT4", "HCPCS", "SNOMED", "ICD09PCS", "LOINC", "ICD10PCS"),
}

# Drug classes included in search results, hierarchy views and hierarchical build output.
ATC_CLASSES = ("ATC 1st", "ATC 2nd", "ATC 3rd", "ATC 4th", "ATC 5th")
SEARCH_DRUG_CLASSES = (
    "Clinical Drug",
    "Branded Drug",
    "Ingredient",
    "Clinical Pack",
    "Branded Pack",
    "Quant Clinical Drug",
    "Quant Branded Drug",
    "11-digit NDC",
)
HIERARCHY_DRUG_CLASSES = ("Clinical Drug", "Ingredient")
BUILD_DRUG_CLASSES = (
    "Clinical Drug",
    "Branded Drug Form",
    "Clinical Drug Form",
    "Quant Branded Drug",
    "Quant Clinical Drug",
    "11-digit NDC",
)

# Keywords that assign a dose form to each group. The first matching group takes precedence.
DOSE_FORM_GROUPS = {
    "Injectable Product": ("INJECT", "SYRINGE", "CARTRIDGE"),
    "Oral": ("TABLET", "ORAL", "LOZENGE"),
    "Buccal/Sublingual Product": ("BUCCAL", "SUBLINGUAL"),
    "Inhalant Product": ("INHAL",),
    "Nasal Product": ("NASAL",),
    "Ophthalmic Product": ("OPHTHALMIC",),
    "Topical Product": ("TOPICAL",),
    "Transdermal/Patch Product": ("PATCH", "MEDICATED PAD", "MEDICATED TAPE"),
    "Suppository Product": ("SUPPOSITORY",),
    "Drug Implant Product": ("IMPLANT", "INTRAUTERINE SYSTEM"),
    "Irrigation Product": ("IRRIGATION",),
    "Intravesical Product": ("INTRAVESICAL",),
    "Intratracheal Product": ("INTRATRACHEAL",),
    "Intraperitoneal Product": ("INTRAPERITONEAL",),
}

# Lab test vocabularies in display order, mapped to their required concept class (None for any).
LAB_TEST_CLASSES = {"LOINC": "Lab Test", "CPT4": None, "HCPCS": "HCPCS", "SNOMED": None}


@dataclass(frozen=True)
class Policy:
    """Settings that scope searches, hierarchies and builds. Any field can be overridden."""

    domain_vocabularies: Mapping[str, Sequence[str]] = field(
        default_factory=DOMAIN_VOCABULARIES.copy
    )
    atc_classes: Sequence[str] = ATC_CLASSES
    search_drug_classes: Sequence[str] = SEARCH_DRUG_CLASSES
    hierarchy_drug_classes: Sequence[str] = HIERARCHY_DRUG_CLASSES
    build_drug_classes: Sequence[str] = BUILD_DRUG_CLASSES
    dose_form_groups: Mapping[str, Sequence[str]] = field(
        default_factory=DOSE_FORM_GROUPS.copy
    )
    lab_test_classes: Mapping[str, str | None] = field(
        default_factory=LAB_TEST_CLASSES.copy
    )
    hierarchical_domains: Sequence[str] = ("Condition", "Drug")
    direct_domains: Sequence[str] = (
        "Procedure",
        "Measurement",
        "Observation",
        "Device",
    )
    # Relationship type that links a lab panel to its members.
    panel_relationship: str = "Contained in panel"
