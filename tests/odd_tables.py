"""Generate random synthetic test tables that cover edge cases while respecting the declared keys.

Values are sampled from small pools so that ties, duplicates, cycles and nulls occur in every combination.
"""

import json
import random
from pathlib import Path

from termloom.operators.labs import AXIS_RELATIONSHIPS
from tests import builders as b

IDS = [-(2**63), -7, 0, 2**40, 2**63 - 1, *range(1, 75)]
CONCEPT_TYPES = [
    *[("Condition", "SNOMED", "Disorder")] * 3,
    ("Condition", "ICD10CM", "code"),
    ("Condition", "icd10cm", "code"),
    ("Observation", "ICD10CM", "Ingredient"),
    ("Device", "SNOMED", ""),
    ("condition", "SNOMED", "Disorder"),
    *[
        ("Drug", "RxNorm", kind)
        for kind in ("Ingredient", "Clinical Drug", "Multiple Ingredients")
    ],
    ("Drug", "NDC", "11-digit NDC"),
    *[("Drug", "ATC", kind) for kind in ("ATC 1st", "ATC 5th")],
    *[("Measurement", "LOINC", "Lab Test")] * 2,
    ("Measurement", "CPT4", "Panel"),
]
VOCABULARIES = ["SNOMED", "ICD10CM", "LOINC", "RxNorm", "NDC", "", None]
WORDS = 'gouty Gouty goûty GOUTS µg 2 010 10 [x] 5% a_b O\'N "q" \\ } | 😀 ｚ tablet é'.split()
TERMS = ["goutx", "g%y", "__", "[^g]o", "+1", "-7", None]
CODES = ["1", "01", "A.1", "a1", " A.1", "O'1", "", "gouty"]
LABELS = ["High", "high", "é", "😀", "ｚ", " ", "", None]
USERS = ["ann", "ANN", "bob", "Cy", "dee", "éva", "ÉVA", ""]
PREFERENCES = [
    '{"theme":"é"}',
    '{"default_domain":"","theme":null}',
    '{"theme":',
    "[]",
    "",
    None,
]
RELATIONSHIPS = [
    *["Maps to"] * 6,
    *["Is a", "Concept replaced by"] * 2,
    "RxNorm has dose form",
    "Contained in panel",
    *AXIS_RELATIONSHIPS.values(),
]


class EdgeCaseTableGenerator(random.Random):
    def write(self, folder: Path) -> str:
        self.concepts = [self.concept(concept_id) for concept_id in IDS]
        id_pool = [*IDS, 999]
        pairs = {(self.choice(id_pool), self.choice(id_pool)) for _ in range(700)}
        pairs |= {(concept_id, concept_id) for concept_id in IDS[::2]}
        edges = {
            (*self.choices(id_pool, k=2), self.choice(RELATIONSHIPS))
            for _ in range(900)
        }
        return b.write_tables(
            folder,
            concept=self.concepts,
            concept_ancestor=[
                b.ancestor_row(*pair, self.randint(-1, 2)) for pair in sorted(pairs)
            ],
            concept_relationship=[
                b.edge(*edge, self.pick(None, "", "D")) for edge in sorted(edges)
            ],
            concept_attribute=[self.attribute() for _ in range(150)],
            release_lines=[self.line(line_id) for line_id in range(900)],
            lab_rollup_files=[
                self.rollup(axis) for axis in (*AXIS_RELATIONSHIPS, "colour")
            ],
            search_log=self.with_copies(
                [self.search(search_id) for search_id in range(400)]
            ),
            build_requests=[self.request(set_id) for set_id in range(50, 250)],
            saved_code_sets=[self.saved_set(set_id) for set_id in range(-5, 60)],
            user_profiles=[self.profile(user) for user in ("ann", "bob", "Cy", "éva")],
            user_actions=self.with_copies(
                [self.action(action_id) for action_id in range(500)]
            ),
            coded_records=self.with_copies([self.record() for _ in range(600)]),
        )

    def pick(self, *options):
        return self.choice(options)

    def some(self, options, most=4):
        """Sample between 0 and `most` options with replacement, or occasionally return None."""
        return (
            self.choices(options, k=self.randint(0, most))
            if self.random() < 0.9
            else None
        )

    def rarely(self, value):
        return value if self.random() < 0.25 else None

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def text(self):
        words = self.choices(WORDS, k=self.randint(1, 3))
        return self.pick(" ", "  ", "").join(words) + self.pick("", "", "  ")

    def time(self):
        return self.pick(None, *(b.at(15 * self.randrange(300)) for _ in range(4)))

    def id_list(self):
        return self.some([*IDS[:40], 999, None], most=5)

    def email(self):
        return self.pick("a", "A", "b", "c", "d") + self.pick(
            "@example.org", "@lab.example.org"
        )

    def concept(self, concept_id):
        standard = self.pick("S", "S", "C", None, None)
        invalid_reason = self.pick(None, "", "U")
        row = b.concept(
            concept_id,
            self.text(),
            *self.choice(CONCEPT_TYPES),
            standard,
            retired=invalid_reason,
        )
        return {**row, "concept_code": self.choice(CODES)}

    def attribute(self):
        name, value = self.choices(LABELS, k=2)
        return {
            "concept_id": self.pick(*IDS, None),
            "concept_attribute": name,
            "value": value,
        }

    def line(self, line_id):
        def pick_int_string():
            return self.pick(
                *map(str, self.choices(IDS[:25], k=12)), "+03", "1e3", str(2**63), "٣"
            )

        def pick_date_string():
            return self.pick(*["19700101", "2099-12-31"] * 6, "2023-02-29", "1-1-1", "")

        validity = [
            pick_date_string(),
            pick_date_string(),
            self.pick("", "", "D", "DU"),
        ]
        file_name, fields = self.pick(
            (
                "CONCEPT",
                [
                    pick_int_string(),
                    self.text(),
                    *self.choice(CONCEPT_TYPES),
                    "S",
                    "01",
                    *validity,
                ],
            ),
            ("CONCEPT_ANCESTOR", [pick_int_string() for _ in range(4)]),
            (
                "CONCEPT_RELATIONSHIP",
                [pick_int_string(), pick_int_string(), self.text(), *validity],
            ),
            ("concept", []),
        )
        line = "|".join(
            self.pick("{}", "{}", '"{}"', " {}\t").format(field) for field in fields
        )
        location = {
            "folder": "one",
            "file_name": f"{file_name}.csv",
            "line_no": self.randint(1, 20),
        }
        return {
            "line_id": line_id,
            **location,
            "line": line + self.pick("", "\r", "|more"),
        }

    def rollup(self, axis):
        fields = ("label", "time_bucket", "system_category", "property_group")
        entries = [
            {field: self.choice(LABELS) for field in fields}
            | {"raw_value": row["concept_name"], "flags": self.some(LABELS)}
            for row in self.choices(self.concepts, k=80)
        ]
        return {"axis": axis, "content": json.dumps([*entries, {}, None, 3])}

    def search(self, search_id):
        term = self.pick(self.text(), self.choice(WORDS), *TERMS)
        results = [
            {"ui": self.pick(*CODES, None), "name": self.choice(LABELS)}
            | {
                "rootSource": self.choice(VOCABULARIES),
                "semanticTypes": self.some(LABELS),
            }
            for _ in range(self.randrange(6))
        ]
        response = json.dumps(
            {"result": {"results": results + self.pick([], [None], [3])}}
        )
        filters = {
            axis: self.rarely(self.choice(LABELS))
            for axis in ("scale", "system", "time")
        }
        filters["vocabularies"] = self.rarely(self.some(VOCABULARIES))
        filters["concept_class"] = self.rarely(self.pick("Disorder", ""))
        filters["text"] = self.rarely(self.choice(WORDS))
        return b.search(
            search_id,
            term and self.pick(term, term.upper(), f"\t{term} "),
            self.pick(
                "Condition",
                "CONDITION",
                "Drug",
                "Measurement",
                "Device",
                "none",
                "",
                None,
            ),
            self.pick("concept", "concept", "lab", "umls", "Concept"),
            self.choice(USERS),
            result_count=self.pick(0, 5, None),
            searched_at=self.time(),
            cart_id=self.pick(1, 2, 3, None),
            filters=self.pick(filters, None),
            response=self.pick(response, response, response[:-1], "[]", None),
        )

    def request(self, set_id):
        exclusions = [
            {"vocabulary_id": name, "code": self.pick(*CODES, None)}
            for name in VOCABULARIES
        ]
        return b.request(
            set_id,
            self.id_list(),
            self.choice(USERS),
            build_type=self.pick(None, "hierarchical", "Direct", "direct", "labtest"),
            combo_filter=self.pick(None, "all", "single", "COMBINATION", ""),
            vocabularies=self.rarely(self.some(VOCABULARIES)),
            attribute_name=self.rarely(self.choice(LABELS)),
            attribute_value=self.choice(LABELS),
            excluded=self.some([*exclusions, None]),
            code_set_name=self.pick(*LABELS, "😀" * 200, "x" * 201),
            description=self.choice(LABELS),
        )

    def saved_set(self, set_id):
        def generate_member():
            text_fields = (
                "concept_name",
                "root_term",
                "code",
                "vocabulary",
                "vocabulary_id",
            )
            fields = {field: self.pick("é", "é", "", None) for field in text_fields}
            return {"hierarchy_concept_id": self.pick(*IDS[:25], 999, None), **fields}

        members_json = json.dumps(
            [generate_member() for _ in range(self.randrange(9))]
            + self.pick([], [None])
        )
        return b.saved_set(
            set_id,
            self.pick(*[members_json] * 6, members_json[:-1], "{}"),
            self.choice(USERS),
            self.pick("a😀", "a😀", ""),
            self.pick("OMOP", "OMOP", "OMOP", "UMLS", "omop", None),
            description=self.choice(LABELS),
            created_at=self.time(),
        )

    def profile(self, user):
        email = "first@example.org" if user == "ann" else self.email()
        return b.profile(
            user, email, preferences=self.choice(PREFERENCES), created_at=self.time()
        )

    def action(self, action_id):
        non_cart_actions = (
            "open_set",
            "delete_set",
            "save_profile",
            "save_preferences",
        )
        action_type = self.pick(
            *["cart_add"] * 4, "cart_remove", "cart_clear", *non_cart_actions
        )
        return b.action(
            action_id,
            action_type if action_id > 1 else "delete_user",
            self.choice(USERS),
            self.randrange(20),
            cart_id=self.pick(*range(12), None),
            concept_ids=self.id_list(),
            set_id=self.pick(*range(70), None),
            email=self.pick(self.email(), self.email(), "", None),
            display_name=self.pick(*LABELS, "😀" * 100, "x" * 101),
            preferences=self.choice(PREFERENCES),
        )

    def record(self):
        person_id = self.pick(*IDS[:9], None)
        day = self.pick(1, 2, 40, None)
        code = self.pick(*CODES, "A 1", None)
        vocabulary = self.choice(VOCABULARIES)
        return b.record(self.randrange(50), person_id, code, vocabulary, day)
