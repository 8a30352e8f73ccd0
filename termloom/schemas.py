"""Declared schemas, keys and length limits of the input tables."""

TABLE_SCHEMAS = {
    "concept": """
        concept_id BIGINT, concept_name STRING, domain_id STRING, vocabulary_id STRING,
        concept_class_id STRING, standard_concept STRING, concept_code STRING,
        valid_start_date DATE, valid_end_date DATE, invalid_reason STRING""",
    "concept_ancestor": """
        ancestor_concept_id BIGINT, descendant_concept_id BIGINT,
        min_levels_of_separation INT, max_levels_of_separation INT""",
    "concept_relationship": """
        concept_id_1 BIGINT, concept_id_2 BIGINT, relationship_id STRING,
        valid_start_date DATE, valid_end_date DATE, invalid_reason STRING""",
    "concept_attribute": "concept_id BIGINT, concept_attribute STRING, value STRING",
    "release_lines": "line_id BIGINT, folder STRING, file_name STRING, line_no BIGINT, line STRING",
    "lab_rollup_files": "axis STRING, content STRING",
    "search_log": """
        search_id BIGINT, user_id STRING, kind STRING, search_term STRING, domain_type STRING,
        result_count INT, searched_at TIMESTAMP_NTZ, cart_id BIGINT,
        filters STRUCT<
            vocabularies: ARRAY<STRING>, concept_class: STRING, text: STRING,
            scale: STRING, system: STRING, time: STRING>,
        response STRING""",
    "build_requests": """
        set_id BIGINT, user_id STRING, concept_ids ARRAY<BIGINT>, build_type STRING,
        combo_filter STRING, vocabularies ARRAY<STRING>, attribute_name STRING,
        attribute_value STRING, excluded ARRAY<STRUCT<vocabulary_id: STRING, code: STRING>>,
        code_set_name STRING, description STRING, requested_at TIMESTAMP_NTZ""",
    "saved_code_sets": """
        id BIGINT, user_id STRING, code_set_name STRING, description STRING, concepts STRING,
        total_concepts INT, source_type STRING, source_metadata STRING,
        created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ""",
    "user_profiles": """
        user_id STRING, email STRING, display_name STRING, preferences STRING,
        created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, is_approved BOOLEAN""",
    "user_actions": """
        action_id BIGINT, user_id STRING, action STRING, acted_at TIMESTAMP_NTZ, cart_id BIGINT,
        concept_ids ARRAY<BIGINT>, set_id BIGINT, email STRING, display_name STRING,
        preferences STRING""",
    "coded_records": """
        record_id BIGINT, person_id BIGINT, vocabulary_id STRING, code STRING,
        service_date DATE, received_at TIMESTAMP_NTZ""",
    "search_picks": """
        pick_id BIGINT, search_id BIGINT, workflow STRING, concept_id BIGINT,
        picked_at TIMESTAMP_NTZ""",
}

# Tables that streaming queries append to.
APPENDED_SCHEMAS = {
    "search_history": """
        id BIGINT, user_id STRING, search_term STRING, domain_type STRING, result_count INT,
        searched_at TIMESTAMP_NTZ""",
    "timed_searches": "search_id BIGINT, user_id STRING, searched_at TIMESTAMP_NTZ, term STRING",
    "tagged_records": f"set_id BIGINT, {TABLE_SCHEMAS['coded_records']}",
}

# Log tables, whose directories continuously receive new files.
LOGS = (
    "search_log",
    "build_requests",
    "user_actions",
    "coded_records",
    "search_picks",
    *APPENDED_SCHEMAS,
)

VOCABULARY_KEYS = {
    "concept": ("concept_id",),
    "concept_ancestor": ("ancestor_concept_id", "descendant_concept_id"),
    "concept_relationship": ("concept_id_1", "concept_id_2", "relationship_id"),
}

# All tables that root concept expansion depends on.
BUILD_TABLES = (*VOCABULARY_KEYS, "concept_attribute")

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "concept_name": 255,
    "domain_id": 20,
    "vocabulary_id": 20,
    "concept_class_id": 20,
    "standard_concept": 1,
    "concept_code": 50,
    "invalid_reason": 1,
    "relationship_id": 20,
    "email": 255,
    "display_name": 100,
    "code_set_name": 200,
    "search_term": 500,
    "domain_type": 50,
}
