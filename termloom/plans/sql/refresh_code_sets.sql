-- Every set is built twice, before and after the update, and the two are compared.
-- uses: built_code_sets, merge_vocabulary_update, load_concept_ancestor, load_concept_relationship
WITH merged_ancestors AS (
    FROM concept_ancestor
    ANTI JOIN load_concept_ancestor USING (ancestor_concept_id, descendant_concept_id)
    UNION ALL FROM load_concept_ancestor
),
merged_edges AS (
    FROM concept_relationship
    ANTI JOIN load_concept_relationship USING (concept_id_1, concept_id_2, relationship_id)
    UNION ALL FROM load_concept_relationship
),
rebuilt AS (
    WITH concept AS (SELECT * EXCLUDE (change) FROM merge_vocabulary_update),
         concept_ancestor AS (FROM merged_ancestors),
         concept_relationship AS (FROM merged_edges)
    FROM (
        -- anew: built_code_sets
    )
),
compared AS (
    SELECT set_id, child_concept_id,
           CASE WHEN was.position IS NULL THEN 'added'
                WHEN now.position IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           list_filter([
               if(was.child_code IS DISTINCT FROM now.child_code, 'child_code', NULL),
               if(was.child_name IS DISTINCT FROM now.child_name, 'child_name', NULL),
               if(was.child_vocabulary_id IS DISTINCT FROM now.child_vocabulary_id,
                  'child_vocabulary_id', NULL),
               if(was.combinationyesno IS DISTINCT FROM now.combinationyesno,
                  'combinationyesno', NULL),
               if(was.concept_attribute IS DISTINCT FROM now.concept_attribute,
                  'concept_attribute', NULL),
               if(was.concept_class_id IS DISTINCT FROM now.concept_class_id,
                  'concept_class_id', NULL),
               if(was.dfg_name IS DISTINCT FROM now.dfg_name, 'dfg_name', NULL),
               if(was.dose_form IS DISTINCT FROM now.dose_form, 'dose_form', NULL),
               if(was.root_concept_name IS DISTINCT FROM now.root_concept_name,
                  'root_concept_name', NULL),
               if(was.value IS DISTINCT FROM now.value, 'value', NULL)
           ], lambda name: name IS NOT NULL) AS changed_columns,
           was.position AS old_position, now.position AS new_position,
           coalesce(now.child_vocabulary_id, was.child_vocabulary_id) AS child_vocabulary_id,
           coalesce(now.child_code, was.child_code) AS child_code,
           coalesce(now.child_name, was.child_name) AS child_name
    FROM built_code_sets was FULL JOIN rebuilt now USING (set_id, child_concept_id)
)
SELECT * REPLACE (if(change = 'changed', changed_columns, []) AS changed_columns)
FROM compared
WHERE len(changed_columns) > 0
