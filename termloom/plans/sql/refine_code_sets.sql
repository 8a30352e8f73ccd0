-- uses: filtered_code_sets
SELECT * EXCLUDE (is_excluded) FROM filtered_code_sets WHERE NOT is_excluded
