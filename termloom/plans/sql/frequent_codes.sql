SELECT vocabulary_id, code, count(*) AS records,
       sum(count(*)) OVER (PARTITION BY vocabulary_id)::BIGINT AS vocabulary_records
FROM coded_records
WHERE vocabulary_id IS NOT NULL AND code IS NOT NULL
GROUP BY vocabulary_id, code
QUALIFY records * 500 >= vocabulary_records
