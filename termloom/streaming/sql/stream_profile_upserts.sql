-- uses: upsert_profiles
SELECT * FROM upsert_profiles
