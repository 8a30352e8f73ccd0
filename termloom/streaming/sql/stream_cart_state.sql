-- uses: final_carts
SELECT cart_id, concept_ids, edits, last_edit_at FROM final_carts
