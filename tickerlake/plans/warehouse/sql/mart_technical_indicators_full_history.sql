-- uses: indicators_by_scope
SELECT * EXCLUDE (full_history) FROM indicators_by_scope WHERE full_history
