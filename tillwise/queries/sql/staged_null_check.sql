-- uses: staged_cells
SELECT * EXCLUDE (value) FROM staged_cells WHERE value IS NULL
