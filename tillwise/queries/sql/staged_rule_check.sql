-- uses: staged_cells
SELECT * EXCLUDE (value), value AS bad_value
FROM staged_cells
WHERE CASE column_name
    WHEN 'unit_price' THEN try_cast(value AS DOUBLE) < 0
    WHEN 'quantity' THEN try_cast(value AS DOUBLE) < 1
    WHEN 'status' THEN value NOT IN ('pending', 'completed', 'cancelled', 'refunded')
END
