-- uses: invoice_lines_judged
SELECT line_no, failure[1] AS reason, failure[2] AS raw_value
FROM invoice_lines_judged
WHERE failure IS NOT NULL
