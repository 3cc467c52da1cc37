-- uses: white_space
-- Every export line with its parsed fields, and the first reason for dropping it, if any.
WITH trimmed AS (
    SELECT raw, line_no, description, country,
           trim(COLUMNS('^(invoice|stock_code|quantity|invoice_date|price|customer_id)$'),
                (SELECT characters FROM white_space))
    FROM invoice_lines AS raw
), parsed AS (
    SELECT *,
           CASE WHEN invoice_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
                WHEN invoice_date SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d'
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoiced_at,
           [CASE WHEN field SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                  AND abs(try_cast(field AS DOUBLE)) < 1e9 THEN try_cast(field AS DOUBLE) END
            FOR field IN [quantity, price, customer_id]] AS numbers
    FROM trimmed
)
SELECT *,
       CASE WHEN coalesce(invoice, '') = '' THEN ['missing_invoice', raw.invoice]
            WHEN coalesce(stock_code, '') = '' THEN ['missing_stock_code', raw.stock_code]
            WHEN invoiced_at IS NULL THEN ['bad_date', raw.invoice_date]
            WHEN numbers[1] IS NULL THEN ['bad_quantity', raw.quantity]
            WHEN numbers[2] IS NULL THEN ['bad_price', raw.price]
            WHEN numbers[1] = 0 THEN ['zero_quantity', raw.quantity]
            WHEN numbers[3] IS NULL THEN ['bad_customer', raw.customer_id] END AS failure
FROM parsed
