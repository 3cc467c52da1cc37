-- uses: orders_paged
SELECT * EXCLUDE (sort_position, page_no) FROM orders_paged WHERE page_no = 1
