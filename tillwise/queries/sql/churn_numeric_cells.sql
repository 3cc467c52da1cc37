-- uses: churn_clean
SELECT * FROM (
    SELECT row_no, churn_binary AS label, COLUMNS([
        'head_count', 'zip_code', 'latitude', 'longitude', 'tenure_months', 'monthly_charges',
        'total_charges', 'churn_value', 'churn_score', 'cltv', 'churn_binary'])::DOUBLE
    FROM churn_clean
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_no, label)))
