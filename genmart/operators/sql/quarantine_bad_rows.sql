-- Raw lines with every reason they fail, and their copies.
WITH flagged AS (
    SELECT delivery_id, line_no,
        list_filter([
            CASE WHEN NOT (ref_date IS NULL OR ref_date = '' OR coalesce(regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])'), false)) OR ref_date IS NULL OR ref_date = '' THEN 'bad_month' END,
            CASE WHEN value_mwh < -150000 THEN 'below_threshold' END,
            CASE WHEN CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END > DATE '2027-03-01' THEN 'future_month' END,
            CASE WHEN value_mwh IS NULL OR isnan(value_mwh) THEN 'missing_value' END,
            CASE WHEN geo IS NULL OR producer_class IS NULL OR generation_type IS NULL THEN 'null_label' END
        ], lambda x: x IS NOT NULL) AS row_reasons
    FROM generation_raw
),
lines AS (
    SELECT delivery_id, line_no, count(*) AS copies, any_value(row_reasons) AS row_reasons
    FROM flagged
    GROUP BY delivery_id, line_no
)
SELECT delivery_id, line_no,
    list_sort(CASE WHEN copies > 1 THEN list_append(row_reasons, 'repeated_line') ELSE row_reasons END) AS reasons,
    copies
FROM lines
WHERE len(row_reasons) > 0 OR copies > 1
