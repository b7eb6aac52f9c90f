-- Row-level quality counts per delivery.
SELECT delivery_id, count(*) AS n_rows,
    count(*) FILTER (WHERE NOT (ref_date IS NULL OR ref_date = '' OR coalesce(regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])'), false)) OR ref_date IS NULL OR ref_date = '') AS n_bad_month,
    count(*) FILTER (WHERE geo IS NULL OR producer_class IS NULL OR generation_type IS NULL) AS n_null_label,
    count(*) FILTER (WHERE value_mwh IS NULL OR isnan(value_mwh)) AS n_missing,
    count(*) FILTER (WHERE value_mwh < 0) AS n_negative,
    count(*) FILTER (WHERE value_mwh < -150000) AS n_below_threshold
FROM generation_raw
GROUP BY delivery_id
