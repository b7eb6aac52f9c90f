-- Every distinct reference-month text with its date, validity and row count.
SELECT ref_date, CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS date, (ref_date IS NULL OR ref_date = '' OR coalesce(regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])'), false)) AS valid, count(*) AS n_rows
FROM generation_raw
GROUP BY ref_date
