-- The six used columns under their clean names.
SELECT ref_date AS date, geo AS region, producer_class, generation_type AS source, value_mwh AS generation_mwh, vector
FROM generation_raw
