-- The stored raw snapshot: every row, repeats kept, values and types unchanged.
SELECT * FROM generation_raw
