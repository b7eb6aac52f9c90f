-- The raw table ingested from the stream: every row, repeats kept.
SELECT * FROM generation_raw
