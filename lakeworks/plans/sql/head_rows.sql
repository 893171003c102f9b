-- The first five rows in arrival order, repeats kept.
SELECT row_number() OVER (ORDER BY row_seq) AS rank, * FROM raw_traffic QUALIFY rank <= 5
