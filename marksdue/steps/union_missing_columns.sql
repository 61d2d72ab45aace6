-- uses: distinct_rows
SELECT * FROM distinct_rows
