SELECT DATE '2024-03-24' AS snapshot_date, '2024-02' AS roster_month
