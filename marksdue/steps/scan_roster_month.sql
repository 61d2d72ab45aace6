SELECT * FROM roster WHERE roster_month = '2024-02'
