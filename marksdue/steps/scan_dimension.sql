SELECT * FROM branch_roster
