-- Writing staging as CSV and reading it back changes no row.
-- uses: conform_loans
SELECT * FROM conform_loans
