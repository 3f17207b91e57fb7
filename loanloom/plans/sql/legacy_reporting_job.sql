-- Writing the legacy report and reading it back changes no row.
-- uses: legacy_flow
SELECT * FROM legacy_flow
