-- uses: catalog_periods
SELECT * FROM catalog_periods
