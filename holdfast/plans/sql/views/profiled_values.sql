-- uses: segmented
-- The measures and service counts of complete customers, one value per row.
UNPIVOT (SELECT tenure::DOUBLE AS tenure, monthly_charges, total_charges,
                service_count::DOUBLE AS service_count FROM segmented)
ON COLUMNS(*) INTO NAME feature VALUE x
