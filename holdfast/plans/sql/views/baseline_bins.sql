-- The baseline's bins, one per row.
SELECT feature, bin.lower_edge, bin.upper_edge, greatest(bin.proportion, 1e-6) AS expected
FROM (SELECT feature, unnest(bins) AS bin FROM drift_baseline)
