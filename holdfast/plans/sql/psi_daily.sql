-- uses: daily_psi
SELECT *, CASE WHEN round(psi, 4) < 0.1 THEN 'stable' WHEN round(psi, 4) < 0.25 THEN 'moderate'
               ELSE 'significant' END AS drift_status
FROM daily_psi
