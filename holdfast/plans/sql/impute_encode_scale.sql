-- uses: text_values
WITH filled AS (
    SELECT customer_id, text_names, is_clean AND churn IS NOT NULL AS fits,
           list_transform(texts, lambda text: coalesce(text, 'missing')) AS texts,
           coalesce(senior_citizen, median(senior_citizen) FILTER (fits) OVER (), 0) AS senior,
           coalesce(tenure, median(tenure) FILTER (fits) OVER (), 0) AS months,
           coalesce(monthly_charges, median(monthly_charges) FILTER (fits) OVER (), 0) AS monthly,
           coalesce(total_charges, median(total_charges) FILTER (fits) OVER (), 0) AS total
    FROM text_values),
indicators AS (
    SELECT feature || '_' || category AS name
    FROM (SELECT DISTINCT unnest(text_names) AS feature, unnest(texts) AS category
          FROM filled WHERE fits)
    QUALIFY category > min(category) OVER (PARTITION BY feature))
SELECT customer_id,
       (senior - avg(senior) FILTER (fits) OVER ())
           / coalesce(nullif(stddev_pop(senior) FILTER (fits) OVER (), 0), 1)
           AS senior_citizen_scaled,
       (months - avg(months) FILTER (fits) OVER ())
           / coalesce(nullif(stddev_pop(months) FILTER (fits) OVER (), 0), 1) AS tenure_scaled,
       (monthly - avg(monthly) FILTER (fits) OVER ())
           / coalesce(nullif(stddev_pop(monthly) FILTER (fits) OVER (), 0), 1)
           AS monthly_charges_scaled,
       (total - avg(total) FILTER (fits) OVER ())
           / coalesce(nullif(stddev_pop(total) FILTER (fits) OVER (), 0), 1)
           AS total_charges_scaled,
       list_filter(list_transform(texts, lambda text, i: text_names[i] || '_' || text),
                   lambda name: list_contains(known, name)) AS active_indicators
FROM (SELECT *, (SELECT list(name) FROM indicators) AS known FROM filled)
