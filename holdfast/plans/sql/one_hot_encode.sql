-- uses: text_values
WITH categories AS (
    SELECT DISTINCT unnest(text_names) AS feature, unnest(texts) AS category
    FROM text_values WHERE is_clean),
indicators AS (
    SELECT feature || '_' || category AS name FROM categories
    QUALIFY category > min(category) OVER (PARTITION BY feature))
SELECT customer_id, (churn = 'Yes')::INT AS churn_flag, senior_citizen::DOUBLE AS senior_citizen,
       tenure::DOUBLE AS tenure, monthly_charges, total_charges, len(known)::INT AS indicator_count,
       list_filter(list_transform(texts, lambda text, i: text_names[i] || '_' || text),
                   lambda name: list_contains(known, name)) AS active_indicators
FROM (SELECT *, (SELECT coalesce(list(name), []) FROM indicators) AS known FROM text_values)
WHERE is_clean
