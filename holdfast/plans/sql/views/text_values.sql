-- uses: typed
-- Customer rows with their text features as a list in table order.
SELECT *,
       ['gender', 'partner', 'dependents', 'phone_service', 'multiple_lines', 'internet_service',
        'online_security', 'online_backup', 'device_protection', 'tech_support', 'streaming_tv',
        'streaming_movies', 'contract', 'paperless_billing', 'payment_method'] AS text_names,
       [gender, partner, dependents, phone_service, multiple_lines, internet_service,
        online_security, online_backup, device_protection, tech_support, streaming_tv,
        streaming_movies, contract, paperless_billing, payment_method] AS texts
FROM typed
