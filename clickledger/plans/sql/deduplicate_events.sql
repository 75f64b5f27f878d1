SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL
