SELECT min(id) AS id, * EXCLUDE (id) FROM web_events GROUP BY ALL
