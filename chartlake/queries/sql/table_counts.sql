SELECT table_name, count(run_id) AS row_count
FROM table_names LEFT JOIN stored USING (table_name) GROUP BY ALL
