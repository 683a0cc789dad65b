SELECT *
FROM IDENTIFIER(:table_name)
WHERE IDENTIFIER(:partition_column) BETWEEN :from_dt AND :to_dt
