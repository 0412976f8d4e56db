WITH g AS (
  SELECT target_table, source_uri, load_ts, record_no, veh_id, amount, count(*) AS n
  FROM warehouse_rows GROUP BY ALL)
SELECT target_table, source_uri, load_ts, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_rows
FROM g GROUP BY target_table, source_uri, load_ts HAVING max(n) > 1
