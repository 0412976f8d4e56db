WITH wide AS (
  SELECT n.target_table, n.path, r.updated_at, n.record_no,
         max(value) FILTER (WHERE column_name = 'veh_id') AS v,
         max(value) FILTER (WHERE column_name = 'effective_date') AS d,
         max(value) FILTER (WHERE column_name = 'retail_price') AS p
  FROM named n JOIN routed r ON r.zone = n.zone AND r.path = n.path AND r.dataset = n.dataset AND r.target_table = n.target_table
  WHERE n.zone = 'ANALYTIC' GROUP BY ALL),
typed AS (
  SELECT *, TRY_CAST(v AS BIGINT) AS veh_id, TRY_CAST(d AS DATE) AS day, TRY_CAST(p AS DOUBLE) AS price FROM wide
  WHERE regexp_full_match(v, '[+-]?[0-9]+') AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
daily AS (
  SELECT target_table, veh_id, day, price FROM typed WHERE veh_id IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY target_table, veh_id, day ORDER BY updated_at DESC, path DESC, record_no DESC) = 1),
changes AS (
  SELECT * FROM daily
  QUALIFY lag(price) OVER (PARTITION BY target_table, veh_id ORDER BY day) IS DISTINCT FROM price),
history AS (
  SELECT target_table, veh_id, day AS valid_from,
         lead(day) OVER (PARTITION BY target_table, veh_id ORDER BY day) AS valid_to, price AS retail_price
  FROM changes),
days AS (
  SELECT target_table, CAST(unnest(generate_series(min(valid_from), max(valid_from), INTERVAL 1 DAY)) AS DATE) AS day
  FROM history GROUP BY target_table)
SELECT d.target_table, d.day, count(*) AS vehicles, CAST(sum(CAST(h.retail_price AS DECIMAL(38, 10))) AS DOUBLE) AS total_price
FROM days d JOIN history h ON h.target_table = d.target_table AND h.valid_from <= d.day AND (h.valid_to IS NULL OR h.valid_to > d.day)
GROUP BY ALL
