WITH r AS (
  SELECT seq, any_value(ts) AS ts, upper(regexp_replace(any_value(op), '^\s+|\s+$', '', 'g')) AS op
  FROM change_request GROUP BY seq)
SELECT date_trunc('hour', timezone('UTC', ts)) AS window_start,
       CASE WHEN op IN ('INSTALL', 'REMOVE') THEN op ELSE 'OTHER' END AS op,
       count(*) AS n
FROM r WHERE ts IS NOT NULL
GROUP BY 1, 2
