WITH stored AS (
  SELECT least(version_id_1, version_id_2) AS v1, greatest(version_id_1, version_id_2) AS v2, max(reason) AS reason
  FROM conflict_pair WHERE version_id_1 <> version_id_2 GROUP BY 1, 2),
rep AS (
  SELECT least(version_id_a, version_id_b) AS v1, greatest(version_id_a, version_id_b) AS v2, report_id, reason
  FROM conflict_report
  WHERE version_id_a IS NOT NULL AND version_id_b IS NOT NULL AND version_id_a <> version_id_b
    AND version_id_a IN (SELECT version_id FROM package_version)
    AND version_id_b IN (SELECT version_id FROM package_version)),
firsts AS (
  SELECT v1, v2, reason, row_number() OVER (PARTITION BY v1, v2 ORDER BY report_id) AS r FROM rep)
SELECT v1 AS version_id_1, v2 AS version_id_2, reason, 'stored' AS source FROM stored
UNION ALL
SELECT f.v1, f.v2, f.reason, 'reported' FROM firsts f
WHERE f.r = 1 AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.v1 = f.v1 AND s.v2 = f.v2)
