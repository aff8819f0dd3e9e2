WITH inst AS (
  SELECT env_id, version_id, bool_or(coalesce(is_active = 1, false)) AS active
  FROM environment_package GROUP BY env_id, version_id),
pairs AS (
  SELECT DISTINCT least(version_id_1, version_id_2) AS lo, greatest(version_id_1, version_id_2) AS hi
  FROM conflict_pair WHERE version_id_1 <> version_id_2)
SELECT a.env_id, p.lo AS version_id_1, p.hi AS version_id_2, a.active AND b.active AS both_active
FROM pairs p
JOIN inst a ON a.version_id = p.lo
JOIN inst b ON b.version_id = p.hi AND b.env_id = a.env_id
