WITH inst AS (
  SELECT env_id, version_id, bool_or(coalesce(is_active = 1, false)) AS act
  FROM environment_package GROUP BY env_id, version_id),
latest AS (SELECT package_id, max(release_date) AS m FROM package_version GROUP BY package_id),
outd AS (
  SELECT i.env_id, count(*) AS n FROM inst i
  JOIN package_version v ON v.version_id = i.version_id
  JOIN latest l ON l.package_id = v.package_id
  WHERE v.release_date < l.m GROUP BY i.env_id),
pairs AS (
  SELECT DISTINCT least(version_id_1, version_id_2) AS lo, greatest(version_id_1, version_id_2) AS hi
  FROM conflict_pair WHERE version_id_1 <> version_id_2),
conf AS (
  SELECT a.env_id, count(*) AS n FROM pairs p
  JOIN inst a ON a.version_id = p.lo
  JOIN inst b ON b.version_id = p.hi AND b.env_id = a.env_id GROUP BY a.env_id),
met AS (SELECT DISTINCT i.env_id, v.package_id FROM inst i JOIN package_version v ON v.version_id = i.version_id),
unmet AS (
  SELECT env_id, count(*) AS n FROM (
    SELECT DISTINCT i.env_id, i.version_id, d.required_package_id
    FROM inst i JOIN version_dependency d ON d.dependent_version_id = i.version_id
    WHERE NOT EXISTS (SELECT 1 FROM met m WHERE m.env_id = i.env_id AND m.package_id = d.required_package_id))
  GROUP BY env_id),
base AS (SELECT env_id, count(*) AS n, count(*) FILTER (WHERE act) AS a FROM inst GROUP BY env_id)
SELECT e.env_id, coalesce(b.n, 0) AS installs, coalesce(b.a, 0) AS active_installs, coalesce(o.n, 0) AS outdated,
       coalesce(c.n, 0) AS conflicts, coalesce(u.n, 0) AS unmet
FROM environment e
LEFT JOIN base b ON b.env_id = e.env_id
LEFT JOIN outd o ON o.env_id = e.env_id
LEFT JOIN conf c ON c.env_id = e.env_id
LEFT JOIN unmet u ON u.env_id = e.env_id
