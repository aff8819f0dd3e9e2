WITH od AS (SELECT i.env_id, i.version_id, v.package_id FROM (SELECT DISTINCT env_id, version_id FROM environment_package) i
JOIN environment e ON e.env_id = i.env_id
JOIN app_user u ON u.user_id = e.user_id
JOIN package_version v ON v.version_id = i.version_id
JOIN software_package p ON p.package_id = v.package_id
WHERE v.release_date < (SELECT max(v2.release_date) FROM package_version v2 WHERE v2.package_id = v.package_id)),
inst AS (SELECT DISTINCT env_id, version_id FROM environment_package),
latest AS (
  SELECT v.package_id, v.version_id FROM package_version v
  WHERE v.release_date = (SELECT max(w.release_date) FROM package_version w WHERE w.package_id = v.package_id)),
pp AS (
  SELECT version_id_1 AS a, version_id_2 AS b FROM conflict_pair WHERE version_id_1 <> version_id_2
  UNION SELECT version_id_2, version_id_1 FROM conflict_pair WHERE version_id_1 <> version_id_2)
SELECT o.env_id, o.version_id, l.version_id AS target_version_id,
       EXISTS (SELECT 1 FROM pp JOIN inst h ON h.version_id = pp.b
               WHERE pp.a = l.version_id AND h.env_id = o.env_id AND pp.b <> o.version_id) AS blocked,
       EXISTS (SELECT 1 FROM inst h WHERE h.env_id = o.env_id AND h.version_id = l.version_id) AS already_installed
FROM od o JOIN latest l ON l.package_id = o.package_id
