WITH inst AS (
  SELECT DISTINCT ep.env_id, ep.version_id, e.env_name, v.version_no
  FROM environment_package ep
  JOIN environment e ON e.env_id = ep.env_id
  JOIN package_version v ON v.version_id = ep.version_id),
spelled AS (
  SELECT strip_accents(lower(env_name)) AS name_key, strip_accents(lower(version_no)) AS number_key,
         min(env_name) OVER (PARTITION BY strip_accents(lower(env_name))) AS env_name,
         min(version_no) OVER (PARTITION BY strip_accents(lower(version_no))) AS version_no
  FROM inst)
SELECT CASE WHEN grouping(name_key) = 0 THEN min(env_name) END AS env_name,
       CASE WHEN grouping(number_key) = 0 THEN min(version_no) END AS version_no,
       count(*) AS count
FROM spelled
GROUP BY ROLLUP (name_key, number_key)
