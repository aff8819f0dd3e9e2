WITH RECURSIVE pe AS (
  SELECT DISTINCT v.package_id AS src, d.required_package_id AS dst
  FROM version_dependency d JOIN package_version v ON v.version_id = d.dependent_version_id),
r(src, dst) AS (
  SELECT src, dst FROM pe
  UNION
  SELECT r.src, pe.dst FROM r JOIN pe ON pe.src = r.dst)
SELECT DISTINCT src AS package_id FROM r WHERE src = dst
