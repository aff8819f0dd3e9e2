WITH c AS (
  SELECT DISTINCT env_id, version_id FROM change_request
  WHERE upper(regexp_replace(op, '^\s+|\s+$', '', 'g')) = 'INSTALL' AND env_id IS NOT NULL AND version_id IS NOT NULL),
pp AS (
  SELECT version_id_1 AS a, version_id_2 AS b FROM conflict_pair WHERE version_id_1 <> version_id_2
  UNION SELECT version_id_2, version_id_1 FROM conflict_pair WHERE version_id_1 <> version_id_2)
SELECT DISTINCT c.env_id, c.version_id
FROM c JOIN pp ON pp.a = c.version_id
JOIN environment_package ep ON ep.env_id = c.env_id AND ep.version_id = pp.b
