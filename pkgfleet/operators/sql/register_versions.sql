WITH g AS (
  SELECT txn_id,
         min(package_id) AS package_id, max(package_id) AS pkg_hi,
         min(version_no) AS version_no, max(version_no) AS no_hi,
         min(release_date) AS d_lo, max(release_date) AS d_hi, count(release_date) AS n_dates, count(*) AS n,
         bool_or(coalesce(required_package_id = package_id, false)) AS self_dep,
         bool_or(required_package_id IS NOT NULL
                 AND required_package_id NOT IN (SELECT package_id FROM software_package)) AS bad_req,
         count(required_package_id) AS n_req, count(DISTINCT required_package_id) AS n_req_distinct
  FROM version_submission GROUP BY txn_id),
v AS (
  SELECT g.*, CASE
      WHEN package_id <> pkg_hi OR version_no <> no_hi OR (n_dates > 0 AND n_dates < n) OR d_lo <> d_hi THEN 'INCONSISTENT'
      WHEN package_id NOT IN (SELECT package_id FROM software_package) THEN 'UNKNOWN_PACKAGE'
      WHEN self_dep THEN 'SELF_DEPENDENCY'
      WHEN bad_req THEN 'UNKNOWN_REQUIRED'
      WHEN n_req > n_req_distinct THEN 'DUPLICATE'
      ELSE 'REGISTERED' END AS verdict
  FROM g)
SELECT txn_id, verdict,
       CASE WHEN verdict = 'REGISTERED'
            THEN (SELECT max(version_id) FROM package_version) + row_number() OVER (PARTITION BY verdict = 'REGISTERED' ORDER BY txn_id) END AS version_id,
       CASE WHEN verdict = 'REGISTERED' THEN n_req_distinct ELSE 0 END AS n_dependencies
FROM v
