-- Stored records that later deliveries correct.
WITH d AS (
  SELECT s.id, f.local_created_at AS l, f.batch_id AS b, f.status, nullif(lower(trim(f.dproc)), '') AS dproc, nullif(f.createdAt, 0) AS createdAt
  FROM fetched_records AS f JOIN dp_requests AS s ON f.dpRequestId = s.dpRequestId AND f.local_created_at > s.local_created_at),
st AS (SELECT id, status FROM d WHERE status IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY l DESC, b DESC, status DESC) = 1),
ad AS (SELECT id, dproc FROM d WHERE dproc IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY l DESC, b DESC, dproc DESC) = 1),
ti AS (SELECT id, createdAt FROM d WHERE createdAt IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY l DESC, b DESC, createdAt DESC) = 1),
new AS (
  SELECT s.* REPLACE (coalesce(st.status, s.status) AS status,
                      CASE WHEN trim(s.dproc) = '' THEN coalesce(ad.dproc, s.dproc) ELSE s.dproc END AS dproc,
                      CASE WHEN s.createdAt = 0 THEN coalesce(ti.createdAt, 0) ELSE s.createdAt END AS createdAt)
  FROM dp_requests AS s LEFT JOIN st ON s.id = st.id LEFT JOIN ad ON s.id = ad.id LEFT JOIN ti ON s.id = ti.id)
SELECT * FROM new EXCEPT SELECT * FROM dp_requests
