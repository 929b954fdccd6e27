WITH aged AS (
    SELECT *, rank() OVER (PARTITION BY portal_id, succeeded ORDER BY snapshot_id DESC) AS place
    FROM downloads
)
SELECT portal_id, snapshot_id,
    CASE WHEN NOT succeeded THEN 'failed' WHEN place = 1 THEN 'current'
         WHEN place <= 6 THEN 'archived' ELSE 'expired' END AS state,
    pages, if(succeeded AND place <= 6, records, 0) AS stored_records
FROM aged
