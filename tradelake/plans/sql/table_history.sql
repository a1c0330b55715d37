SELECT table_name, version, commit_ts AS timestamp, operation
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY version DESC) AS n
    FROM table_commits
    WHERE table_name IN ('bronze', 'silver')
)
WHERE n <= CASE table_name WHEN 'bronze' THEN 10 ELSE 5 END
