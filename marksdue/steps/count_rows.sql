-- uses: area_detail
SELECT snapshot_date, bucket_name, count(*) AS sessions,
       (sum(count(*)) OVER (PARTITION BY snapshot_date))::BIGINT AS total
FROM area_detail
GROUP BY snapshot_date, bucket_name
