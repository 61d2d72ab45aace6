-- uses: route_by_area
SELECT * EXCLUDE (bucket_name) FROM route_by_area WHERE bucket_name = 'Online'
