-- The cache entries unchanged.
SELECT ip, country_code FROM geo_cache
