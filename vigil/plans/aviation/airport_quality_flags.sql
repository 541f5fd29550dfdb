-- Raw airports with one quality flag per column: the code of the first failing rule, else NULL.
SELECT faa, name, lat, lon, alt, tz, dst,
  CASE WHEN faa IS NULL OR faa = '' OR contains(faa, ' ') OR contains(faa, chr(9)) THEN 'M'
       WHEN length(faa) NOT BETWEEN 3 AND 5 THEN 'F' END AS qa_faa,
  CASE WHEN name IS NULL OR name = '' THEN 'M' END AS qa_name,
  CASE WHEN lat IS NULL OR trim(lat) IN ('', 'NA') THEN 'M'
       WHEN NOT regexp_matches(trim(lat), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'A'
       WHEN TRY_CAST(trim(lat) AS DOUBLE) NOT BETWEEN -180 AND 180 THEN 'I' END AS qa_lat,
  CASE WHEN lon IS NULL OR trim(lon) IN ('', 'NA') THEN 'M'
       WHEN NOT regexp_matches(trim(lon), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'A'
       WHEN TRY_CAST(trim(lon) AS DOUBLE) NOT BETWEEN -180 AND 180 THEN 'I' END AS qa_lon,
  CASE WHEN alt IS NULL OR trim(alt) IN ('', 'NA') THEN 'M'
       WHEN NOT regexp_matches(trim(alt), '^[+-]?[0-9]+$') THEN 'A'
       WHEN TRY_CAST(trim(alt) AS DOUBLE) < 0 THEN 'I' END AS qa_alt,
  CASE WHEN tz IS NULL OR trim(tz) IN ('', 'NA') THEN 'M'
       WHEN NOT regexp_matches(trim(tz), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN 'A'
       WHEN TRY_CAST(trim(tz) AS DOUBLE) NOT BETWEEN -11 AND 14 THEN 'I' END AS qa_tz,
  CASE WHEN dst IS NULL OR trim(dst) IN ('', 'NA') THEN 'M'
       WHEN regexp_matches(trim(dst), '^[0-9]+$') THEN 'N'
       WHEN dst NOT IN ('E', 'A', 'S', 'O', 'Z', 'N', 'U') THEN 'C' END AS qa_dst
FROM airports
