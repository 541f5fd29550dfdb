-- Raw flights with eleven quality flags: the code of the first failing rule, else NULL.
SELECT year, month, day, dep_time, dep_delay, arr_time, arr_delay, carrier, tailnum, flight, origin, dest, air_time, distance, hour, minute,
  CASE WHEN (year IS NULL OR trim(year) IN ('', 'NA') OR NOT regexp_matches(trim(year), '^[+-]?[0-9]+$')) THEN 'MY' WHEN (month IS NULL OR trim(month) IN ('', 'NA') OR NOT regexp_matches(trim(month), '^[+-]?[0-9]+$')) THEN 'MM' WHEN (day IS NULL OR trim(day) IN ('', 'NA') OR NOT regexp_matches(trim(day), '^[+-]?[0-9]+$')) THEN 'MD'
       WHEN TRY_CAST(trim(year) AS DOUBLE) < 1950 THEN 'IY'
       WHEN TRY_CAST(trim(month) AS DOUBLE) NOT BETWEEN 1 AND 12 THEN 'IM'
       WHEN CASE WHEN TRY_CAST(trim(month) AS DOUBLE) = 2 THEN TRY_CAST(trim(day) AS DOUBLE) NOT BETWEEN 1 AND 29
                 ELSE TRY_CAST(trim(day) AS DOUBLE) NOT BETWEEN 1 AND 31 END THEN 'IY' END AS qa_year_month_day,
  CASE WHEN (hour IS NULL OR trim(hour) IN ('', 'NA') OR NOT regexp_matches(trim(hour), '^[+-]?[0-9]+$')) THEN 'MH' WHEN (minute IS NULL OR trim(minute) IN ('', 'NA') OR NOT regexp_matches(trim(minute), '^[+-]?[0-9]+$')) THEN 'MM'
       WHEN TRY_CAST(trim(hour) AS DOUBLE) NOT BETWEEN 0 AND 23 THEN 'IH'
       WHEN TRY_CAST(trim(minute) AS DOUBLE) NOT BETWEEN 0 AND 59 THEN 'IM' END AS qa_hour_minute,
  CASE WHEN (dep_time IS NULL OR trim(dep_time) IN ('', 'NA')) THEN 'MD' WHEN (arr_time IS NULL OR trim(arr_time) IN ('', 'NA')) THEN 'MA'
       WHEN NOT coalesce(regexp_matches(trim(dep_time), '^[0-9]{3,4}$') AND TRY_CAST(trim(dep_time) AS INTEGER) // 100 BETWEEN 0 AND 23 AND TRY_CAST(trim(dep_time) AS INTEGER) % 100 BETWEEN 0 AND 59, false) THEN 'FD'
       WHEN NOT coalesce(regexp_matches(trim(arr_time), '^[0-9]{3,4}$') AND TRY_CAST(trim(arr_time) AS INTEGER) // 100 BETWEEN 0 AND 23 AND TRY_CAST(trim(arr_time) AS INTEGER) % 100 BETWEEN 0 AND 59, false) THEN 'FD' END AS qa_dep_arr_time,
  CASE WHEN (dep_delay IS NULL OR trim(dep_delay) IN ('', 'NA') OR NOT regexp_matches(trim(dep_delay), '^[+-]?[0-9]+$')) THEN 'MD' WHEN (arr_delay IS NULL OR trim(arr_delay) IN ('', 'NA') OR NOT regexp_matches(trim(arr_delay), '^[+-]?[0-9]+$')) THEN 'MA' END AS qa_dep_arr_delay,
  CASE WHEN (carrier IS NULL OR trim(carrier) IN ('', 'NA')) THEN 'M'
       WHEN NOT regexp_matches(carrier, '^[A-Za-z0-9-]+$') THEN 'F' END AS qa_carrier,
  CASE WHEN tailnum IS NULL OR tailnum = '' THEN 'M'
       WHEN length(tailnum) <> 6 THEN 'S'
       WHEN NOT starts_with(tailnum, 'N') THEN 'FN'
       WHEN substr(tailnum, 2, 1) IN ('I', 'O', '0') THEN 'FE'
       WHEN NOT regexp_matches(tailnum, '^N[0-9]{3}[A-Za-z0-9]{2}$') THEN 'F' END AS qa_tailnum,
  CASE WHEN (flight IS NULL OR trim(flight) IN ('', 'NA')) THEN 'M'
       WHEN NOT regexp_matches(flight, '^[0-9]{4}$') THEN 'F' END AS qa_flight,
  CASE WHEN (origin IS NULL OR trim(origin) IN ('', 'NA')) THEN 'MO' WHEN (dest IS NULL OR trim(dest) IN ('', 'NA')) THEN 'MD'
       WHEN NOT regexp_matches(origin, '^[A-Za-z0-9]{3,5}$') THEN 'FO'
       WHEN NOT regexp_matches(dest, '^[A-Za-z0-9]{3,5}$') THEN 'FD' END AS qa_origin_dest,
  CASE WHEN (air_time IS NULL OR trim(air_time) IN ('', 'NA') OR NOT regexp_matches(trim(air_time), '^[+-]?[0-9]+$')) THEN 'M'
       WHEN TRY_CAST(trim(air_time) AS DOUBLE) NOT BETWEEN 20 AND 500 THEN 'I' END AS qa_air_time,
  CASE WHEN (distance IS NULL OR trim(distance) IN ('', 'NA') OR NOT regexp_matches(trim(distance), '^[+-]?[0-9]+$')) THEN 'M'
       WHEN TRY_CAST(trim(distance) AS DOUBLE) NOT BETWEEN 50 AND 3000 THEN 'I' END AS qa_distance,
  CASE WHEN (air_time IS NULL OR trim(air_time) IN ('', 'NA') OR NOT regexp_matches(trim(air_time), '^[+-]?[0-9]+$')) OR (distance IS NULL OR trim(distance) IN ('', 'NA') OR NOT regexp_matches(trim(distance), '^[+-]?[0-9]+$')) THEN 'M'
       WHEN 10 * TRY_CAST(trim(air_time) AS DOUBLE) >= TRY_CAST(trim(distance) AS DOUBLE) + 300 THEN 'TL'
       WHEN 10 * TRY_CAST(trim(air_time) AS DOUBLE) <= TRY_CAST(trim(distance) AS DOUBLE) + 100 THEN 'TS'
       ELSE 'TR' END AS qa_distance_airtime
FROM flights
