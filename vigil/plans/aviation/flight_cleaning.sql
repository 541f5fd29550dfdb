-- Typed, repaired, imputed and classified flights; the five schedule parts are dropped.
WITH typed AS (
  SELECT
    CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(year) AS INTEGER) END AS y,
    CASE WHEN regexp_matches(trim(month), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(month) AS INTEGER) END AS mo,
    CASE WHEN regexp_matches(trim(day), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(day) AS INTEGER) END AS d,
    coalesce(CASE WHEN regexp_matches(trim(hour), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(hour) AS INTEGER) END, 0) AS h0,
    coalesce(CASE WHEN regexp_matches(trim(minute), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(minute) AS INTEGER) END, 0) AS mi,
    dep_time,
    coalesce(CASE WHEN regexp_matches(trim(dep_delay), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(dep_delay) AS INTEGER) END, 0) AS dep_delay,
    arr_time,
    coalesce(CASE WHEN regexp_matches(trim(arr_delay), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(arr_delay) AS INTEGER) END, 0) AS arr_delay,
    carrier, tailnum, flight, origin, dest,
    CASE WHEN regexp_matches(trim(air_time), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(air_time) AS INTEGER) END AS air_time,
    CASE WHEN regexp_matches(trim(distance), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(distance) AS INTEGER) END AS distance
  FROM flights
),
stamped AS (
  SELECT *,
    CAST(try(make_timestamp(y, mo, d, CASE WHEN h0 = 24 THEN 0 ELSE h0 END, mi, 0)) AS TIMESTAMP) AS dep_datetime
  FROM typed
),
routes AS (
  SELECT origin, dest, CAST(ceil(avg(air_time)) AS BIGINT) AS air_time_expected
  FROM stamped GROUP BY origin, dest
),
filled AS (
  SELECT
    CASE WHEN s.dep_time IS NULL OR trim(s.dep_time) IN ('', 'NA') THEN strftime(s.dep_datetime, '%H%M')
         ELSE s.dep_time END AS dep_time,
    s.dep_delay, s.arr_time, s.arr_delay, s.carrier, s.tailnum, s.flight, s.origin, s.dest,
    coalesce(s.air_time, CAST(greatest(CAST(floor((s.distance + 200) / 10) AS BIGINT), r.air_time_expected) AS INTEGER)) AS air_time,
    s.distance, s.dep_datetime,
    CAST(floor((s.distance + 200) / 10) AS INTEGER) AS air_time_projected,
    r.air_time_expected
  FROM stamped s
  LEFT JOIN routes r ON s.origin IS NOT DISTINCT FROM r.origin AND s.dest IS NOT DISTINCT FROM r.dest
),
clocked AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(dep_time), '^[0-9]{3,4}$')
          AND TRY_CAST(trim(dep_time) AS INTEGER) // 100 BETWEEN 0 AND 23
          AND TRY_CAST(trim(dep_time) AS INTEGER) % 100 BETWEEN 0 AND 59
         THEN (TRY_CAST(trim(dep_time) AS INTEGER) // 100) * 60 + TRY_CAST(trim(dep_time) AS INTEGER) % 100
    END AS dep_minutes
  FROM filled
)
SELECT dep_time, dep_delay,
  CASE WHEN arr_time IS NULL OR trim(arr_time) IN ('', 'NA') THEN
    CASE WHEN dep_minutes IS NOT NULL AND air_time IS NOT NULL THEN
      lpad(CAST(((((dep_minutes + air_time) % 1440) + 1440) % 1440) // 60 AS VARCHAR), 2, '0')
      || lpad(CAST(((((dep_minutes + air_time) % 1440) + 1440) % 1440) % 60 AS VARCHAR), 2, '0') END
    ELSE arr_time END AS arr_time,
  arr_delay, carrier, tailnum, flight, origin, dest, air_time, distance, dep_datetime,
  air_time_projected, air_time_expected,
  CASE WHEN air_time BETWEEN 20 AND 179 THEN 'SHORT-HAUL'
       WHEN air_time BETWEEN 180 AND 359 THEN 'MEDIUM-HAUL'
       WHEN air_time >= 360 THEN 'LONG-HAUL' END AS haul_duration,
  CASE WHEN md BETWEEN 3201533 AND 6211014 THEN 'SPRING'
       WHEN md > 6211014 AND md <= 9230204 THEN 'SUMMER'
       WHEN md > 9230204 AND md <= 12212148 THEN 'FALL'
       ELSE 'WINTER' END AS dep_season,
  CASE WHEN dep_delay < 0 THEN 'ANTECIPATED' WHEN dep_delay = 0 THEN 'INTIME'
       WHEN dep_delay < 60 THEN 'MINOR' ELSE 'MAJOR' END AS dep_delay_category
FROM (
  SELECT *, month(dep_datetime) * 1000000 + day(dep_datetime) * 10000
            + hour(dep_datetime) * 100 + minute(dep_datetime) AS md
  FROM clocked
) c
