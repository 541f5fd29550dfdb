-- Typed, repaired airports with region, kind, military use and administration.
SELECT faa, name, lat, lon,
  CASE WHEN alt < 0 THEN 0 ELSE alt END AS alt,
  tz,
  CASE WHEN tz BETWEEN -7 AND -5 OR dst = 'U' THEN 'A' ELSE dst END AS dst,
  CASE WHEN lon < -124 THEN 'ALASKA'
       WHEN lon > -50 OR lat < 24 THEN 'OFFSHORE'
       WHEN lon <= -95 THEN 'MAINLAND-WEST'
       WHEN lon > -95 THEN 'MAINLAND-EAST' END AS region,
  CASE WHEN contains(name, 'Airport') OR contains(name, 'Tradeport') OR contains(name, 'Heliport')
         OR contains(name, 'Airpor') OR contains(name, 'Arpt') THEN 'AP'
       WHEN contains(name, 'Aerodrome') THEN 'AD'
       WHEN contains(name, 'Airpark') OR contains(name, 'Aero Park') THEN 'AK'
       WHEN contains(name, 'Station') THEN 'AS'
       WHEN contains(name, 'Field') OR contains(name, 'Fld') THEN 'FL' END AS type,
  coalesce(list_has_any(string_split(name, ' '),
    ['Aaf', 'Afb', 'AFs', 'Ahp', 'Angb', 'Arb', 'As', 'Base', 'Cgas', 'Jrb', 'LRRS', 'Lrrs', 'Naf',
     'NAS', 'Nas', 'Ns']), false) AS military,
  CASE WHEN contains(name, 'International') OR contains(name, 'Intl') OR contains(name, 'Intercontinental') THEN 'I'
       WHEN contains(name, 'National') OR contains(name, 'Natl') THEN 'N'
       WHEN contains(name, 'Regional') OR contains(name, 'Reigonal') OR contains(name, 'Rgnl')
         OR contains(name, 'County') OR contains(name, 'Metro') THEN 'R'
       WHEN contains(name, 'Muni') OR contains(name, 'City') THEN 'I' END AS administration
FROM (
  SELECT faa, name,
    CASE WHEN regexp_matches(trim(lat), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(trim(lon), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(lon) AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(trim(alt), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(alt) AS INTEGER) END AS alt,
    CASE WHEN regexp_matches(trim(tz), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(tz) AS DOUBLE) END AS tz,
    dst
  FROM airports
) typed
