-- Typed planes with imputed years, canonical makers, trimmed models and engine class.
WITH typed AS (
  SELECT tailnum,
    CASE WHEN y0 = 0 THEN 1996 ELSE y0 END AS year,
    type, manufacturer, model,
    CASE WHEN regexp_matches(trim(engines), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(engines) AS INTEGER) END AS engines,
    CASE WHEN regexp_matches(trim(seats), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(seats) AS INTEGER) END AS seats,
    CASE WHEN regexp_matches(trim(speed), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(speed) AS INTEGER) END AS speed,
    engine
  FROM (SELECT *, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(trim(year) AS INTEGER) END AS y0 FROM planes) p
),
by_model AS (
  SELECT manufacturer, model, min(year) AS min_model FROM typed GROUP BY manufacturer, model
),
by_maker AS (
  SELECT manufacturer, min(year) AS min_maker FROM typed GROUP BY manufacturer
),
filled AS (
  SELECT t.tailnum, coalesce(t.year, m.min_model, k.min_maker) AS year, t.type, t.manufacturer,
         t.model, t.engines, t.seats, t.speed, t.engine
  FROM typed t
  LEFT JOIN by_model m ON t.manufacturer = m.manufacturer AND t.model = m.model
  LEFT JOIN by_maker k ON t.manufacturer = k.manufacturer
)
SELECT tailnum, year,
  CASE type WHEN 'Fixed wing multi engine' THEN 'MULTI_ENG'
            WHEN 'Fixed wing single engine' THEN 'SINGLE_ENG'
            WHEN 'Rotorcraft' THEN 'ROTORCRAFT' END AS type,
  CASE WHEN starts_with(manufacturer, 'AIRBUS') THEN 'AIRBUS'
       WHEN starts_with(manufacturer, 'BOMBARDIER') THEN 'BOMBARDIER'
       WHEN starts_with(manufacturer, 'CIRRUS') THEN 'CIRRUS'
       WHEN starts_with(manufacturer, 'GULFSTREAM') THEN 'GULFSTREAM'
       WHEN starts_with(manufacturer, 'MCDONNELL') THEN 'MCDONNELL DOUGLAS'
       WHEN starts_with(manufacturer, 'BARKER') THEN 'BARKER JACK'
       WHEN starts_with(manufacturer, 'ROBINSON') THEN 'ROBINSON HELICOPTER'
       ELSE manufacturer END AS manufacturer,
  trim(regexp_replace(model, '\([^()]*\)', '', 'g')) AS model,
  engines, seats,
  coalesce(speed, CAST(ceil(25 * seats / 9) AS INTEGER)) AS speed,
  engine,
  regexp_replace(substr(tailnum, 2, 6), '[0-9]', '', 'g') AS tailchar,
  CAST(2022 - year AS INTEGER) AS age,
  CASE WHEN string_split(engine, '-')[2] IN ('jet', 'fan', 'prop', 'shaft') THEN upper(string_split(engine, '-')[2])
       WHEN ends_with(engine, 'Cycle') THEN 'CYCLE'
       ELSE engine END AS engine_type
FROM filled
