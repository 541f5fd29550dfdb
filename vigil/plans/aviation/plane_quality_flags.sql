-- Raw planes with one quality flag per column: the code of the first failing rule, else NULL.
SELECT tailnum, year, type, manufacturer, model, engines, seats, speed, engine,
  CASE WHEN tailnum IS NULL OR trim(tailnum) = '' THEN 'M'
       WHEN length(trim(tailnum)) <> 6 THEN 'S'
       WHEN NOT starts_with(trim(tailnum), 'N') THEN 'FN'
       WHEN substr(trim(tailnum), 2, 1) IN ('I', 'O', '0') THEN 'FE'
       WHEN NOT regexp_matches(trim(tailnum), '^N[0-9]{3}[A-Za-z0-9]{2}$') THEN 'F' END AS qa_tailnum,
  CASE WHEN year IS NULL OR trim(year) IN ('', 'NA') OR NOT regexp_matches(trim(year), '^[+-]?[0-9]+$') THEN 'M'
       WHEN TRY_CAST(trim(year) AS DOUBLE) < 1950 THEN 'I' END AS qa_year,
  CASE WHEN type IS NULL OR trim(type) IN ('', 'NA') THEN 'M'
       WHEN type NOT IN ('Fixed wing multi engine', 'Fixed wing single engine', 'Rotorcraft') THEN 'C' END AS qa_type,
  CASE WHEN manufacturer IS NULL OR trim(manufacturer) IN ('', 'NA') THEN 'M'
       WHEN manufacturer NOT IN ('AIRBUS', 'BARKER JACK', 'BELL', 'BOEING', 'BOMBARDIER', 'CANADAIR',
         'CESSNA', 'CIRRUS', 'EMBRAER', 'GULFSTREAM', 'KILDALL GARY', 'LAMBERT RICHARD', 'MARZ BARRY',
         'MCDONNELL DOUGLAS', 'PIPER', 'ROBINSON HELICOPTER', 'SIKORSKY') THEN 'C' END AS qa_manufacturer,
  CASE WHEN model IS NULL OR trim(model) IN ('', 'NA') THEN 'M'
       WHEN (starts_with(manufacturer, 'AIRBUS') AND NOT starts_with(model, 'A'))
         OR (starts_with(manufacturer, 'BOEING') AND NOT starts_with(model, '7'))
         OR ((starts_with(manufacturer, 'BOMBARDIER') OR starts_with(manufacturer, 'CANADAIR'))
             AND NOT starts_with(model, 'CL'))
         OR (starts_with(manufacturer, 'MCDONNELL')
             AND NOT (starts_with(model, 'MD') OR starts_with(model, 'DC'))) THEN 'F' END AS qa_model,
  CASE WHEN engines IS NULL OR trim(engines) IN ('', 'NA') THEN 'M'
       WHEN NOT regexp_matches(trim(engines), '^[+-]?[0-9]+$') THEN 'A'
       WHEN TRY_CAST(trim(engines) AS DOUBLE) NOT BETWEEN 1 AND 4 THEN 'I' END AS qa_engines,
  CASE WHEN seats IS NULL OR trim(seats) IN ('', 'NA') THEN 'M'
       WHEN NOT regexp_matches(trim(seats), '^[+-]?[0-9]+$') THEN 'A'
       WHEN TRY_CAST(trim(seats) AS DOUBLE) NOT BETWEEN 2 AND 500 THEN 'I' END AS qa_seats,
  CASE WHEN speed IS NULL OR trim(speed) IN ('', 'NA') THEN 'M'
       WHEN NOT regexp_matches(trim(speed), '^[+-]?[0-9]+$') THEN 'A'
       WHEN TRY_CAST(trim(speed) AS DOUBLE) NOT BETWEEN 50 AND 150 THEN 'I' END AS qa_speed,
  CASE WHEN engine IS NULL OR trim(engine) IN ('', 'NA') THEN 'M'
       WHEN engine NOT IN ('Turbo-fan', 'Turbo-jet', 'Turbo-prop', 'Turbo-shaft', '4 Cycle') THEN 'C' END AS qa_engine
FROM planes
